"""Companies beside their peers: yearly sales within an industry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regweave.functions.money import DEFAULT_CURRENCY, normalize_amounts, unit_dictionary
from regweave.operators.lookup import decode_industry
from regweave.plans.company import company_codes, report_year
from regweave.session import stored
from regweave.sources.tables import Tables, open_tables


def places_in_group(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """``(group, value, equal, lower, rows)``: how many rows of a group have each value, a lower one, or any.

    Values are counted first and then ordered within their order of magnitude,
    so that a group with a large share of all rows is spread over many tasks.
    ``value`` must not be negative.
    """
    magnitude = F.floor(20 * F.log10(1 + F.col(value).cast("double"))).alias("_magnitude")
    values = stored(rows.groupBy(*group, magnitude, value).agg(F.count(F.lit(1)).alias("equal")), "values")
    whole = Window.partitionBy(*group)
    before = Window.unboundedPreceding, -1
    magnitudes = values.groupBy(*group, "_magnitude").agg(F.sum("equal").alias("_n")).select(
        *group, "_magnitude", F.sum("_n").over(whole).alias("rows"),
        F.coalesce(F.sum("_n").over(whole.orderBy("_magnitude").rowsBetween(*before)), F.lit(0)).alias("_below"))
    within = Window.partitionBy(*group, "_magnitude").orderBy(value).rowsBetween(*before)
    lower = F.col("_below") + F.coalesce(F.sum("equal").over(within), F.lit(0))
    return values.join(magnitudes, [*group, "_magnitude"]).select(*group, value, "equal", lower.alias("lower"), "rows")


def yearly_sales(tables: Tables) -> DataFrame:
    """``(company_id, year, total_sales)`` from each company's last report for a year; only amounts in the default currency count."""
    reports = tables["annual_report"].where("company_id is not null").select("id", "company_id", report_year().alias("year"), "total_sales")
    parsed = normalize_amounts(reports.where("year is not null"), "total_sales", unit_dictionary(tables["lookup_codes"]))
    sales = F.when((F.col("status") == "ok") & (F.col("currency") == DEFAULT_CURRENCY), F.col("amount"))
    last = parsed.groupBy("company_id", "year").agg(F.max_by(sales, "id").alias("total_sales"))
    return last.where("total_sales is not null")


def industry_peer_benchmark(spark: SparkSession, tables_dir: str | Tables) -> DataFrame:
    """Each company's yearly sales among those of its industry.

    ``percentile`` is the share of the other companies with lower sales, plus half
    the share with equal ones.  ``growth_factor`` compares with the company's year before.
    """
    t = open_tables(spark, tables_dir)
    sales = stored(yearly_sales(t), "yearly-sales")
    industries = decode_industry(company_codes(t), "code", t["lookup_codes"]).where("industry != ''").select(F.col("id").alias("company_id"), "industry")
    rows = stored(sales.join(industries, "company_id"), "industry-sales")

    group = ["year", "industry"]
    places = stored(places_in_group(rows, group, "total_sales"), "sales-places")
    upto = 2 * (F.col("lower") + F.col("equal"))
    middle = [F.min(F.when(reached, F.col("total_sales"))).cast("double") for reached in (upto >= F.col("rows"), upto > F.col("rows"))]
    medians = places.groupBy(*group).agg(((middle[0] + middle[1]) / 2).alias("median_sales"))
    before = sales.select("company_id", (F.col("year") + 1).alias("year"), F.col("total_sales").cast("double").alias("_before"))

    peers = F.col("rows") - 1
    percentile = F.when(peers > 0, (F.col("lower") + (F.col("equal") - 1) / 2) / peers)
    growth = F.when(F.col("_before") != 0, F.col("total_sales").cast("double") / F.col("_before"))
    return (rows.join(places, [*group, "total_sales"]).join(medians, group).join(before, ["company_id", "year"], "left")
            .select("company_id", "year", "industry", "total_sales", peers.alias("peers"), percentile.alias("percentile"),
                    "median_sales", growth.alias("growth_factor")))
