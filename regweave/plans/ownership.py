"""Who stands behind a company: capital and people that reach it through chains of shareholdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.operators.graph import longest_ways, loop_components
from regweave.plans.company import COMPANY_INVESTOR, PERSON_INVESTOR
from regweave.session import stored
from regweave.sources.tables import Tables

AMOUNT = "decimal(38,6)"
# Shares are exact up to this part of their value.
TOLERANCE = 1e-15


def all_holdings(t: Tables) -> DataFrame:
    """The stored shareholdings with those of the latest load; each row is a holding of its own."""
    columns = ["company_id", "investor_id", "investor_type", "amount"]
    return t["company_investor"].select(columns).unionByName(t["company_investor_increment"].select(columns))


def exposure(nodes: DataFrame, holdings: DataFrame) -> DataFrame:
    """Capital above each node, every holding counted once however many chains use it.

    ``nodes`` has one ``id`` a row, ``holdings`` ``(investor_id, company_id, amount)``
    between nodes.  Companies that hold each other become one component, so
    what lies above them is found once for all of them; see
    :func:`investor_exposure` for the result.
    """
    links = holdings.select(F.col("investor_id").alias("u"), F.col("company_id").alias("v"))
    loops = stored(loop_components(links), "loops")
    paid = holdings.groupBy(F.col("company_id").alias("id")).agg(F.sum("amount").cast(AMOUNT).alias("paid"))
    members = stored(nodes.join(paid, "id", "left").join(loops, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), F.coalesce("paid", F.lit(0).cast(AMOUNT)).alias("paid"),
        F.col("component").isNotNull().alias("loop")), "members")
    components = members.groupBy("component").agg(F.sum("paid").cast(AMOUNT).alias("paid"), F.count(F.lit(1)).alias("size"), F.first("loop").alias("loop"))

    ends = [loops.select(F.col("id").alias(n), F.col("component").alias(f"c_{n}")) for n in "uv"]
    between = (links.distinct().join(ends[0], "u", "left").join(ends[1], "v", "left")
               .select(F.coalesce("c_u", "u").alias("u"), F.coalesce("c_v", "v").alias("v")).where("u != v"))
    above = components.select(F.col("component").alias("above"), F.col("paid").alias("more"), F.col("size").alias("others"), F.col("loop").alias("looped"))
    total = longest_ways(between).join(above, "above").groupBy(F.col("id").alias("component")).agg(
        F.sum("more").cast(AMOUNT).alias("more"), F.sum("others").alias("others"), F.max("looped").alias("looped"), F.max("steps").alias("steps"))
    whole = components.join(total, "component", "left").select(
        "component", (F.col("paid") + F.coalesce("more", F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias("total_amount"),
        (F.coalesce("others", F.lit(0)) + F.col("size") - 1).cast("long").alias("companies_above"),
        F.coalesce("steps", F.lit(0)).alias("steps"), (F.col("loop") | F.coalesce("looped", F.lit(False))).alias("loop"))
    return members.select("id", "component").join(whole, "component").select(
        "id", "total_amount", "companies_above", F.when(~F.col("loop"), F.col("steps")).cast("int").alias("depth"), "loop")


def investor_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribed capital that reaches each company through chains of corporate shareholdings.

    One row for each company id: ``total_amount`` of all holdings in it and in every
    company above it, the number of ``companies_above``, the ``depth`` of the longest
    chain, and ``loop`` (then without a depth) when a chain above it runs in a circle.
    """
    t = Tables(spark, tables_dir)
    nodes = t["company"].where("id is not null").select("id").distinct()
    firms = all_holdings(t).where(F.col("investor_type") == COMPANY_INVESTOR)
    for column in ("company_id", "investor_id"):
        firms = firms.join(nodes.select(F.col("id").alias(column)), column, "left_semi")
    return exposure(nodes, stored(firms.select("investor_id", "company_id", "amount"), "holdings"))


def effective_shares(holdings: DataFrame) -> DataFrame:
    """``(company_id, person_id, share)`` over all chains of ``holdings`` with a positive amount.

    With D the direct shares of people and W those of companies, the result is
    D + WD + WWD + ...  Each round squares W, so the length of the chains
    covered doubles, and chains are never listed.  The rounds end when a further
    one adds no pair and to none more than ``TOLERANCE`` of its share; the rest of
    the sum is then within that part as well, loops included.
    """
    total = F.sum("amount").cast("double").alias("total")
    weights = holdings.join(holdings.groupBy("company_id").agg(total), "company_id").groupBy("company_id", "investor_type", "investor_id").agg(
        (F.sum("amount").cast("double") / F.first("total")).alias("share"))
    weights = stored(weights.where("investor_id is not null"), "weights")
    shares = weights.where(F.col("investor_type") == PERSON_INVESTOR).select("company_id", F.col("investor_id").alias("person_id"), "share")
    steps = weights.where(F.col("investor_type") == COMPANY_INVESTOR).select("company_id", F.col("investor_id").alias("via"), "share")
    while True:
        through = shares.select(F.col("company_id").alias("via"), "person_id", F.col("share").alias("held"))
        added = steps.join(through, "via").groupBy("company_id", "person_id").agg(F.sum(F.col("share") * F.col("held")).alias("more")).where("more > 0")
        grown = stored(shares.join(added, ["company_id", "person_id"], "full").select(
            "company_id", "person_id", "share", F.coalesce("more", F.lit(0.0)).alias("more")), "shares")
        going = not grown.where(F.col("share").isNull() | (F.col("more") > TOLERANCE * F.col("share"))).isEmpty()
        shares = grown.select("company_id", "person_id", (F.coalesce("share", F.lit(0.0)) + F.col("more")).alias("share"))
        if not going:
            return shares
        onward = steps.select(F.col("company_id").alias("via"), F.col("via").alias("next"), F.col("share").alias("held"))
        steps = stored(steps.join(onward, "via").groupBy("company_id", F.col("next").alias("via"))
                       .agg(F.sum(F.col("share") * F.col("held")).alias("share")).where("share > 0"), "steps")


def beneficial_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The people behind each company with their effective ``share``, held directly or through other companies.

    A holding weighs its amount over all amounts held in that company.  ``direct``
    tells whether the person holds shares of the company itself.
    """
    t = Tables(spark, tables_dir)
    holdings = stored(all_holdings(t).where("company_id is not null and amount > 0"), "holdings")
    direct = (holdings.where((F.col("investor_type") == PERSON_INVESTOR) & F.col("investor_id").isNotNull())
              .select("company_id", F.col("investor_id").alias("person_id"), F.lit(True).alias("direct")).distinct())
    people = t["human"].select(F.col("id").alias("person_id"), F.col("name").alias("person_name"))
    return (effective_shares(holdings).join(direct, ["company_id", "person_id"], "left").join(people, "person_id", "left")
            .select("company_id", "person_id", "person_name", "share", F.coalesce("direct", F.lit(False)).alias("direct")))
