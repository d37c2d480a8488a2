"""Jobs over the change history and company dates: parsing, calendars, due dates, roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regweave.functions.dates import calendar_enrich, normalize_timestamps, period_rollup, reschedule
from regweave.session import use_utc, work_path
from regweave.sources.tables import Tables


def change_time_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strictly parse the mixed-format change dates and flag the invalid ones."""
    use_utc(spark)
    ch = Tables(spark, tables_dir)["company_change_info"].select("id", "change_time")
    return normalize_timestamps(ch, "change_time").select(
        "id", "change_time", "change_ts", "change_text", "valid")


def company_calendar_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimensions of each company row's start date (``from_time``)."""
    use_utc(spark)
    company = Tables(spark, tables_dir)["company"].select("id", "from_time")
    return calendar_enrich(company, "from_time")


def change_filing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change's one-month filing due date, its lag in days and whether it was late."""
    use_utc(spark)
    ch = Tables(spark, tables_dir)["company_change_info"].select("id", "change_time", "createTime")
    ch = reschedule(normalize_timestamps(ch, "change_time"), "change_ts", {"months": 1}, against="createTime")
    return ch.select("id", "change_ts", "createTime", "due_ts", "lag_days", "late")


def change_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry changes per calendar month (half-open periods) and change item."""
    use_utc(spark)
    ch = Tables(spark, tables_dir)["company_change_info"]
    return period_rollup(ch, "createTime", "month", {"changes": F.count(F.lit(1))}, keys=["change_item"])


def periods(changes: DataFrame) -> DataFrame:
    """Which value of an item held in which period, from changes of ``(company_id, change_item)``.

    ``changes`` holds ``id``, ``change_ts``, ``content_before`` and ``content_after`` as well.
    Period 0 lies before the first change.  ``gap`` marks a change that starts from another
    value than the one before it left.  Changes are ordered month by month, and
    months are then linked by their first and last change, so an item with
    very many changes is not sorted in one task.
    """
    item, order = ["company_id", "change_item"], F.struct("change_ts", "id")
    rows = changes.withColumn("_month", F.date_trunc("month", "change_ts"))
    months = rows.groupBy(*item, "_month").agg(F.count(F.lit(1)).alias("_n"), F.min("change_ts").alias("_first"),
                                               F.max_by("content_after", order).alias("_last"))
    along = Window.partitionBy(*item).orderBy("_month")
    earlier = F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1))
    months = months.select(*item, "_month", F.coalesce(earlier, F.lit(0)).alias("_earlier"),
                           F.lag("_last").over(along).alias("_value"), F.lead("_first").over(along).alias("_next"))

    within = Window.partitionBy(*item, "_month").orderBy("change_ts", "id")
    place = F.row_number().over(within)
    linked = rows.join(months, [*item, "_month"]).select(
        *item, "id", "change_ts", "content_before", "content_after", (F.col("_earlier") + place).cast("int").alias("period"),
        F.when(place == 1, F.col("_value")).otherwise(F.lag("content_after").over(within)).alias("_value"),
        F.coalesce(F.lead("change_ts").over(within), "_next").alias("valid_to"))

    def period(number, change, value, start, end, gap):
        return F.struct(number.alias("period"), change.alias("change_id"), value.alias("value"), start.alias("valid_from"),
                        end.alias("valid_to"), gap.alias("gap"))

    first = F.col("period") == 1
    own = period(F.col("period"), F.col("id"), F.col("content_after"), F.col("change_ts"), F.col("valid_to"),
                 ~first & ~F.col("_value").eqNullSafe(F.col("content_before")))
    before = period(F.lit(0), F.lit(None).cast("long"), F.col("content_before"), F.lit(None).cast("timestamp"), F.col("change_ts"), F.lit(False))
    return linked.select(*item, F.inline(F.when(first, F.array(before, own)).otherwise(F.array(own))))


def company_change_timeline(spark: SparkSession, tables_dir: str, place: str | None = None) -> DataFrame:
    """The value of each registered item of each company over time, rebuilt from the change history.

    Changes without a company, an item or a valid date can't be placed in time; they
    are stored under ``place`` as ``usable=false``, beside the others.
    """
    use_utc(spark)
    place = place or work_path(spark, "company-changes")
    changes = Tables(spark, tables_dir)["company_change_info"].select(
        "id", "company_id", "change_item", "change_time", "content_before", "content_after").dropDuplicates(["id"])
    usable = F.col("company_id").isNotNull() & F.col("change_item").isNotNull() & F.col("valid")
    parsed = normalize_timestamps(changes, "change_time").withColumn("usable", usable)
    parsed.write.partitionBy("usable").parquet(place)
    stored = spark.read.schema(parsed.schema).parquet(place)
    return periods(stored.where("usable"))
