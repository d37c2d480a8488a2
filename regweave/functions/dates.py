"""Date and time rules as column expressions: strict parsing, calendar parts,
month arithmetic, period roll-ups and shard names.  All rules are stated in
UTC; jobs set the session time zone to UTC before building their plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted change-date layouts, tried in this order: the whole text must have
# the shape (regular expression) and be a real calendar instant (pattern).
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{4}年\d{2}月\d{2}日$", "yyyy年MM月dd日"),
]

# Chinese weekday labels, Sunday first.
WEEKDAY_LABELS = ["星期日", "星期一", "星期二", "星期三", "星期四", "星期五", "星期六"]


def parse_strict(text: Column | str, layouts=DATE_LAYOUTS) -> Column:
    """The first layout whose shape matches the whole text and that is a valid instant.

    Impossible dates (February 30, day 32) are null, never rolled over.
    """
    c = F.col(text) if isinstance(text, str) else text
    out = None
    for shape, pattern in layouts:
        parsed = F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(pattern)))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


def normalize_timestamps(df: DataFrame, col: str, out_ts: str = "change_ts",
                         out_text: str = "change_text", out_valid: str = "valid",
                         layouts=DATE_LAYOUTS,
                         out_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Parse a mixed-format text column strictly; add the instant, its text and a validity flag."""
    return (df.withColumn(out_ts, parse_strict(col, layouts))
              .withColumn(out_text, F.date_format(F.col(out_ts), out_format))
              .withColumn(out_valid, F.col(out_ts).isNotNull()))


def calendar_enrich(df: DataFrame, ts: str) -> DataFrame:
    """Add calendar dimensions of a timestamp column; a null timestamp gives nulls."""
    t = F.col(ts)
    y = F.year(t)
    wd = F.dayofweek(t) - 1
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    return df.select(
        "*",
        y.alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"), F.minute(t).alias("minute"),
        F.second(t).cast("int").alias("second"),
        wd.alias("weekday"),
        F.dayofmonth(F.last_day(t)).alias("days_in_month"),
        F.when(t.isNotNull(), leap).alias("leap_year"),
        F.quarter(t).alias("quarter"),
        F.when(t.isNotNull(), F.month(t).isin(1, 4, 7, 10)).alias("quarter_start"),
        F.date_format(t, "yyyy年MM月dd日").alias("date_label"),
        F.when(t.isNotNull(), F.element_at(labels, wd + 1)).alias("weekday_label"))


def add_months(ts: str, months: int) -> Column:
    """Shift a timestamp column by calendar months, clamping to the month end and keeping the time."""
    return F.expr(f"timestampadd(MONTH, {int(months)}, `{ts}`)")


def day_gap(later: str, earlier: str) -> Column:
    """Whole days between two timestamp columns: millisecond difference / 86,400,000,
    truncated toward zero (integral division)."""
    return F.expr(f"(unix_millis(`{later}`) - unix_millis(`{earlier}`)) div 86400000")


def shard_suffix(ts: Column | str, interval: int) -> Column:
    """Shard name of a timestamp's UTC date for an interval of 1, 7 or 30 days, else ''.

    1 gives ``_yyyyMMdd``; 7 the Monday and Sunday of the week; 30 the first
    and last day of the month.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    d = F.to_date(c)
    fmt = "yyyyMMdd"
    if interval == 1:
        return F.concat(F.lit("_"), F.date_format(d, fmt))
    if interval == 7:
        monday = F.date_trunc("week", d).cast("date")
        return F.concat(F.lit("_"), F.date_format(monday, fmt),
                        F.lit("_"), F.date_format(F.date_add(monday, 6), fmt))
    if interval == 30:
        return F.concat(F.lit("_"), F.date_format(F.trunc(d, "month"), fmt),
                        F.lit("_"), F.date_format(F.last_day(d), fmt))
    return F.lit("")


# Calendar grains of period roll-ups and the length of one period of each.
CALENDAR_GRAINS = {"hour": "1 HOUR", "day": "1 DAY", "week": "7 DAYS", "month": "1 MONTH", "quarter": "3 MONTHS"}


def period_rollup(df: DataFrame, ts: str, grain: str, aggs: dict[str, Column],
                  keys: list[str] | None = None) -> DataFrame:
    """Aggregate a table per half-open period of ``ts`` (and ``keys``).

    ``grain`` is ``"N minutes"`` (epoch-aligned tumbling windows) or a calendar
    grain: ``hour``, ``day``, ``week`` (Monday weeks), ``month`` or
    ``quarter``.  Returns ``period_start``, ``period_end``, the keys and the
    aggregates; rows with a null ``ts`` are left out.  The aggregates are
    partial on the map side, so a busy period never gathers its rows in one task.
    """
    keys = list(keys or [])
    rows = df.where(F.col(ts).isNotNull())
    named = [c.alias(n) for n, c in aggs.items()]
    if grain in CALENDAR_GRAINS:
        start = F.date_trunc(grain, F.col(ts))
        out = rows.groupBy(start.alias("period_start"), *keys).agg(*named)
        end = F.col("period_start") + F.expr(f"INTERVAL {CALENDAR_GRAINS[grain]}")
        return out.select("period_start", end.alias("period_end"), *keys, *aggs)
    out = rows.groupBy(F.window(ts, grain).alias("_w"), *keys).agg(*named)
    return out.select(F.col("_w.start").alias("period_start"), F.col("_w.end").alias("period_end"),
                      *keys, *aggs)


# Units a due date can be shifted by, applied from the largest down.
SHIFT_UNITS = ["years", "months", "days", "hours", "minutes", "seconds"]


# Fields of a date that can be set.
SET_FIELDS = ["year", "month", "day", "hour", "minute", "second"]


def with_fields(ts: str, values: dict[str, int]) -> Column:
    """The timestamp ``ts`` with some fields set; the others stay as they are.

    A day beyond the end of the month runs into the next one: 31 set in April is
    1 May.  Setting the second also drops its fraction.
    """
    unknown = set(values) - set(SET_FIELDS)
    if unknown:
        raise ValueError(f"unknown date fields {sorted(unknown)}")
    part = {f: str(int(values[f])) if f in values else f"{f}(`{ts}`)" for f in SET_FIELDS}
    fraction = "0" if "second" in values else f"unix_micros(`{ts}`) - unix_micros(date_trunc('second', `{ts}`))"
    month = f"cast(make_date({part['year']}, {part['month']}, 1) as timestamp)"
    time = f"timestampadd(SECOND, {part['hour']} * 3600 + {part['minute']} * 60 + {part['second']}, timestampadd(DAY, {part['day']} - 1, {month}))"
    return F.expr(f"timestampadd(MICROSECOND, {fraction}, {time})")


def reschedule(df: DataFrame, ts: str, shift: dict[str, int] | None = None, against: str | None = None,
               out: str = "due_ts", gap: str = "lag_days", late: str = "late",
               set_fields: dict[str, int] | None = None) -> DataFrame:
    """Add a due date: ``ts`` shifted by calendar units, largest first, then with ``set_fields`` set.

    Month and year shifts clamp to the end of a shorter month and keep the
    time of day; see :func:`with_fields` for set fields.  With ``against``, also add
    the whole days from the due date's base to ``against`` (truncated toward zero)
    and whether ``against`` falls after the due date.
    """
    shift = shift or {}
    unknown = set(shift) - set(SHIFT_UNITS)
    if unknown:
        raise ValueError(f"unknown shift units {sorted(unknown)}")
    due = f"`{ts}`"
    for unit in SHIFT_UNITS:
        if shift.get(unit):
            due = f"timestampadd({unit[:-1].upper()}, {int(shift[unit])}, {due})"
    res = df.withColumn(out, F.expr(due))
    if set_fields:
        res = res.withColumn(out, with_fields(out, set_fields))
    if against is not None:
        res = (res.withColumn(gap, day_gap(against, ts))
                  .withColumn(late, F.col(against) > F.col(out)))
    return res


def period_shards(df: DataFrame, ts: str, interval: int, path: str) -> DataFrame:
    """Write ``df`` into one folder per shard of ``interval`` (1, 7 or 30 days) and read it back.

    Rows are dealt by shard in parts of similar size, so a small shard gets one
    file and a large one as many as it needs; other intervals give a single shard ``""``.
    """
    name = f"shard_{interval}"
    sharded = df if name in df.columns else df.withColumn(name, shard_suffix(ts, interval))
    if interval in (1, 7, 30):
        sharded.hint("rebalance", name).write.mode("overwrite").partitionBy(name).parquet(path)
    else:
        sharded.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.withColumn(name, F.col(name).cast("string"))
