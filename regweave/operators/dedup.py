"""Deduplication: one row per key, role merging, distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def dedup_by_key(df: DataFrame, key: str | list[str], order_by: list) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (a list of sort columns).

    The rank filter is planned as a window group limit, which trims each map
    partition to its best row per key before the shuffle, so a key with very
    many versions does not carry them all through the exchange.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*_order_cols(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, key: str = "id", time_col: str = "updatetime",
                   prefer: list | None = None, columns: list[str] | None = None) -> DataFrame:
    """One row per non-null key: latest ``time_col`` (nulls lose), then ``prefer``
    columns, then the smallest row comparing all columns in table order, nulls first.

    With ``columns`` only those columns are returned, and only the table's
    leading columns up to the last of them (plus ``time_col``) are read.  This
    is exact: among tied rows the smallest whole row carries the smallest
    prefix, so the tie-break needs no column beyond the prefix, and a wide
    table is not scanned whole to look up a name.
    """
    if columns is not None:
        names = df.columns
        last = max(names.index(c) for c in [key, *columns])
        keep = names[: last + 1] + [c for c in [time_col] if names.index(c) > last]
        best = latest_per_key(df.select(*keep), key, time_col, prefer)
        return best.select(*columns)
    rest = [F.col(c).asc_nulls_first() for c in df.columns]
    order = [F.col(time_col).desc_nulls_last()] + list(prefer or []) + rest
    return dedup_by_key(df.where(F.col(key).isNotNull()), key, order)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null key when rows sharing a key are identical copies.

    Planned as a hash aggregate with a map-side partial step, so copies are
    removed before the shuffle.
    """
    return df.where(F.col(key).isNotNull()).dropDuplicates([key])


def merge_roles(df: DataFrame, identity: list[str], col: str, sep: str = ",",
                out: str = "typeJoin") -> DataFrame:
    """One row per ``identity``: the non-empty values of ``col`` joined by ``sep``,
    sorted ascending with repeats kept, '' when none remain."""
    vals = F.collect_list(F.when(F.col(col) != "", F.col(col)))
    return df.groupBy(*identity).agg(F.array_join(F.sort_array(vals), sep).alias(out))


def count_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Row count, and when ``key`` is given, the number of distinct non-null keys."""
    aggs = [F.count(F.lit(1)).alias("records")]
    if key:
        aggs.append(F.count_distinct(F.col(key)).alias("key_groups"))
    return df.agg(*aggs)


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Total rows and distinct whole rows, compared column by column (nulls equal).

    One aggregation by all columns (partially aggregated before the shuffle)
    gives each distinct row with its multiplicity; a global sum follows.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows"))
