"""Relational building blocks: projections, filters, samples, set operations, partition hooks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def sample_rows(df: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Keep about ``fraction`` of the rows, the same ones however the rows lie in files and partitions.

    A row stays when a seeded hash of its values and of its number among
    identical rows falls under the fraction, so copies are drawn independently.
    Only hashes of all rows are shuffled; whole rows are only where theirs repeats.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in df.columns]

    def drawn(copy: Column | int) -> Column:
        # xxhash64 is uniform over signed 64-bit values; map it to [0, 1).
        h = F.xxhash64(F.lit(seed), copy if isinstance(copy, Column) else F.lit(copy).cast("long"), *values)
        return (h.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64) < F.lit(fraction)

    hashed = df.withColumn("_row", F.xxhash64(*values))
    repeated = hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_row")
    single = hashed.where(drawn(1)).join(repeated, "_row", "left_anti")
    copies = (hashed.join(repeated, "_row", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
              .select(*df.columns, F.explode(F.sequence(F.lit(1).cast("long"), "_n")).alias("_copy")))
    return single.select(*df.columns).unionByName(copies.where(drawn(F.col("_copy"))).select(*df.columns))


def label_partitions(df: DataFrame, col: str, out: str = "label") -> DataFrame:
    """Append ``_`` and the 1-based number of the partition holding each row; null prints as ``null``."""
    return df.withColumn(out, F.concat(F.coalesce(F.col(col), F.lit("null")), F.lit("_"),
                                       (F.spark_partition_id() + 1).cast("string")))


def left_enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: dict[str, Column]) -> DataFrame:
    """Add dimension attributes to each fact row by a left join on one key.

    ``columns`` maps output names to expressions over ``dim``; all of them,
    the dimension's own key included, are null when the fact has no match.
    """
    d = dim.select(F.col(dim_key).alias("_dim_key"), *[c.alias(n) for n, c in columns.items()])
    return facts.join(d, F.col(fact_key) == F.col("_dim_key"), "left").drop("_dim_key")


def polymorphic_join(df: DataFrame, type_col: str, ref_col: str,
                     targets: dict[object, tuple[DataFrame, str, dict[str, Column]]],
                     labels: dict[object, str] | None = None, label_col: str = "type") -> DataFrame:
    """Resolve a reference whose target table is chosen by a type column.

    ``targets`` maps a type value to ``(dimension, its key, output columns)``.
    Each type's rows are left-joined to their own dimension and the parts are
    stacked by name, outputs a type lacks being null; rows of any other type
    are dropped.  ``labels`` writes a constant per type into ``label_col``.
    """
    parts = []
    for value, (dim, dim_key, columns) in targets.items():
        part = left_enrich(df.where(F.col(type_col) == F.lit(value)), dim, ref_col, dim_key, columns)
        if labels:
            part = part.withColumn(label_col, F.lit(labels[value]))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def cross_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a left row and a right row: for dictionaries that do not grow with the data."""
    return left.crossJoin(right)


def observed_totals(df: DataFrame, name: str, **aggregates: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregates that are computed as a by-product of the next action on ``df``."""
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in aggregates.items()]), obs


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: StructType | str) -> DataFrame:
    """Run user code once per partition over Arrow batches (pandas DataFrames)."""
    return df.mapInPandas(fn, schema)
