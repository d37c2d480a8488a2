"""Ranking: top-n per group and global top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order_by: list, n: int = 3,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order_by``, numbered 1..n in ``rank_col``.

    ``row_number() <= n`` is planned as a window group limit that keeps at most
    ``n`` rows per group in each map partition before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, order_by: list, k: int = 3, rank_col: str | None = "rank") -> DataFrame:
    """The global first ``k`` rows under ``order_by``.

    Sorting with a limit is planned as a per-partition top-k followed by one
    small merge, never a full sort of the input.  The rank is attached to the
    ``k`` survivors only.
    """
    best = df.orderBy(*order_by).limit(k)
    if rank_col is None:
        return best
    w = Window.orderBy(*order_by)
    return best.withColumn(rank_col, F.row_number().over(w))
