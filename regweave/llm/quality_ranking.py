"""Quality scores learned from preferences: a Bradley-Terry model over pairs of documents.

Each pair holds a document marked good and one marked bad.  The model gives
every document a strength, a weighted sum of features of its text, such that
the good one of a pair wins with probability ``sigmoid(difference)``.  A
quantile of the strengths seen in training becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.measures import with_measures
from regweave.session import stored, work_path

# Shares, so that a text's length alone does not move its strength; square roots spread out small shares.
FEATURES: dict[str, str] = {
    "symbols": "sqrt(least(n_symbols / greatest(n_words, 1), 1))",
    "stutters": "sqrt(n_stutters / greatest(n_words, 1))",
    "exclamation": "sqrt(least(n_marks / greatest(n_words, 1), 1))",
    "upper_case": "n_upper / greatest(n_upper + n_lower, 20)",
    "repeated_words": "n_repeat_words / greatest(n_words, 20)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 5)",
    "digits": "n_digits / greatest(word_chars, 20)",
    "word_length": "least(word_chars / greatest(n_words, 1), 20) / 20",
}
# Documents whose score reaches this are predicted to be good.
GOOD = 0.7
# Documents of the rarer label that each document of the other one is compared with.
PARTNERS = 8


def _strength(weights: list[float], features: Iterable[str] = FEATURES) -> Column:
    return sum((F.expr(f) * w for f, w in zip(features, weights)), F.lit(0.0))


class Ranking(NamedTuple):
    """``weights`` of the features and the strength ``cut`` at the threshold."""

    weights: list[float]
    cut: float

    def score(self) -> Column:
        """From 0 to 1, and ``GOOD`` at the cut, for a row with the measured counts."""
        strength = _strength(self.weights, FEATURES.values())
        return F.lit(1.0) / (1 + F.exp(-(strength - self.cut)) * ((1 - GOOD) / GOOD))


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Features of ``rows`` as an array ``name``, numbered from 0 in an order that does not depend on how the rows are stored."""
    ordered = rows.orderBy(F.xxhash64("doc_id"), *FEATURES).select(F.array(*FEATURES))
    numbered = ordered.rdd.zipWithIndex().map(lambda r: (r[1], r[0][0]))
    return rows.sparkSession.createDataFrame(numbered, f"number long, {name} array<double>")


def preference_pairs(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Features ``(good, bad)`` of pairs in which every good and every bad document of ``rows`` takes part.

    Each document of the more frequent label meets ``PARTNERS`` of the other one, in turn.
    """
    good, bad = (_numbered(rows.where(F.col("quality") == mark), name) for mark, name in ((1, "good"), (0, "bad")))
    more, fewer = (good, bad) if n_good >= n_bad else (bad, good)
    n_fewer = min(n_good, n_bad)
    partner = F.explode(F.sequence(F.lit(0), F.lit(min(PARTNERS, n_fewer) - 1)))
    return (more.withColumn("partner", partner).withColumn("number", (F.col("number") + F.col("partner")) % n_fewer)
            .join(fewer, "number").select("good", "bad"))


def fit_pairs(pairs: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Weights with the least logistic loss on the feature differences of all ``pairs``, by Newton's method.

    Each step adds up slope and curvature over the partitions.
    """
    n, weights = len(FEATURES), np.zeros(len(FEATURES))
    for _ in range(30):
        def sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + n + n * n)
            for batch in batches:
                good, bad = (batch.column(c).flatten().to_numpy().reshape(-1, n) for c in ("good", "bad"))
                diff = good - bad
                p = 1 / (1 + np.exp(np.clip(diff @ weights, -30, 30)))  # the chance that the bad one wins
                total += np.concatenate([[len(diff)], diff.T @ p, ((diff * (p * (1 - p))[:, None]).T @ diff).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

        total = np.sum([r.sums for r in pairs.mapInArrow(sums, "sums array<double>").collect()], axis=0)  # one row a partition
        slope = total[1:n + 1] / total[0] - penalty * weights
        step = np.linalg.solve(total[n + 1:].reshape(n, n) / total[0] + penalty * np.eye(n), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_ranking(measured: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all measured documents that ``labels`` (``doc_id``, ``quality`` 1 or 0) marks.

    Null ids and null labels are left out.  When one of the two labels is missing there are no preferences,
    and every document counts as good.
    """
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(measured.join(marks, "doc_id").select(
        "doc_id", (F.col("quality") == 1).cast("int").alias("quality"), *[F.expr(f).cast("double").alias(name) for name, f in FEATURES.items()]), "marked")
    n, n_good = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0))).first()
    if n_good in (0, n):
        return Ranking([0.0] * len(FEATURES), 0.0)
    weights = fit_pairs(stored(preference_pairs(rows, n_good, n - n_good), "preferences")).tolist()
    strengths = rows.select(_strength(weights).alias("strength"))
    # As many documents stay below the cut as are marked bad; it lies halfway between two strengths.
    last_bad = n - n_good - 1
    below = strengths.orderBy("strength").rdd.zipWithIndex().filter(lambda r: r[1] == last_bad).collect()[0][0][0]
    above = strengths.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return Ranking(weights, below if above is None else (below + above) / 2)


def held_out() -> Column:
    """Documents kept out of training, a quarter of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_documents(docs: DataFrame, labels: DataFrame, hold_out: bool = True) -> DataFrame:
    """``(doc_id, text_hash, held_out, score, predicted)`` for every row of ``docs``; the texts are read once.

    Labels of held-out documents are not learned from, so that scores can be tested on them; without
    ``hold_out`` all labels are.  A null text is scored as an empty one.
    """
    path = work_path(docs.sparkSession, "measures")
    with_measures(docs).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    apart = held_out() if hold_out else F.lit(False)
    ranking = fit_ranking(measured.where(~apart), labels)
    return (measured.select("doc_id", "text_hash", apart.alias("held_out"), ranking.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, as the table ``labels`` marks it for some."""
    return scored_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            spark.read.parquet(f"{sf_dir}/labels.parquet")).drop("text_hash")
