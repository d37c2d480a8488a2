"""Preparing a corpus for training: from raw documents to packed sequences of token ids.

Each stage reads what the stage before it wrote.  ``sf_dir`` is the folder with
the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.contamination import contaminated_documents
from regweave.llm.fuzzy_lines import remove_repeated_lines
from regweave.llm.near_duplicates import near_duplicate_classes
from regweave.llm.packing import pack_documents
from regweave.llm.quality_ranking import scored_documents
from regweave.llm.spans import text_hash
from regweave.session import stored, work_path


def _id() -> Column:
    return F.coalesce("doc_id", F.lit(0)).alias("_id")


def _rows(docs: DataFrame) -> DataFrame:
    """Each document as ``row``, whatever its columns are named, beside the id and hash by which it is known."""
    return docs.select(F.struct("*").alias("row"), _id(), text_hash().alias("text_hash"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking, learned from all labels, predicts to be good.

    A null text counts as empty.  Rows equal in id and text stay or go together.
    """
    scores = scored_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), hold_out=False)
    poor = scores.where("predicted = 0").select(_id(), "text_hash").distinct()
    return _rows(docs).join(poor, ["_id", "text_hash"], "left_anti").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand elsewhere before.

    A text may become empty, and null texts stay null.  Rows equal in id and text are treated alike.
    """
    changed = remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id.

    A null id counts as 0 and a null text as empty.  Of rows equal in id and text one stays.
    """
    place = F.struct(_id(), "text_hash")
    classes = near_duplicate_classes(docs)
    first = classes.groupBy("class_key").agg(F.min(place).alias("first")).select("first.*")
    copies = classes.groupBy(_id(), "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    kept = _rows(docs).join(first.join(copies, ["_id", "text_hash"]), ["_id", "text_hash"])
    # Rows equal in id and text are told apart by nothing, so one of them is taken.
    again = kept.where("copies > 1").dropDuplicates(["_id", "text_hash"])
    return kept.where("copies = 1").unionByName(again).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; null and empty texts hold none, and equal texts go together."""
    # Equal texts hold the same items, so the hash of a text can stand for the id.
    texts = docs.select(text_hash().alias("doc_id"), "text")
    found = contaminated_documents(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = stored(found.select(F.col("doc_id").alias("text_hash")).distinct(), "leaks")
    return _rows(docs).join(leaks, "text_hash", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's ids in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
