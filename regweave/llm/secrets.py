"""Credentials left in texts: candidates by pattern, false positives sorted out by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.session import work_path

# Runs of characters that keys, tokens and passwords are made of.
CANDIDATE = r"[A-Za-z0-9+/_=\-]{16,}"
# Words beside a credential, and words beside an example of one.
NAMES = r"(?i)(token|secret|passw|api.?key|access.?key|private|credential|auth)"
PLACEHOLDERS = r"(?i)(example|sample|dummy|fake|placeholder|your[_-]|xxxx|test)"

FEATURES: dict[str, str] = {
    "length": "least(length(candidate), 200)",
    "digits": "regexp_count(candidate, '[0-9]') / length(candidate)",
    "class_changes": "regexp_count(candidate, '[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])') / length(candidate)",
    "vowel_changes": "regexp_count(lower(candidate), '[aeiou](?=[b-df-hj-np-tv-z])') / length(candidate)",
    "dictionary": "dictionary",
    "assigned": "cast(before rlike '[=:][ \"\\']*$' as int)",
    "named": f"cast(before rlike '{NAMES}' as int)",
    "example": f"cast(concat(before, candidate, after) rlike '{PLACEHOLDERS}' as int)",
    "example_path": f"cast(path rlike '{PLACEHOLDERS}' as int)",
}


def secret_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """``(doc_id, number, candidate, before, after, path)``: each candidate with 40 characters on either side."""
    around = F.split("text", CANDIDATE)
    found = F.regexp_extract_all("text", F.lit(f"({CANDIDATE})"), F.lit(1))
    each = F.transform(F.col("found"), lambda c, i: F.struct(
        i.alias("number"), c.alias("candidate"), F.right(F.get("around", i), F.lit(40)).alias("before"),
        F.left(F.get("around", i + 1), F.lit(40)).alias("after")))
    return (docs.select("doc_id", F.coalesce(path, F.lit("")).alias("path"), "text").where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", "path", F.explode(F.array(F.struct(found.alias("found"), around.alias("around")))).alias("s"))
            .select("doc_id", "path", "s.*").select("doc_id", F.inline(each), "path"))


def with_dictionary(candidates: DataFrame, docs: DataFrame, min_count: int = 5) -> DataFrame:
    """Add ``dictionary``: the share of a candidate's characters in words that ``docs`` have ``min_count`` times."""
    runs = (candidates.select("candidate").distinct()
            .select("candidate", F.explode(F.split(F.lower("candidate"), "[^a-z]+")).alias("word")).where("length(word) > 2"))
    needed = runs.select("word").distinct()
    words = (docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("length(word) > 2")
             .groupBy("word").count().where(F.col("count") >= min_count).select("word").join(needed, "word", "left_semi"))
    covered = runs.join(words, "word", "left_semi").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    return (candidates.join(covered, "candidate", "left")
            .withColumn("dictionary", F.coalesce(F.col("covered") / F.length("candidate"), F.lit(0.0))).drop("covered"))


def labelled_by_rule(candidates: DataFrame) -> DataFrame:
    """First labels for a corpus without reviewed findings: clear cases only, by strict rules.

    A quoted value of letters and digits assigned to a name of a credential is
    a secret; plain words, numbers and values marked as examples are not.  All
    other candidates are left out.
    """
    mixed = F.col("candidate").rlike("[0-9].*[A-Za-z].*[0-9]")
    example = F.concat("before", "candidate", "after").rlike(PLACEHOLDERS)
    secret = mixed & ~example & F.col("before").rlike(NAMES + "\\S*\\s*[=:]\\s*[\"']$")
    return (candidates.withColumn("is_secret", F.when(secret, 1).when(example | ~F.col("candidate").rlike("[0-9]")
                                                                      | F.col("candidate").rlike("^[0-9]+$"), 0))
            .where("is_secret is not null"))


def score_secrets(candidates: DataFrame, findings: DataFrame, sample_rows: int = 20_000, trees: int = 20) -> DataFrame:
    """Add ``score``, the share of trees' votes for a secret, to candidates with ``dictionary``.

    ``findings`` are candidates with a label ``is_secret`` of 1 or 0; at most
    ``sample_rows`` of each label, by a hash of the candidate, are learned from.
    Without findings of both labels nothing can be sorted out, and every candidate scores 1.
    """
    order = F.xxhash64("candidate", "before", "after")
    features = [F.expr(f).cast("double").alias(name) for name, f in FEATURES.items()]
    sides = [findings.where(F.col("is_secret") == label).orderBy(order).limit(sample_rows)
             .select(F.col("is_secret").cast("double").alias("label"), *features) for label in (0, 1)]
    if any(side.isEmpty() for side in sides):
        return candidates.withColumn("score", F.lit(1.0))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=6, seed=1)]).fit(sides[0].unionByName(sides[1]))
    named = candidates.select("*", *[c.alias(f"_{n}") for n, c in zip(FEATURES, features)])
    model.stages[0].setInputCols([f"_{n}" for n in FEATURES])
    return (model.transform(named).withColumn("score", vector_to_array("probability")[1])
            .select(*candidates.columns, "score"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every candidate in all documents with its score; ``is_secret`` from a score of one half."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = work_path(spark, "secret-candidates")
    with_dictionary(secret_candidates(docs, F.col("source")), docs).write.parquet(path)
    candidates = spark.read.parquet(path)
    return (score_secrets(candidates, labelled_by_rule(candidates))
            .select("doc_id", "number", "candidate", "score", (F.col("score") >= 0.5).alias("is_secret")))
