"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied afterwards.

The ledger has a row for each document with its measurements and one long,
``failures``, with a bit for each rule that the document fails.  A policy is a
set of rules.  Changing a policy, or asking what a rule costs, reads the ledger
and not the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.measures import with_measures

# Each rule's condition holds for a document that fails it.  A rule's place is its bit: add new ones at the end.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "upper_case": "2 * n_upper > n_upper + n_lower and n_upper > 20",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "stutters": "100 * n_stutters > 20 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "exclamation": "100 * n_marks > 20 * n_words",
}

# Rules of each version of the policy.  A version is never changed once documents were chosen by it.
POLICIES: dict[str, list[str]] = {
    "base": ["few_words", "repeated_words"],
    "v1": list(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures`` of every document of ``docs``.

    A null text has no words.  Rows with null or equal ids keep a row each.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, condition in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return with_measures(docs).withColumn("failures", failures)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: ``(rule, failing, only_this)``.

    ``failing`` documents fail the rule; ``only_this`` of them would be kept
    without it.  One aggregation over distinct failure masks, of which there are few.
    """
    mask = policy_mask(policy)
    masks = (ledger.select(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed"))
             .groupBy("failed").count())
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, name in enumerate(RULES) if mask >> bit & 1])
    each = masks.select("failed", "count", F.inline(rules))
    total = lambda condition: F.sum(F.when(condition, F.col("count")).otherwise(0))
    return each.groupBy("rule").agg(total(F.col("failed").bitwiseAND(F.col("bit")) != 0).alias("failing"),
                                    total(F.col("failed") == F.col("bit")).alias("only_this"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict of every document: ``kept`` when it fails no rule of policy ``v1``."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures")
