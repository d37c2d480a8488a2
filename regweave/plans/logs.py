"""Batch analytics over the message log (``log_messages``).

Log values are space-separated fields whose meaning depends on the topic:

=============  ==========================
topic          fields
=============  ==========================
product_click  user, product, category
search         user, term
ad_click       day (yyyyMMdd), user
text           free text
=============  ==========================

Every job takes ``(spark, tables_dir)`` and reads ``log_messages.parquet``;
filters on ``topic`` reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.functions import text as T
from regweave.functions.dates import period_rollup, period_shards, shard_suffix
from regweave.operators.ranking import top_k, top_n_per_group
from regweave.session import use_utc, work_path
from regweave.sources.tables import Tables

# Field positions (1-based) of each topic's named fields.
TOPIC_FIELDS = {
    "product_click": {"user": 1, "product": 2, "category": 3},
    "search": {"user": 1, "term": 2},
    "ad_click": {"day": 1, "user": 2},
}
NAMED_FIELDS = ["user", "product", "category", "term", "day"]


def topic_field(topic: str, name: str, value: str = "value") -> Column:
    """One named field of a topic's value, null when the line is shorter."""
    return T.field(value, TOPIC_FIELDS[topic][name])


def parse_fields(df: DataFrame) -> DataFrame:
    """Add the named fields (user, product, category, term, day) by topic; others are null."""
    cols = []
    for name in NAMED_FIELDS:
        expr = None
        for topic, spec in TOPIC_FIELDS.items():
            if name in spec:
                cond, val = F.col("topic") == topic, T.field("value", spec[name])
                expr = F.when(cond, val) if expr is None else expr.when(cond, val)
        cols.append(expr.alias(name))
    return df.select("*", *cols)


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its named fields split out by topic."""
    log = Tables(spark, tables_dir)["log_messages"]
    return parse_fields(log).select("topic", "kafka_partition", "kafka_offset", "ts", *NAMED_FIELDS)


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each token over lines; partial counts are combined map-side."""
    words = lines.select(F.explode(T.tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def distinct_first_token(lines: DataFrame, col: str = "value", out: str = "user") -> DataFrame:
    """Distinct first tokens of lines that are not null, empty or exactly one space."""
    c = F.col(col)
    kept = lines.where(c.isNotNull() & ~c.isin("", " "))
    return kept.select(F.substring_index(c, " ", 1).alias(out)).distinct()


def distinct_log_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of click and search lines, by each line's first token."""
    log = Tables(spark, tables_dir)["log_messages"]
    return distinct_first_token(log.where(F.col("topic").isin("product_click", "search")))


def _search_users(log: DataFrame) -> DataFrame:
    return (log.where(F.col("topic") == "search")
            .select(topic_field("search", "user").alias("user")).where(F.col("user").isNotNull()))


def _ad_users(log: DataFrame) -> DataFrame:
    return (log.where(F.col("topic") == "ad_click")
            .select(topic_field("ad_click", "user").alias("user")).where(F.col("user").isNotNull()))


def union_user_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of searching users and ad-clicking users, duplicates kept."""
    log = Tables(spark, tables_dir)["log_messages"]
    return _search_users(log).unionByName(_ad_users(log))


def common_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who both searched and clicked ads, each once."""
    log = Tables(spark, tables_dir)["log_messages"]
    return _search_users(log).intersect(_ad_users(log))


def search_counts(log: DataFrame) -> DataFrame:
    """``(term, searches)`` over search messages, redeliveries included."""
    return (log.where(F.col("topic") == "search")
            .select(topic_field("search", "term").alias("term"))
            .where(F.col("term").isNotNull())
            .groupBy("term").agg(F.count(F.lit(1)).alias("searches")))


def top_search_terms(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most searched terms over the whole log, ties to the smaller term."""
    log = Tables(spark, tables_dir)["log_messages"]
    best = top_k(search_counts(log), [F.col("searches").desc(), F.col("term")], k)
    return best.select("rank", "term", "searches")


def click_pairs(log: DataFrame) -> DataFrame:
    """Product clicks as ``(ts, category, product)``; rows missing either are dropped."""
    return (log.where(F.col("topic") == "product_click")
            .select("ts", topic_field("product_click", "category").alias("category"),
                    topic_field("product_click", "product").alias("product"))
            .where(F.col("category").isNotNull() & F.col("product").isNotNull()))


def daily_top_products(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most clicked products per category and UTC day."""
    use_utc(spark)
    log = Tables(spark, tables_dir)["log_messages"]
    counts = (click_pairs(log).withColumn("day", F.to_date("ts"))
              .groupBy("day", "category", "product").agg(F.count(F.lit(1)).alias("clicks")))
    best = top_n_per_group(counts, ["day", "category"], [F.col("clicks").desc(), F.col("product")], n)
    return best.select("day", "category", "rank", "product", "clicks")


def approx_distinct_users_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct message keys per topic and epoch-aligned hour.

    HyperLogLog sketches, which count small sets exactly, are merged
    map-side, so a heavy user or topic never gathers its keys in one place.
    """
    use_utc(spark)
    log = Tables(spark, tables_dir)["log_messages"].where(F.col("msg_key").isNotNull())
    return (log.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "topic")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("msg_key", 14)).alias("users")))


def log_traffic_rollup(spark: SparkSession, tables_dir: str, minutes: int = 15) -> DataFrame:
    """Messages and distinct keys per topic in epoch-aligned periods of ``minutes``."""
    log = Tables(spark, tables_dir)["log_messages"]
    return period_rollup(log, "ts", f"{minutes} minutes",
                         {"messages": F.count(F.lit(1)), "keys": F.count_distinct("msg_key")}, keys=["topic"])


def log_period_shards(spark: SparkSession, tables_dir: str, interval: int = 7) -> DataFrame:
    """Daily, weekly and monthly shard suffixes of each message; the messages are
    written into one folder per suffix of the chosen ``interval``."""
    use_utc(spark)
    log = Tables(spark, tables_dir)["log_messages"]
    sharded = log.select("*", *[shard_suffix("ts", i).alias(f"shard_{i}") for i in (1, 7, 30)])
    stored = period_shards(sharded, "ts", interval, work_path(spark, "log_shards"))
    return stored.select("kafka_partition", "kafka_offset", "ts",
                         *[F.col(f"shard_{i}").cast("string") for i in (1, 7, 30)])


def text_word_count(spark: SparkSession, path: str) -> DataFrame:
    """Word counts over the lines of a text folder."""
    from regweave.sources.tables import text_scan
    return word_count(text_scan(spark, path))
