"""Products that share their audience, from the clicks in the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.operators.ranking import top_n_per_group
from regweave.plans.logs import topic_field
from regweave.session import stored
from regweave.sources.tables import Tables

# Users who clicked more products than this, such as crawlers, are not expanded into pairs of products.
MANY_PRODUCTS = 3000


def shared_audiences(clicks: DataFrame, n: int = 5, many: int = MANY_PRODUCTS) -> DataFrame:
    """The ``n`` products that share most of each product's audience, by distinct ``(user, product)`` rows.

    ``score`` is the number of users in both audiences divided by those in at least one.
    Users with up to ``many`` products are expanded into pairs.  The other users,
    who are few, form a set on each product.  Only the digest of a set stands beside products, and
    the users that two sets share are counted once for all products that have them.  Among products with equal
    sets, those with the smallest audiences score highest, so the first ``n + 1`` of
    them are enough for products that no other user links.  The result is exact.
    """
    clicks = stored(clicks.distinct(), "product-users")
    users = clicks.groupBy("user").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > many).select("user", F.lit(True).alias("_heavy"))
    clicks = stored(clicks.join(users, "user", "left"), "product-users")
    heavy = F.array_sort(F.collect_set(F.when(F.col("_heavy"), F.col("user"))))
    products = stored(clicks.groupBy("product").agg(F.count(F.lit(1)).alias("size"), heavy.alias("heavy"))
                      .select("product", "size", F.when(F.size("heavy") > 0, F.sha2(F.to_json("heavy"), 256)).alias("heavy")), "products")

    light = clicks.where("_heavy is null")
    other = light.select("user", F.col("product").alias("related"))
    pairs = light.join(other, "user").where("product < related").groupBy("product", "related").agg(F.count(F.lit(1)).alias("users"))
    pairs = stored(pairs, "product-pairs")
    both = pairs.unionByName(pairs.select(F.col("related").alias("product"), F.col("product").alias("related"), "users"))

    # Products with equal sets of heavy users, and the smallest of them; the first one stands for the set.
    sets = stored(top_n_per_group(products.where("heavy is not null"), ["heavy"], ["size", "product"], n + 1), "smallest-products")
    by_user = clicks.where("_heavy").join(sets.where("rank = 1").select("product", "heavy"), "product").select("heavy", "user")
    meeting = stored(by_user.join(by_user.select("user", F.col("heavy").alias("other")), "user")
                     .groupBy("heavy", "other").agg(F.count(F.lit(1)).alias("common")), "shared-heavy-users")
    linked = (products.join(meeting, "heavy").join(sets.select(F.col("heavy").alias("other"), F.col("product").alias("related")), "other")
              .where("product != related").select("product", "related", F.lit(0).alias("users")))

    sides = [products.select(F.col("product").alias(c), F.col("size").alias(f"size_{c}"), F.col("heavy").alias(h))
             for c, h in (("product", "heavy"), ("related", "other"))]
    users = F.col("users") + F.coalesce("common", F.lit(0))
    scored = (both.unionByName(linked).groupBy("product", "related").agg(F.sum("users").alias("users"))
              .join(sides[0], "product").join(sides[1], "related").join(meeting, ["heavy", "other"], "left").withColumn("users", users)
              .withColumn("score", F.col("users") / (F.col("size_product") + F.col("size_related") - F.col("users"))))
    return top_n_per_group(scored, ["product"], [F.col("score").desc(), "related"], n).select("product", "rank", "related", "users", "score")


def related_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five recommendations for each product: those clicked by most of the same users."""
    log = Tables(spark, tables_dir)["log_messages"]
    clicks = log.where(F.col("topic") == "product_click").select(
        topic_field("product_click", "user").alias("user"), topic_field("product_click", "product").alias("product"))
    return shared_audiences(clicks.where("user is not null and product is not null"))
