"""Product recommendations using item-based collaborative filtering on co-purchases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import or_zero, safe_divide
from tillwise.functions.times import day_of
from tillwise.operators.baskets import (
    collect_baskets,
    count_co_occurrences,
    count_baskets_per_member,
    deduplicate_baskets,
)
from tillwise.operators.hot_keys import left_join_children
from tillwise.session import shuffle_partitions
from tillwise.sources.scratch import checkpoint

# Pseudo-count added to each product's buyer count to shrink the affinities of rarely sold products.
SHRINKAGE_BUYERS = 20

# Weight of a product's popularity (its share of all buyers) in its score.
POPULARITY_WEIGHT = 0.5


def recommend_products(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 5,
) -> DataFrame:
    """Return the `top_k` highest-scoring products that each customer had not bought before the cutoff.

    A product's score is the mean, over the customer's products, of the share of their buyers who also
    bought it, plus a weighted popularity term. Identical purchase histories are scored only once.
    """
    purchases = (
        items.select("order_id", "product_id")
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(
            orders.where(day_of("created_at") < cutoff).select("order_id", "user_id"),
            "order_id",
        )
    )
    fingerprint = F.md5(F.col("basket").cast("string"))
    customers = checkpoint(
        collect_baskets(purchases, "user_id", "product_id").withColumn(
            "fingerprint", fingerprint
        )
    )
    histories = checkpoint(
        deduplicate_baskets(customers).withColumn(
            "history", F.monotonically_increasing_id()
        )
    )

    # Products never co-purchased with a history are scored on popularity alone, so only the most popular can
    # qualify. Look up `top_k` of them, plus the basket size to allow for products the customer already owns.
    lookup_keys = F.concat(
        F.transform("basket", lambda product: _lookup_key("bought", product)),
        F.transform(
            F.sequence(F.lit(1), F.size("basket") + top_k),
            lambda rank: _lookup_key("popular", rank),
        ),
    )
    history_keys = histories.select(
        "history",
        F.size("basket").alias("products"),
        F.explode(lookup_keys).alias("clue"),
    )
    # Every history looks up the top popularity ranks, so replicate those hot keys' candidates to avoid join skew.
    candidates = left_join_children(
        checkpoint(_generate_candidates(histories, products)), history_keys, "clue"
    )
    score = (
        F.sum("affinity") / F.max("products") + F.max("popularity") * POPULARITY_WEIGHT
    )
    rank_window = Window.partitionBy("history").orderBy(F.desc("score"), "product_id")
    recommendations = checkpoint(
        candidates.where(F.col("history").isNotNull())
        .repartition(shuffle_partitions(orders.sparkSession), "history")
        .select("history", "products", F.inline("suggestions"))
        .groupBy("history", "product_id")
        .agg(score.alias("score"), F.bool_or("is_owned").alias("is_owned"))
        .where(~F.col("is_owned"))
        .withColumn("offer_rank", F.row_number().over(rank_window))
        .where(F.col("offer_rank") <= top_k)
        .groupBy("history")
        .agg(
            F.collect_list(F.struct("offer_rank", "product_id", "score")).alias(
                "offers"
            )
        )
        .join(histories.select("history", fingerprint.alias("fingerprint")), "history")
    )
    return left_join_children(
        recommendations, customers.drop("basket"), "fingerprint"
    ).select("user_id", F.inline("offers"))


def _lookup_key(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(prefix), value.cast("string"))


def _generate_candidates(histories: DataFrame, products: DataFrame) -> DataFrame:
    """Return `suggestions` per lookup key: a product and its co-purchases, or the product at a popularity rank."""
    buyer_counts = count_baskets_per_member(histories)
    total_buyers = histories.agg(F.sum("copies")).scalar()
    catalogue = products.join(
        buyer_counts.toDF("product_id", "buyers"), "product_id", "left"
    ).select(
        "product_id", or_zero(safe_divide("buyers", total_buyers)).alias("popularity")
    )
    # This unpartitioned window has one row per product, so it scales with the catalogue, not with sales.
    popularity_rank = F.row_number().over(
        Window.orderBy(F.desc("popularity"), "product_id")
    )
    popular = catalogue.withColumns(
        {"clue": _lookup_key("popular", popularity_rank), "affinity": F.lit(0)}
    )
    owned = catalogue.withColumns(
        {"clue": _lookup_key("bought", F.col("product_id")), "is_owned": F.lit(True)}
    )
    # Decimal sums are order-independent, which keeps score ties deterministic.
    affinity = safe_divide("together", F.col("baskets") + SHRINKAGE_BUYERS).cast(
        "decimal(8,7)"
    )
    co_purchases = (
        count_co_occurrences(histories)
        .join(buyer_counts, "member")
        .select(_lookup_key("bought", F.col("member")), "other", affinity)
        .toDF("clue", "product_id", "affinity")
    )
    candidates = (
        co_purchases.join(catalogue, "product_id")
        .unionByName(popular)
        .unionByName(owned, allowMissingColumns=True)
    )
    suggestion = F.struct(
        "product_id",
        "affinity",
        "popularity",
        F.col("is_owned").isNotNull().alias("is_owned"),
    )
    return candidates.groupBy("clue").agg(
        F.collect_list(suggestion).alias("suggestions")
    )
