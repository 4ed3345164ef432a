"""Market basket co-occurrence counts without a self-join.

Members are deduplicated before the shuffle, so basket size is bounded by the catalog size regardless of
a group's row count. Identical baskets are then deduplicated with a count, so each distinct basket is
expanded into pairs only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import shuffle_partitions

MEMBERS_PER_BLOCK = 32


def collect_baskets(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Collect each group's distinct members into a sorted `basket` array."""
    return df.groupBy(group_col).agg(
        F.sort_array(F.collect_set(member_col)).alias("basket")
    )


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return each distinct `basket` with its occurrence count in `copies`."""
    return baskets.groupBy("basket").agg(F.count("*").alias("copies"))


def count_baskets_per_member(basket_counts: DataFrame) -> DataFrame:
    """Count the baskets containing each member, returning (member, baskets) rows."""
    members = basket_counts.select(F.explode("basket").alias("member"), "copies")
    return members.groupBy("member").agg(F.sum("copies").alias("baskets"))


def count_co_occurrences(basket_counts: DataFrame) -> DataFrame:
    """Count the baskets containing each pair, returning (member, other, together) rows in both directions."""
    # Spread large baskets across tasks. Each row holds one block of members plus all subsequent members.
    block_starts = F.sequence(F.lit(1), F.size("basket") - 1, F.lit(MEMBERS_PER_BLOCK))
    blocks = (
        basket_counts.where(F.size("basket") > 1)
        .withColumn("start", F.explode(block_starts))
        .select(F.slice("basket", "start", F.size("basket")).alias("rest"), "copies")
        .repartition(shuffle_partitions(basket_counts.sparkSession))
    )
    pair_counts = (
        blocks.select(
            "*",
            F.posexplode(F.slice("rest", 1, MEMBERS_PER_BLOCK)).alias(
                "offset", "member"
            ),
        )
        .select(
            "member",
            F.explode(F.slice("rest", F.col("offset") + 2, F.size("rest"))).alias(
                "other"
            ),
            "copies",
        )
        .groupBy("member", "other")
        .agg(F.sum("copies").alias("together"))
    )
    reversed_pair = F.struct(
        F.col("other").alias("member"), F.col("member").alias("other")
    )
    return pair_counts.select(
        F.inline(F.array(F.struct("member", "other"), reversed_pair)), "together"
    )
