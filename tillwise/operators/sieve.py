"""Bloom filtering to drop non-matching rows at scan time, before a join shuffles them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words to broadcast. With ten million keys, the false positive rate is about 20%.
WORDS = 2**19


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose integer `key` appears in `keys_df`, plus some false positives."""
    key_hash = F.xxhash64(F.col(key).cast("long"))

    def bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    word_index = F.pmod(key_hash, F.lit(WORDS))
    mask = bit_mask(32).bitwiseOR(bit_mask(48))
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
