"""Bitmap prefilter that avoids shuffling every text when only some documents are needed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.scratch import checkpoint

BITS_PER_KEY = 32
MAX_BITMAP_WORDS = 1 << 20


def might_contain(key: Column, keys: DataFrame) -> Column:
    """Return a predicate that tests whether `key` may be in the single-column DataFrame `keys`.

    The predicate is never null and has no false negatives, even for null keys. It uses a hashed bitmap of at most
    8 MB. False positives increase with the number of keys, so an exact join or aggregation must follow; the bitmap
    only reduces its input. `key` must have the same type as the column of `keys`.
    """
    num_words = min(keys.count() * BITS_PER_KEY // 64 + 1, MAX_BITMAP_WORDS)

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        return F.pmod(F.shiftright(hashed, 6), num_words), hashed.bitwiseAND(63).cast(
            "int"
        )

    word_idx, bit_idx = get_bit_position(keys[0])
    one = F.lit(1).cast("long")
    bit_masks = keys.select(
        word_idx.alias("word"), F.call_function("shiftleft", one, bit_idx).alias("bits")
    )
    zero_words = keys.sparkSession.range(num_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    bitmap_words = (
        bit_masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = checkpoint(
        bitmap_words.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )
    word_idx, bit_idx = get_bit_position(key)
    return F.getbit(F.get(bitmap.scalar(), word_idx.cast("int")), bit_idx) == 1
