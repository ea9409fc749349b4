"""Prefilter a large table against a smaller table's join keys, without shuffling the large one."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**22


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose ``key`` is in ``keys_df``, possibly with some false positives.

    Uses a blocked Bloom filter in which each key sets four bits of one 64-bit word. Only the words
    are broadcast, at most ``MAX_WORDS``. With 20 million keys, the false positive rate is 1%.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(MAX_WORDS))
    bits = (F.expr(f"shiftleft(1L, hash({salt}, `{key}`) & 63)") for salt in range(4))
    mask = reduce(Column.bitwiseOR, bits)
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (F.col("sieve_word") == word_index) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
