"""Filter out most non-matching rows before a shuffle, when the key set is too large to broadcast.

Uses a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a table. Each key hashes
to one row of eight 64-bit words and sets a bit in each. The filter is built in a single aggregation with
map-side combining, and applied as a broadcast semi join against a table of predetermined size.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS_PER_ROW = 8
_ROW_BITS = 64 * _WORDS_PER_ROW
# Bits per key, giving false positive rates of about 0.1% and 10% respectively.
_AMPLE_BITS, _FEWEST_BITS = 16, 6


def get_filter_capacity(spark: SparkSession) -> int:
    """Return how many keys the largest filter can hold at a useful false positive rate."""
    return _get_max_filter_bits(spark) // _FEWEST_BITS


def apply_bloom_filter(
    df: DataFrame, key_hash: Column, build_df: DataFrame, expected_num_keys: int
) -> DataFrame:
    """Keep the rows of ``df`` whose 64-bit ``key_hash`` occurs in ``build_df``, plus a few false positives.

    ``expected_num_keys`` estimates the distinct keys in ``build_df``. A poor estimate never drops a match; it only adds false positives.
    """
    num_slots = max(
        math.ceil(
            min(expected_num_keys * _AMPLE_BITS, _get_max_filter_bits(df.sparkSession))
            / _ROW_BITS
        ),
        1,
    )
    slot = pmod(xxhash64(key_hash), lit(num_slots))
    bits = {
        f"bloom_{word}": call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int"),
        )
        for word in range(_WORDS_PER_ROW)
    }
    bloom_filter = build_df.groupBy(slot.alias("bloom_slot")).agg(
        *[bit_or(bit).alias(name) for name, bit in bits.items()]
    )
    is_set = [col(name).bitwiseAND(bit) != 0 for name, bit in bits.items()]
    return df.join(
        broadcast(bloom_filter),
        reduce(operator.and_, is_set, slot == col("bloom_slot")),
        "left_semi",
    )


def _get_max_filter_bits(spark: SparkSession) -> int:
    """Return the session's size limit for Spark's runtime Bloom filters (8 MB by default), which also applies here."""
    return int(spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.maxNumBits"))
