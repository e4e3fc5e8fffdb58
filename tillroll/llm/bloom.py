"""Size-bounded Bloom filters that pre-filter join inputs to avoid shuffling wide rows that can't match."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from tillroll.shipping import ship_library

# Bits allocated per key, capped at MAX_BITS in total. A saturated filter only sends more false positives to the join.
BITS_PER_KEY = 256
MAX_BITS = 1 << 28


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a materialized, single-column DataFrame of 64-bit hashes.

    Each hash sets two bits in one 64-bit word.
    """
    keys = hashes.toDF("key")
    n_words = max(1, min(keys.count() * BITS_PER_KEY, MAX_BITS) // 64)
    nonzero_words = (
        keys.groupBy(expr(f"shiftrightunsigned(key, 12) % {n_words}"))
        .agg(
            expr(
                "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63)))"
            )
        )
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def may_hold(words: Broadcast, hashes: np.ndarray) -> np.ndarray:
    probed_words = words.value[((hashes >> 12) % len(words.value)).view(np.int64)]
    return (
        (probed_words >> (hashes & 63)) & (probed_words >> ((hashes >> 6) & 63)) & 1
    ).astype(bool)


def might_contain(materialized_df: DataFrame, key: str) -> Column:
    """Test whether each row's integer ``key``, including null, may be in ``materialized_df``.

    There may be a few false positives, but no false negatives.
    """
    key_hash = xxhash64(col(key).cast("long"))
    ship_library(materialized_df.sparkSession)
    probe = partial(may_hold, build_bloom_filter(materialized_df.select(key_hash)))

    def probe_batch(hashes: pa.Array) -> pa.Array:
        return pa.array(probe(hashes.to_numpy().view(np.uint64)))

    return arrow_udf(probe_batch, "boolean")(key_hash)


def bloom_anti_join(df: DataFrame, materialized_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` against ``materialized_df`` with a Bloom pre-filter. Intended for joins where few keys match."""
    may_match = might_contain(materialized_df, key)
    return df.filter(~may_match).unionByName(
        df.filter(may_match).join(materialized_df, key, "left_anti")
    )
