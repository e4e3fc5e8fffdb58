"""A size-bounded Bloom filter for dropping wide, non-matching rows before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillroll.sources.scratch import materialize

# Each key sets one bit in each of its block's eight words. At this load the false positive rate is about 0.1%.
KEYS_PER_BLOCK = 32

# Caps the bit array at 64 MB. Additional keys only raise the false positive rate.
MAX_BLOCKS = 1 << 20

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]


class KeyFilter:
    """A Bloom filter over the ``key`` values of a materialized table, including null.

    It has no false negatives and few false positives. Rows with equal keys always get the same result, so a
    downstream exact operation sees complete key groups.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._hash = xxhash64(col(key).cast("string"))
        self._n_blocks = min(keys_df.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        hashes = keys_df.select(
            self._hash.alias("hash"), self._block().alias("_block")
        ).repartition("_block")
        masks = (
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in _bit_positions(col("hash"))
        )
        self._blocks = materialize(
            hashes.groupBy("_block")
            .agg(*map(bit_or, masks))
            .toDF("_block", *_WORD_COLUMNS)
        )

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        """Add a non-null boolean column ``name`` flagging rows that pass the filter, without shuffling ``df``."""
        all_bits_set = least(
            *map(bit_get, _WORD_COLUMNS, _bit_positions(self._hash))
        ).eqNullSafe(1)
        joined = df.withColumn("_block", self._block()).join(
            broadcast(self._blocks), "_block", "left"
        )
        return joined.withColumn(name, all_bits_set).drop("_block", *_WORD_COLUMNS)

    def passing(self, df: DataFrame) -> DataFrame:
        return self.mark(df, "_passes").filter("_passes").drop("_passes")

    def failing(self, df: DataFrame) -> DataFrame:
        return self.mark(df, "_passes").filter("NOT _passes").drop("_passes")

    def _block(self) -> Column:
        return pmod(xxhash64(self._hash), self._n_blocks)


def _bit_positions(key_hash: Column) -> list[Column]:
    return [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORD_COLUMNS))
    ]
