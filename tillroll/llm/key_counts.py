"""Count 64-bit keys, such as words or byte n-grams, across a corpus and sum their values per document."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from tillroll.llm.frames import (
    ROW_KEY,
    select_keyed_texts,
    map_batches,
    text_udf,
    with_struct_fields,
)
from tillroll.llm.words import iter_blocks, make_list_array, make_struct_array
from tillroll.sources.scratch import materialize, materialized

# Maps a block of texts to a flat int64 array of keys and the offsets that delimit each text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Maximum number of keys to broadcast. A key qualifies if its share of all occurrences exceeds 1 / MAX_FREQUENT_KEYS.
MAX_FREQUENT_KEYS = 1 << 22

_KEYS_PER_BATCH = 1 << 22


def compute_partial_counts(docs: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Return partial counts (``key``, ``n``) for batches of a few million keys. Sum ``n`` by key to get totals."""
    return map_batches(
        docs.select("text"), partial(_count, keys_of), "key long, n long"
    )


@materialized
def sum_values(docs: DataFrame, keys_of: KeyExtractor, table: DataFrame) -> DataFrame:
    """Return the key count (``n_keys``), known key count (``n_known``) and value sum (``total``) per ``ROW_KEY``.

    ``table`` is a materialized lookup table with ``value``, ``known`` and the occurrence count ``uses`` for every
    ``key`` in the documents. It grows with the corpus, so only frequent keys are broadcast. These account for most
    occurrences and are exactly the keys that would skew a join. The remaining keys use a shuffle join.
    """
    spark = docs.sparkSession
    (total_uses,) = table.agg(coalesce(F.sum("uses"), lit(0))).first()
    is_frequent = col("uses") > total_uses // MAX_FREQUENT_KEYS
    keys, values, known = map(
        np.asarray,
        table.where(is_frequent).select("key", "value", "known").toArrow().columns,
    )
    frequent = spark.sparkContext.broadcast(
        (pd.Index(keys), np.append(values, 0.0), np.append(known, False))
    )

    result_type = "n_keys long, n_known long, total double, rare_keys array<long>"
    sum_udf = text_udf(spark, partial(_sum_frequent, keys_of, frequent), result_type)
    partial_sums = materialize(
        with_struct_fields(select_keyed_texts(docs), sum_udf("text"))
        .withColumn("entry", monotonically_increasing_id())
        .drop("text")
    )
    rare_sums = (
        partial_sums.select("entry", explode("rare_keys").alias("key"))
        .join(table.where(~is_frequent), "key")
        .groupBy("entry")
        .agg(count_if("known").alias("rare_known"), F.sum("value").alias("rare_total"))
    )
    return (
        partial_sums.drop("rare_keys")
        .join(rare_sums, "entry", "left")
        .groupBy(ROW_KEY)
        .agg(
            expr("min(n_keys) AS n_keys"),
            expr("min(n_known + coalesce(rare_known, 0)) AS n_known"),
            expr("min(total + coalesce(rare_total, 0)) AS total"),
        )
    )


def _count(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_buffer = []

    def flush_counts() -> pa.RecordBatch:
        keys = np.concatenate(key_buffer)
        key_buffer.clear()
        return pa.record_batch(list(np.unique(keys, return_counts=True)), ["key", "n"])

    for batch in batches:
        for block in iter_blocks(batch["text"]):
            key_buffer.append(keys_of(batch["text"][block])[0])
            if sum(map(len, key_buffer)) >= _KEYS_PER_BATCH:
                yield flush_counts()
    if key_buffer:
        yield flush_counts()


def _sum_frequent(
    keys_of: KeyExtractor, frequent: Broadcast, texts: pa.Array
) -> pa.Array:
    """Sum the values of each text's frequent keys and collect its rare keys.

    Every text must have at least one key. Rare keys map to index -1, where the lookup arrays hold a zero sentinel.
    """
    index, values, known = frequent.value
    keys, offsets = keys_of(texts)
    positions = index.get_indexer(keys)
    rare_indices = np.flatnonzero(positions < 0)
    return make_struct_array(
        n_keys=np.diff(offsets),
        n_known=np.add.reduceat(known[positions], offsets[:-1], dtype=np.int64),
        total=np.add.reduceat(values[positions], offsets[:-1]),
        rare_keys=make_list_array(
            keys[rare_indices], np.searchsorted(rare_indices, offsets)
        ),
    )
