"""Shared DataFrame helpers for running NumPy code in Spark tasks and joining results back to documents."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    inline,
    lit,
    transform,
    xxhash64,
)

from tillroll.llm.bloom import might_contain
from tillroll.llm.words import iter_blocks
from tillroll.session import configure
from tillroll.shipping import ship_library
from tillroll.sources.files import read_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite join key between results and input rows. The id alone may be duplicated or null.
ROW_KEY = ["doc_id", "text_key"]

# These only limit memory and disk usage, so values set by the cluster take precedence.
PREFERRED_SETTINGS = {
    # A row limit alone doesn't bound the size of a batch of long texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Every step materializes its result, so its shuffle files can be deleted when it finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session for processing long texts."""
    for name, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return configure(spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(configure_session(spark), [f"{folder}/{name}.parquet"])


def text_udf(
    spark: SparkSession, function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function(texts, *other_columns)`` on blocks of about 1 MB of text."""
    ship_library(configure_session(spark))

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(*(column[block] for column in columns))
                for block in iter_blocks(columns[0])
            ]
        )

    return arrow_udf(apply_in_blocks, result_type)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(configure_session(df.sparkSession))
    return df.mapInArrow(function, schema)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``ROW_KEY`` columns and ``text``."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_key"), "text"
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique on ``ROW_KEY``, to ``docs``. Unmatched documents get nulls."""
    result_cols = [name for name in results.columns if name not in ROW_KEY]
    doc_key, result_id, result_key = (
        unique_column_name(docs, name)
        for name in ("own_key", "result_id", "result_key")
    )
    keyed_docs = docs.drop(*result_cols).withColumn(doc_key, xxhash64("text"))
    results = results.withColumnsRenamed({"doc_id": result_id, "text_key": result_key})
    join_condition = col("doc_id").eqNullSafe(col(result_id)) & (
        col(doc_key) == col(result_key)
    )
    return keyed_docs.join(results, join_condition, "left").drop(
        doc_key, result_id, result_key
    )


def join_sparse_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like ``join_results``, for sparse materialized results. Only documents that pass a Bloom filter are shuffled."""
    is_candidate = might_contain(results, "doc_id")
    result_fields = [field for field in results.schema if field.name not in ROW_KEY]
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name) for field in result_fields
    )
    unmatched_docs = (
        docs.filter(~is_candidate)
        .drop(*(field.name for field in result_fields))
        .select("*", *null_cols)
    )
    return join_results(docs.filter(is_candidate), results).union(unmatched_docs)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns. Using a generator stops the optimizer from evaluating it twice."""
    fields = df.select(struct.alias("fields")).schema[0].dataType.names
    temp_names = [unique_column_name(df, field) for field in fields]
    expanded_df = df.select("*", inline(array(struct)).alias(*temp_names))
    return expanded_df.drop(*fields).withColumnsRenamed(dict(zip(temp_names, fields)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def quote_columns(names: Sequence[str]) -> list[str]:
    """Quote column names so that ``select`` treats them literally, even if they contain dots."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]
