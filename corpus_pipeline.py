"""Five-stage pipeline that converts raw documents into training tokens using ``tillroll.llm``.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns,
regardless of their names, and every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER
"""

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import build_session
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.frames import configure_session, read_table
from tillroll.llm.mixing import explode_copies
from tillroll.llm.near_duplicates import keep_one_of_each_group
from tillroll.llm.quality_rules import apply_quality_rules
from tillroll.llm.queries import build_standard_mix, store_and_verify
from tillroll.sources.files import read_parquet
from tillroll.sources.scratch import create_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or whose source mostly fails."""
    return _apply_preserving_columns(
        docs, lambda df: apply_quality_rules(df, col("source")).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% overlap of five-word shingles).

    If that id has multiple rows, one is chosen deterministically. Rows with a null id are not clustered, so only
    their exact duplicates are removed.
    """
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the standard mix, with at most two copies of each. Rows with no words are dropped."""
    return _apply_preserving_columns(
        docs, lambda df: explode_copies(build_standard_mix(df))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicate and empty ones, to a token store and return their locations and checksums."""
    return store_and_verify(docs, output_dir)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("token_store", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's report.

    Each stage writes to its own named subdirectory of ``output_dir``, which must be new. The default is a shared
    scratch directory that exists for the lifetime of the application.
    """
    base_dir = output_dir or create_scratch_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = read_parquet(spark, [f"{base_dir}/{name}"], docs.schema)
    return last_stage(spark, docs, sf_dir, f"{base_dir}/{last_name}")


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, temporarily aliasing all columns but id, text and source to avoid name collisions."""
    configure_session(docs.sparkSession)
    input_cols = ["doc_id", "text", "source"]
    aliases = [
        name if name in input_cols else f"column_{position}"
        for position, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


if __name__ == "__main__":
    run(build_session("corpus pipeline"), *sys.argv[1:]).show()
