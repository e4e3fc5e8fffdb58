"""Helpers for maintaining state across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, expr, lit, struct

from tillroll.exports.staging import RECEIPT_VERSION_COLUMNS
from tillroll.operators.joins import in_any_key_range
from tillroll.operators.rows import union_all
from tillroll.sources.editions import Editions
from tillroll.sources.keyed_table import KeyedTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    ``dropDuplicates`` would send every duplicate of a row to one task. Partial aggregation combines duplicates
    before the shuffle: a row is new exactly when its earliest and latest batch timestamps are equal.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def filter_newer_versions(
    incoming: DataFrame, receipts: KeyedTable, output: Editions
) -> DataFrame:
    """Return incoming receipts that are new or newer than their row in ``receipts``, with that row as ``older``.

    ``incoming`` should already be materialized.
    """
    existing = receipts.read(
        output, in_any_key_range(incoming, "receipt_id")
    ).selectExpr("receipt_id", "struct(*) AS older")
    new_version, old_version = (
        struct(*(col(prefix + name).alias(name) for name in RECEIPT_VERSION_COLUMNS))
        for prefix in ("", "older.")
    )
    return (
        incoming.filter("receipt_id IS NOT NULL")
        .join(existing, "receipt_id", "left")
        .filter(new_version > old_version)
    )


def compute_running_totals(
    totals: KeyedTable, output: Editions, increments: DataFrame
) -> DataFrame:
    """Return updated running totals for the keys in ``increments``, which should already be materialized."""
    existing = totals.read(output, in_any_key_range(increments, totals.key[0]))
    sum_exprs = (
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in existing.schema
        if field.name not in totals.key
    )
    return (
        union_all([existing, increments.withColumn("touched", lit(True))])
        .groupBy(*totals.key)
        .agg(*sum_exprs, bool_or("touched").alias("touched"))
        .filter("touched")
        .drop("touched")
    )
