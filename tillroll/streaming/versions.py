"""Streaming jobs that deduplicate receipt versions or upsert the latest versions into fact tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.concurrency import run_concurrently
from tillroll.exports import staging
from tillroll.exports.staging import RECEIPT_VERSION_SCHEMA
from tillroll.exports.typed import parse_receipts
from tillroll.schema import FACT_RECEIPT, FACT_RECEIPT_ITEM, RAW_RECEIPTS
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.tables import Tables, keyed
from tillroll.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    read_raw_stream,
    run_stream,
)
from tillroll.streaming.state import deduplicate_stream, filter_newer_versions

# The fact tables, extended with receipt version columns and the item index. Any query can use them as its source.
LIVE_RECEIPTS = replace(
    keyed(FACT_RECEIPT), schema=f"{FACT_RECEIPT.schema}, {RECEIPT_VERSION_SCHEMA}"
)
LIVE_ITEMS = replace(
    keyed(FACT_RECEIPT_ITEM), schema=f"{FACT_RECEIPT_ITEM.schema}, item_index int"
)

STREAM_QUARANTINE = "streamed_receipts_quarantine"

# Deduplication key: records that match on these columns are the same version of a receipt.
VERSION_COLUMNS = (
    "receipt_id",
    "modified_at",
    "user_id",
    "receipt_status",
    "total_spent",
)


def stream_receipt_dedup(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    schedule: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Append each receipt version to ``versions`` when first seen, dropping duplicates however late they arrive."""
    output = Editions(spark, output_dir)
    lines = read_raw_stream(Tables(spark, source), schedule, RAW_RECEIPTS)
    receipts = (
        parse_receipts(lines, item_columns=())
        .filter("receipt_id IS NOT NULL")
        .select(*VERSION_COLUMNS)
    )
    versions = deduplicate_stream(receipts)
    run_stream(
        "receipt_dedup",
        versions,
        output,
        schedule,
        lambda batch, edition: edition.write("versions", batch),
    )
    return output.read_appended("versions", receipts.schema)


def stream_receipt_upsert(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    schedule: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Upsert each receipt's latest version into ``LIVE_RECEIPTS`` and ``LIVE_ITEMS``, regardless of arrival order.

    Lines without a valid ID are appended to ``STREAM_QUARANTINE``. Returns each receipt with its ``item_count``.
    """
    output = Editions(spark, output_dir)

    def upsert_receipts(lines: DataFrame, edition: Edition) -> None:
        staged = edition.write("staged", staging.stage_receipts(lines))
        updates = edition.write(
            "revised",
            filter_newer_versions(staged, LIVE_RECEIPTS, output).drop("older"),
        )
        run_concurrently(
            spark,
            lambda: LIVE_RECEIPTS.upsert(
                output, edition, updates.select(LIVE_RECEIPTS.columns)
            ),
            lambda: LIVE_ITEMS.upsert(
                output, edition, staging.explode_receipt_items(updates), removed=updates
            ),
            lambda: edition.write(
                STREAM_QUARANTINE, staging.select_quarantine_rows(staged)
            ),
        )

    run_stream(
        "receipt_upsert",
        read_raw_stream(Tables(spark, source), schedule, RAW_RECEIPTS),
        output,
        schedule,
        upsert_receipts,
    )
    item_counts = (
        LIVE_ITEMS.read(output)
        .groupBy("receipt_id")
        .agg(count("*").alias("item_count"))
    )
    receipts = LIVE_RECEIPTS.read(output).select(*VERSION_COLUMNS)
    return receipts.join(item_counts, "receipt_id", "left").fillna({"item_count": 0})
