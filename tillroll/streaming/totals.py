"""Streaming aggregations: receipt totals by hour and status, and daily top brands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillroll.analytics.business import brand_names, rank_brands
from tillroll.concurrency import run_concurrently
from tillroll.exports.staging import RECEIPT_VERSION_SCHEMA, stage_receipts
from tillroll.exports.typed import parse_receipts
from tillroll.functions.dates import epoch_days, truncate_to_hour
from tillroll.operators.joins import lookup, in_any_key_range
from tillroll.operators.rows import union_all
from tillroll.schema import RAW_RECEIPTS
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.tables import Tables
from tillroll.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    read_raw_stream,
    run_stream,
)
from tillroll.streaming.state import (
    compute_running_totals,
    deduplicate_stream,
    filter_newer_versions,
)

# Each receipt's latest contribution to the hourly totals, stored so that a newer version can retract it.
RECEIPT_CONTRIBUTIONS = KeyedTable(
    "receipt_shares",
    "receipt_id string, window_start timestamp_ntz, receipt_status string, total_spent decimal(10,2), "
    f"purchased_item_count int, {RECEIPT_VERSION_SCHEMA}",
    key=("receipt_id",),
    layout=("receipt_id",),
)

HOURLY_TOTALS = KeyedTable(
    "hourly_totals",
    "day int, window_start timestamp_ntz, receipt_status string, receipt_count bigint, "
    "spend decimal(38,2), with_spend bigint, items bigint, with_items bigint",
    key=("day", "window_start", "receipt_status"),
    layout=("window_start",),
    visible="receipt_count > 0",
)

# Stores every brand's count and rank, since any brand may later reach the top N. A batch replaces entire days.
DAILY_BRAND_RANKS = KeyedTable(
    "daily_brand_ranks",
    "scan_date date, brand_rank bigint, brand_name string, receipt_count bigint",
    key=("scan_date",),
    layout=("scan_date",),
)


def stream_hourly_status_totals(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    schedule: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
) -> DataFrame:
    """Maintain receipt counts, average spend and item totals per UTC scan hour and status.

    Only a receipt's latest version is counted: an update retracts the previous version's contribution.
    """
    output = Editions(spark, output_dir)

    def update_totals(lines: DataFrame, edition: Edition) -> None:
        staged = stage_receipts(lines, item_columns=()).filter("receipt_id IS NOT NULL")
        contributions = staged.withColumn(
            "window_start", truncate_to_hour("scanned_at")
        ).select(RECEIPT_CONTRIBUTIONS.columns)
        updates = edition.write(
            "revised",
            filter_newer_versions(
                edition.write("arrived", contributions), RECEIPT_CONTRIBUTIONS, output
            ),
        )
        totals = compute_running_totals(HOURLY_TOTALS, output, _compute_deltas(updates))
        run_concurrently(
            spark,
            lambda: HOURLY_TOTALS.upsert(output, edition, totals),
            lambda: RECEIPT_CONTRIBUTIONS.upsert(
                output, edition, updates.drop("older")
            ),
        )

    raw_stream = read_raw_stream(Tables(spark, source), schedule, RAW_RECEIPTS)
    run_stream("hourly_status_totals", raw_stream, output, schedule, update_totals)
    return HOURLY_TOTALS.read(output).selectExpr(
        "window_start",
        "receipt_status",
        "receipt_count",
        "try_divide(double(spend), with_spend) AS avg_spend",
        "if(with_items > 0, items, NULL) AS total_items",
    )


def stream_brand_leaders(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    schedule: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    top: int = 5,
) -> DataFrame:
    """Maintain brand rankings by distinct receipt count per UTC scan date, and return each day's ``top`` brands."""
    tables = Tables(spark, source)
    output = Editions(spark, output_dir)

    def update_ranks(batch: DataFrame, edition: Edition) -> None:
        batch_counts = batch.groupBy("scan_date", "brand_name").agg(
            count("*").alias("receipt_count")
        )
        increments = edition.write("increments", batch_counts)
        ranks_in_range = DAILY_BRAND_RANKS.read(
            output, in_any_key_range(increments, "scan_date")
        )
        existing = lookup(
            ranks_in_range,
            increments.select("scan_date").distinct(),
            "scan_date",
            "left_semi",
        )
        counts = (
            union_all([existing, increments])
            .groupBy("scan_date", "brand_name")
            .agg(F.sum("receipt_count").alias("receipt_count"))
        )
        DAILY_BRAND_RANKS.upsert(output, edition, rank_brands(counts, "scan_date"))

    receipt_brands = (
        parse_receipts(
            read_raw_stream(tables, schedule, RAW_RECEIPTS), item_columns=["brand_id"]
        )
        .filter("receipt_id IS NOT NULL AND scanned_at IS NOT NULL")
        .selectExpr(
            "receipt_id",
            "date(scanned_at) AS scan_date",
            "explode(items.brand_id) AS brand_id",
        )
        .join(brand_names(tables.brands).dropna(), "brand_id")
        .drop("brand_id")
    )
    run_stream(
        "brand_leaders",
        deduplicate_stream(receipt_brands),
        output,
        schedule,
        update_ranks,
    )
    return DAILY_BRAND_RANKS.read(output).filter(col("brand_rank") <= top)


def _compute_deltas(updates: DataFrame) -> DataFrame:
    """Return signed deltas that add each new or updated receipt's contribution and retract its previous one."""
    contribution_columns = ", ".join(RECEIPT_CONTRIBUTIONS.columns)
    return (
        updates.selectExpr(
            f"inline(array(struct(1L AS sign, {contribution_columns}), struct(-1L AS sign, older.*)))"
        )
        .filter("window_start IS NOT NULL")
        .selectExpr(
            f"{epoch_days('window_start')} AS day",
            "window_start",
            "receipt_status",
            "sign AS receipt_count",
            "sign * total_spent AS spend",
            "if(total_spent IS NULL, 0, sign) AS with_spend",
            "sign * purchased_item_count AS items",
            "if(purchased_item_count IS NULL, 0, sign) AS with_items",
        )
    )
