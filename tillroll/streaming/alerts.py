"""Streaming jobs that report data quality issues in incoming lines."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillroll.exports.findings import DEFAULT_CHECK_OPTIONS, CheckOptions, line_findings
from tillroll.exports.typed import parse_receipts
from tillroll.functions.money import MONEY_TOTAL, ONE_CENT, differs_beyond_tolerance
from tillroll.operators.rows import prevent_filter_pushdown
from tillroll.schema import RAW_EXPORTS, RAW_RECEIPTS
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.tables import Tables
from tillroll.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    read_raw_stream,
    run_stream,
)
from tillroll.streaming.state import compute_running_totals

FINDING_COUNTS = KeyedTable(
    "finding_counts",
    "file_path string, check_name string, finding_count bigint, line_count bigint",
    key=("file_path", "check_name"),
    layout=("file_path",),
)


def stream_json_quality(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    schedule: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    options: CheckOptions = DEFAULT_CHECK_OPTIONS,
) -> DataFrame:
    """Run line-level quality checks on incoming lines and return the running counts per file and check.

    Each batch appends to the ``line_findings`` table.
    """
    output = Editions(spark, output_dir)

    def write_findings(batch: DataFrame, edition: Edition) -> None:
        # All findings for a line are in the same batch, so distinct line counts are additive across batches.
        counts = (
            edition.write("line_findings", batch)
            .groupBy(*FINDING_COUNTS.key)
            .agg(
                count("*").alias("finding_count"),
                count_distinct("line_no").alias("line_count"),
            )
        )
        increments = edition.write("increments", counts)
        FINDING_COUNTS.upsert(
            output, edition, compute_running_totals(FINDING_COUNTS, output, increments)
        )

    lines = read_raw_stream(Tables(spark, source), schedule, *RAW_EXPORTS)
    run_stream(
        "json_quality", line_findings(lines, options), output, schedule, write_findings
    )
    return FINDING_COUNTS.read(output)


def stream_total_mismatch(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    schedule: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    tolerance: Decimal = ONE_CENT,
) -> DataFrame:
    """Append incoming receipts to ``alerts`` if their total and item sum differ by more than ``tolerance``."""
    output = Editions(spark, output_dir)
    lines = read_raw_stream(Tables(spark, source), schedule, RAW_RECEIPTS)
    calculated_total = f"""aggregate(
        array_compact(transform(items, item -> item.final_price * item.quantity_purchased)),
        cast(NULL AS {MONEY_TOTAL}),
        (total, spend) -> cast(coalesce(total, 0) + spend AS {MONEY_TOTAL})
    )"""
    totals = (
        parse_receipts(lines, item_columns=["final_price", "quantity_purchased"])
        .filter("receipt_id IS NOT NULL")
        .selectExpr(
            "file_path",
            "line_no",
            "receipt_id",
            "total_spent",
            f"{calculated_total} AS calculated_total",
        )
    )
    alerts = prevent_filter_pushdown(totals).filter(
        differs_beyond_tolerance("total_spent", "calculated_total", tolerance)
    )
    run_stream(
        "total_mismatch",
        alerts,
        output,
        schedule,
        lambda batch, edition: edition.write("alerts", batch),
    )
    return output.read_appended("alerts", alerts.schema)
