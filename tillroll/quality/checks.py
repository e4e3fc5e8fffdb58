"""The eleven routine data quality checks for the warehouse.

Duplicate rows are counted as they would be in a plain join, since duplicates are defects worth reporting. The
large side of every join is pre-aggregated, so duplicates on both sides never cause a join explosion.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    spark_partition_id,
)

from tillroll.clock import now
from tillroll.functions.money import (
    ONE_CENT,
    differs_beyond_tolerance,
    item_spend,
    money_sum,
)
from tillroll.operators.joins import lookup, anti_join
from tillroll.sources.tables import Source, Tables

EARLIEST_PLAUSIBLE_YEAR = 2000

# Columns that must be non-null for a row to be usable.
IMPORTANT_USER_COLUMNS = ("user_id", "active", "created_date", "role", "state")
IMPORTANT_RECEIPT_COLUMNS = (
    "receipt_id",
    "user_id",
    "purchase_date_id",
    "total_spent",
    "receipt_status",
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the quality checks. A value equal to its threshold passes."""

    total_tolerance: Decimal = ONE_CENT
    max_receipts_per_user: int = 1000
    max_total_spent: Decimal = Decimal(1000)
    high_spend_rows: int = 10
    max_scan_gap_days: int = 30


DEFAULT_THRESHOLDS = Thresholds()


def null_counts_user(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in the required columns of the user dimension."""
    return null_counts(Tables(spark, source).users, IMPORTANT_USER_COLUMNS)


def null_counts_receipt(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in the required columns of the receipt fact table."""
    return null_counts(Tables(spark, source).receipts, IMPORTANT_RECEIPT_COLUMNS)


def receipt_total_mismatch(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return receipt rows whose reported total differs from the sum of their items.

    Receipts with a null total or no priced items cannot be compared and pass the check.
    """
    tables = Tables(spark, source)
    return total_mismatches(tables.receipts, item_totals(tables.items), thresholds)


def invalid_dates(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count date dimension rows whose year, month or day is out of range, checking each field independently."""
    as_of = as_of or now()
    in_range = (
        col("year").between(EARLIEST_PLAUSIBLE_YEAR, as_of.year + 1)
        & col("month").between(1, 12)
        & col("day").between(1, 31)
    )
    return (
        Tables(spark, source)
        .calendar.filter(~in_range)
        .agg(count("*").alias("invalid_dates"))
    )


def duplicate_brand_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate brand codes in the brand dimension. Null codes form one group."""
    return (
        Tables(spark, source).brands.groupBy("brand_code").count().filter("count > 1")
    )


def high_receipt_users(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return users whose receipt count exceeds the threshold, highest first, with one row per user and state."""
    tables = Tables(spark, source)
    user_counts = tables.users.groupBy("user_id", "state").agg(
        count("*").alias("copies")
    )
    receipt_counts = tables.receipts.groupBy("user_id").agg(
        count("receipt_id").alias("receipts")
    )
    return (
        user_counts.join(receipt_counts, "user_id")
        .selectExpr("user_id", "state", "copies * receipts AS receipt_count")
        .filter(col("receipt_count") > thresholds.max_receipts_per_user)
        .orderBy(desc("receipt_count"))
    )


def high_spend_receipts(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top receipts by total among those above the spend threshold."""
    return (
        Tables(spark, source)
        .receipts.filter(col("total_spent") > thresholds.max_total_spent)
        .select("receipt_id", "user_id", "total_spent")
        .orderBy(
            desc("total_spent"), asc_nulls_last("receipt_id"), asc_nulls_last("user_id")
        )
        .limit(thresholds.high_spend_rows)
    )


def item_count_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Return receipts whose reported item count differs from their number of item rows with a barcode.

    A duplicated receipt counts its items once per copy. Receipts with a null reported count pass the check.
    """
    tables = Tables(spark, source)
    return count_mismatches(tables.receipts, item_totals(tables.items))


def brands_without_cpg(spark: SparkSession, source: Source) -> DataFrame:
    """Count brand rows whose manufacturer (``cpg_id``) is null or unmatched."""
    tables = Tables(spark, source)
    return anti_join(tables.brands, tables.cpgs, "cpg_id").agg(
        count("*").alias("brands_without_cpg")
    )


def scan_gap(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return receipts whose purchase-to-scan gap exceeds the threshold, longest gap first.

    Both dates are looked up in the date dimension, so receipts with an unmatched date id pass the check.
    """
    tables = Tables(spark, source)
    purchase_dates = tables.calendar.selectExpr(
        "date_id AS purchase_date_id", "full_date AS purchase_date"
    )
    scan_dates = tables.calendar.selectExpr(
        "date_id AS scan_date_id", "full_date AS scan_date"
    )
    return (
        # Salt the sort key with the input partition id to avoid skew when many receipts have the same gap.
        tables.receipts.withColumn("split", spark_partition_id())
        .join(purchase_dates, "purchase_date_id")
        .join(scan_dates, "scan_date_id")
        .withColumn("days_difference", datediff("scan_date", "purchase_date"))
        .filter(col("days_difference") > thresholds.max_scan_gap_days)
        .orderBy(desc("days_difference"), "split")
        .select("receipt_id", "purchase_date", "scan_date", "days_difference")
    )


def orphan_items(spark: SparkSession, source: Source) -> DataFrame:
    """Count item rows whose ``receipt_id`` is null or unmatched."""
    tables = Tables(spark, source)
    return orphan_count(tables.receipts, item_totals(tables.items))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with a ``null_<column>`` count for each column."""
    return df.selectExpr(
        *(f"count_if({column} IS NULL) AS null_{column}" for column in columns)
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate item counts and spend per receipt id. The checks need nothing else from the item fact table."""
    return items.groupBy("receipt_id").agg(
        count("*").alias("item_rows"),
        count("barcode").alias("barcoded_items"),
        money_sum(item_spend()).alias("calculated_total"),
    )


def total_mismatches(
    receipts: DataFrame, totals: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Run the ``receipt_total_mismatch`` check using precomputed ``item_totals``."""
    return (
        lookup(receipts, totals, "receipt_id")
        .filter(
            differs_beyond_tolerance(
                "total_spent", "calculated_total", thresholds.total_tolerance
            )
        )
        .select("receipt_id", "total_spent", "purchased_item_count", "calculated_total")
    )


def count_mismatches(receipts: DataFrame, totals: DataFrame) -> DataFrame:
    """Run the ``item_count_mismatch`` check using precomputed ``item_totals``."""
    reported_counts = receipts.groupBy("receipt_id", "purchased_item_count").agg(
        count("*").alias("copies")
    )
    return (
        reported_counts.join(totals, "receipt_id", "left")
        .selectExpr(
            "receipt_id",
            "purchased_item_count",
            "copies * coalesce(barcoded_items, 0) AS actual_item_count",
        )
        .filter("purchased_item_count <> actual_item_count")
    )


def orphan_count(receipts: DataFrame, totals: DataFrame) -> DataFrame:
    """Run the ``orphan_items`` check using precomputed ``item_totals``."""
    orphans = totals.join(
        receipts.select("receipt_id").distinct(), "receipt_id", "left_anti"
    )
    return orphans.selectExpr("coalesce(sum(item_rows), 0) AS orphaned_items")
