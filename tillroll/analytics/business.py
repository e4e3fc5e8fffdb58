"""The six standard business queries on brands, receipt statuses and new users.

Brands are grouped by name, so ids that share a name are combined. Ties are broken by name ascending, nulls last.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    expr,
    least,
    row_number,
)

from tillroll.clock import month_start_id, subtract_months, now
from tillroll.functions.dates import timestamp_literal
from tillroll.functions.money import item_spend, money_sum
from tillroll.operators.joins import in_key_range, lookup
from tillroll.sources.tables import Source, Tables

DECIDED_STATUSES = ("ACCEPTED", "REJECTED")
NEW_USER_MONTHS = 6

# A month's date ids fall in the half-open range [YYYYMM01, YYYYMM01 + span).
_MONTH_DATE_ID_SPAN = 100


def top_brands_recent_month(
    spark: SparkSession, source: Source, as_of: datetime | None = None, top: int = 5
) -> DataFrame:
    """Return the top brands by number of receipts scanned in the month of ``as_of``.

    The result is empty if the date dimension is missing the first day of that month.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    receipts = tables.receipts.filter(
        _is_scanned_in_month(month_start_id(as_of))
    ).select("receipt_id")
    return select_top_brands(
        tables,
        _receipts_per_brand(_join_receipt_items(receipts, tables.items), tables.brands),
        as_of,
        top,
    )


def brand_rank_change(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    top: int = 5,
    within_year: bool = False,
) -> DataFrame:
    """Return month-over-month rank changes for the top brands; a positive ``rank_change`` is an improvement.

    All brands are ranked, then filtered to those with sales in both months and a ``top`` rank in either. January
    is compared with December unless ``within_year`` is set, in which case its result is empty.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    return compute_rank_changes(
        tables, count_current_and_previous_month(tables, as_of, within_year), as_of, top
    )


def count_current_and_previous_month(
    tables: Tables, as_of: datetime, within_year: bool = False
) -> DataFrame:
    """Return ``receipt_count`` per brand name for the month of ``as_of`` (``is_current``) and the previous month."""
    current = month_start_id(as_of)
    previous = (
        current - _MONTH_DATE_ID_SPAN
        if within_year
        else month_start_id(subtract_months(as_of, 1))
    )
    receipts = tables.receipts.filter(
        _is_scanned_in_month(current) | _is_scanned_in_month(previous)
    )
    items = _join_receipt_items(
        receipts.select(
            "receipt_id", _is_scanned_in_month(current).alias("is_current")
        ),
        tables.items,
    )
    return _receipts_per_brand(items, tables.brands, "is_current")


def select_top_brands(
    tables: Tables, counts: DataFrame, as_of: datetime, top: int = 5
) -> DataFrame:
    """Compute ``top_brands_recent_month`` from the month's precomputed receipt counts."""
    return (
        counts.filter(_calendar_has_month(tables, as_of))
        .orderBy(*ranking_order("receipt_count"))
        .limit(top)
    )


def compute_rank_changes(
    tables: Tables, counts: DataFrame, as_of: datetime, top: int = 5
) -> DataFrame:
    """Compute ``brand_rank_change`` from the output of ``count_current_and_previous_month``."""
    return (
        rank_brands(counts, "is_current")
        .groupBy("brand_name")
        .agg(
            expr(
                "max(receipt_count) FILTER (WHERE is_current) AS current_receipt_count"
            ),
            expr("max(brand_rank) FILTER (WHERE is_current) AS current_rank"),
            expr(
                "max(receipt_count) FILTER (WHERE NOT is_current) AS previous_receipt_count"
            ),
            expr("max(brand_rank) FILTER (WHERE NOT is_current) AS previous_rank"),
        )
        .withColumn("rank_change", expr("previous_rank - current_rank"))
        .filter("brand_name IS NOT NULL AND rank_change IS NOT NULL")
        .filter(
            (least("current_rank", "previous_rank") <= top)
            & _calendar_has_month(tables, as_of)
        )
        .orderBy("current_rank")
    )


def avg_spend_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the receipt status (accepted or rejected) with the higher average spend."""
    return select_top_status(
        aggregate_by_status(Tables(spark, source).receipts), "avg_spend"
    )


def items_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the receipt status (accepted or rejected) with more total items purchased."""
    return select_top_status(
        aggregate_by_status(Tables(spark, source).receipts), "total_items_purchased"
    )


def top_spend_brand_new_users(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    months: int = NEW_USER_MONTHS,
) -> DataFrame:
    """Return the top brand by spend among users created in the last ``months`` months.

    As in a plain join of the four tables, spend is counted again for each duplicate user, receipt or brand row.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    return top_brand_by_spend(new_user_purchases(tables, as_of, months), tables.brands)


def top_txn_brand_new_users(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    months: int = NEW_USER_MONTHS,
) -> DataFrame:
    """Return the top brand by receipt count among users created in the last ``months`` months."""
    as_of = as_of or now()
    tables = Tables(spark, source)
    return top_brand_by_transactions(
        new_user_purchases(tables, as_of, months), tables.brands
    )


def new_user_purchases(
    tables: Tables, as_of: datetime, months: int = NEW_USER_MONTHS
) -> DataFrame:
    """Return ``receipt_id``, ``brand_id`` and ``spend`` for new users' item rows, regardless of scan date.

    Spend is weighted by the number of matching user and receipt rows, so duplicates cause no join fan-out.
    """
    users = (
        tables.users.filter(
            col("created_date") >= timestamp_literal(subtract_months(as_of, months))
        )
        .groupBy("user_id")
        .agg(count("*").alias("copies"))
    )
    receipts = (
        lookup(tables.receipts, users, "user_id")
        .groupBy("receipt_id")
        .agg(F.sum("copies").alias("copies"))
    )
    spend = (item_spend() * col("copies")).alias("spend")
    return lookup(tables.items, receipts, "receipt_id").select(
        "receipt_id", "brand_id", spend
    )


def top_brand_by_spend(purchases: DataFrame, brands: DataFrame) -> DataFrame:
    spend_by_id = purchases.groupBy("brand_id").agg(money_sum("spend").alias("spend"))
    return (
        lookup(brands, spend_by_id, "brand_id")
        .groupBy(col("name").alias("brand_name"))
        .agg(money_sum("spend").alias("total_spend"))
        .orderBy(*ranking_order("total_spend"))
        .limit(1)
    )


def top_brand_by_transactions(purchases: DataFrame, brands: DataFrame) -> DataFrame:
    return (
        _receipts_per_brand(purchases, brands)
        .withColumnRenamed("receipt_count", "transaction_count")
        .orderBy(*ranking_order("transaction_count"))
        .limit(1)
    )


def aggregate_by_status(receipts: DataFrame) -> DataFrame:
    """Compute ``avg_spend`` and ``total_items_purchased`` per status for accepted and rejected receipts."""
    return (
        receipts.filter(col("receipt_status").isin(*DECIDED_STATUSES))
        .groupBy("receipt_status")
        .agg(
            expr(
                "try_divide(double(sum(total_spent)), count(total_spent)) AS avg_spend"
            ),
            F.sum("purchased_item_count").alias("total_items_purchased"),
        )
    )


def select_top_status(aggregates: DataFrame, measure: str) -> DataFrame:
    return (
        aggregates.select("receipt_status", measure)
        .orderBy(*ranking_order(measure, "receipt_status"))
        .limit(1)
    )


def brand_names(brands: DataFrame) -> DataFrame:
    """Return the distinct ``brand_id`` and ``brand_name`` pairs. An id may have several names."""
    return brands.selectExpr("brand_id", "name AS brand_name").distinct()


def rank_brands(counts: DataFrame, period_col: str) -> DataFrame:
    """Add ``brand_rank`` within each period. A period has at most one row per name in the brand dimension."""
    rank_window = Window.partitionBy(period_col).orderBy(
        *ranking_order("receipt_count")
    )
    return counts.withColumn(
        "brand_rank", row_number().over(rank_window).cast("bigint")
    )


def ranking_order(measure: str, tiebreaker: str = "brand_name") -> list[Column]:
    """Return the sort order shared by all rankings. Null measures sort first so they don't go unnoticed."""
    return [desc_nulls_first(measure), asc_nulls_last(tiebreaker)]


def _join_receipt_items(recent_receipts: DataFrame, items: DataFrame) -> DataFrame:
    """Join recent receipts to their distinct brand ids. A key range filter avoids reading most other items."""
    in_range = items.filter(in_key_range(recent_receipts, "receipt_id"))
    return lookup(
        in_range.select("receipt_id", "brand_id").distinct(),
        recent_receipts.distinct(),
        "receipt_id",
    )


def _receipts_per_brand(
    items: DataFrame, brands: DataFrame, *period_cols: str
) -> DataFrame:
    """Count distinct receipts as ``receipt_count``, grouped by ``period_cols`` and brand name."""
    return (
        lookup(items, brand_names(brands), "brand_id")
        .groupBy(*period_cols, "brand_name")
        .agg(count_distinct("receipt_id").alias("receipt_count"))
    )


def _is_scanned_in_month(month_start: int) -> Column:
    return col("scan_date_id").between(
        month_start, month_start + _MONTH_DATE_ID_SPAN - 1
    )


def _calendar_has_month(tables: Tables, as_of: datetime) -> Column:
    return tables.calendar.filter(col("date_id") == month_start_id(as_of)).exists()
