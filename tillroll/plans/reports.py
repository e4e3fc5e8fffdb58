"""Build the business report and the warehouse data quality scorecard."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, row_number

from tillroll.analytics import business
from tillroll.clock import now
from tillroll.concurrency import run_concurrently
from tillroll.operators.rows import union_all
from tillroll.quality import checks
from tillroll.quality.checks import DEFAULT_THRESHOLDS, Thresholds
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# The columns of each query result that become the subject and value in the combined report.
_SUMMARY_COLUMNS = {
    "top_brands_recent_month": ("brand_name", "receipt_count"),
    "brand_rank_change": ("brand_name", "rank_change"),
    "avg_spend_by_status": ("receipt_status", "avg_spend"),
    "items_by_status": ("receipt_status", "total_items_purchased"),
    "top_spend_brand_new_users": ("brand_name", "total_spend"),
    "top_txn_brand_new_users": ("brand_name", "transaction_count"),
}


def business_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Run the six business queries as of one point in time and return a combined report.

    Publishes each result, with its own schema, and ``report`` to the subfolder ``as_of=TIME``. A rerun
    replaces only the report for that timestamp. Each pair of queries shares one scan of the fact tables.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    new_user_purchases_df, monthly_counts_df, status_metrics_df = run_concurrently(
        spark,
        lambda: materialize(business.new_user_purchases(tables, as_of)),
        lambda: materialize(business.count_current_and_previous_month(tables, as_of)),
        lambda: materialize(business.aggregate_by_status(tables.receipts)),
    )
    current_counts_df = monthly_counts_df.filter("is_current").drop("is_current")
    results = {
        "top_brands_recent_month": business.select_top_brands(
            tables, current_counts_df, as_of
        ),
        "brand_rank_change": business.compute_rank_changes(
            tables, monthly_counts_df, as_of
        ),
        "avg_spend_by_status": business.select_top_status(
            status_metrics_df, "avg_spend"
        ),
        "items_by_status": business.select_top_status(
            status_metrics_df, "total_items_purchased"
        ),
        "top_spend_brand_new_users": business.top_brand_by_spend(
            new_user_purchases_df, tables.brands
        ),
        "top_txn_brand_new_users": business.top_brand_by_transactions(
            new_user_purchases_df, tables.brands
        ),
    }
    report_dir = output_dir and f"{output_dir}/as_of={as_of:%Y%m%dT%H%M%S}"
    with Editions(spark, report_dir).publish() as edition:
        return edition.write("report", _combine_reports(edition.write_all(results)))


def warehouse_quality_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the eleven warehouse checks and return a scorecard of their violations.

    Publishes each check's result under its name, along with ``scorecard``. Violations never fail the run.
    The item fact table, by far the largest, is read once for all checks.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    item_totals_df = materialize(checks.item_totals(tables.items))
    null_counts = {
        "null_counts_user": checks.null_counts_user(spark, source),
        "null_counts_receipt": checks.null_counts_receipt(spark, source),
    }
    violation_counts = {
        "invalid_dates": checks.invalid_dates(spark, source, as_of),
        "brands_without_cpg": checks.brands_without_cpg(spark, source),
        "orphan_items": checks.orphan_count(tables.receipts, item_totals_df),
    }
    violation_rows = {
        "receipt_total_mismatch": checks.total_mismatches(
            tables.receipts, item_totals_df, thresholds
        ),
        "duplicate_brand_codes": checks.duplicate_brand_codes(spark, source),
        "high_receipt_users": checks.high_receipt_users(spark, source, thresholds),
        "high_spend_receipts": checks.high_spend_receipts(spark, source, thresholds),
        "item_count_mismatch": checks.count_mismatches(tables.receipts, item_totals_df),
        "scan_gap": checks.scan_gap(spark, source, thresholds),
    }
    with Editions(spark, output_dir).publish() as edition:
        results = edition.write_all(violation_rows | violation_counts | null_counts)
        summary_dfs = [
            _summarize_check(results[name], f"{name}.{column}", column)
            for name in null_counts
            for column in results[name].columns
        ]
        summary_dfs += [
            _summarize_check(results[name], name, results[name].columns[0])
            for name in violation_counts
        ]
        summary_dfs += [
            _summarize_check(results[name], name, "count(*)") for name in violation_rows
        ]
        scorecard_df = union_all(summary_dfs).withColumn(
            "passed", col("violations") == 0
        )
        return edition.write("scorecard", scorecard_df.hint("rebalance"))


def _summarize_check(
    result_df: DataFrame, check_name: str, violations_expr: str
) -> DataFrame:
    return result_df.selectExpr(
        f"'{check_name}' AS check_name", f"{violations_expr} AS violations"
    )


def _combine_reports(results: dict[str, DataFrame]) -> DataFrame:
    """Union the query results into one report, keeping existing ranks and ranking the other results by value."""
    combined_df = union_all(
        results[question].selectExpr(
            "*",
            f"'{question}' AS question",
            f"{subject_column} AS subject",
            f"double({value_column}) AS value",
        )
        for question, (subject_column, value_column) in _SUMMARY_COLUMNS.items()
    )
    rank_window = Window.partitionBy("question").orderBy(
        *business.ranking_order("value", "subject")
    )
    position = coalesce("current_rank", row_number().over(rank_window))
    report_df = combined_df.select(
        "question", position.alias("position"), "subject", "value"
    )
    return report_df.sortWithinPartitions("question", "position")
