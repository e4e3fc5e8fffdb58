"""Receipt metrics: scan volume over time, item counts and processing lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillroll.analytics.business import DECIDED_STATUSES
from tillroll.functions.dates import valid_year_month
from tillroll.operators.joins import lookup
from tillroll.operators.quantiles import histogram, median, percentile
from tillroll.schema import RECEIPT_DATE_IDS
from tillroll.sources.tables import Source, Tables

# The start and end date columns for each receipt processing stage.
STAGES = {
    "purchase_to_scan": ("purchase_date_id", "scan_date_id"),
    "scan_to_finish": ("scan_date_id", "finish_date_id"),
    "finish_to_award": ("finish_date_id", "points_awarded_date_id"),
}
SEASONAL_GRAINS = ("quarter", "month", "day_of_week")


def status_comparison_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compare accepted and rejected receipts by scan month. Missing or invalid dates are grouped under a null month."""
    measures = {
        "receipts": "count(*) {only}",
        "avg_spend": "try_divide(double(sum(total_spent) {only}), count(total_spent) {only})",
        "items": "sum(purchased_item_count) {only}",
    }
    agg_exprs = [
        expr(sql.format(only=f"FILTER (WHERE receipt_status = '{status}')")).alias(
            f"{status.lower()}_{name}"
        )
        for name, sql in measures.items()
        for status in DECIDED_STATUSES
    ]
    return (
        Tables(spark, source)
        .receipts.filter(col("receipt_status").isin(*DECIDED_STATUSES))
        .groupBy(valid_year_month("scan_date_id").alias("scan_month"))
        .agg(*agg_exprs)
    )


def receipt_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate scan volume by quarter, month and day of week across all years.

    ``seasonal_index`` is a period's mean daily volume divided by the overall mean, counting only days with scans.
    """
    tables = Tables(spark, source)
    daily_volumes = (
        tables.receipts.filter("receipt_id IS NOT NULL")
        .groupBy(col("scan_date_id").alias("date_id"))
        .agg(count_distinct("receipt_id").alias("volume"))
    )
    date_lookup = tables.calendar.groupBy("date_id").agg(
        *(F.min(grain).alias(grain) for grain in SEASONAL_GRAINS)
    )
    grain_window = Window.partitionBy("grain")
    overall_mean = F.sum("receipt_count").over(grain_window) / F.sum("day_count").over(
        grain_window
    )
    return (
        daily_volumes.join(date_lookup, "date_id")
        .unpivot("volume", list(SEASONAL_GRAINS), "grain", "period")
        .groupBy("grain", "period")
        .agg(count("*").alias("day_count"), F.sum("volume").alias("receipt_count"))
        .withColumn("seasonal_index", expr("receipt_count / day_count") / overall_mean)
    )


def items_per_receipt(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact median and maximum number of item rows per receipt, by status."""
    tables = Tables(spark, source)
    receipts = (
        tables.receipts.filter("receipt_id IS NOT NULL")
        .select("receipt_id", "receipt_status")
        .distinct()
    )
    item_counts = tables.items.groupBy("receipt_id").agg(count("*").alias("size"))
    receipts_with_counts = receipts.join(item_counts, "receipt_id", "left").fillna(
        {"size": 0}
    )
    return (
        histogram(receipts_with_counts, ["receipt_status"], "size")
        .groupBy("receipt_status")
        .agg(
            expr("sum(frequency) AS receipt_count"),
            expr("sum(if(size = 0, frequency, 0)) AS empty_receipts"),
            expr("sum(size * frequency) / sum(frequency) AS avg_items"),
            median("size").alias("median_items"),
            F.max("size").alias("max_items"),
        )
    )


def receipt_processing_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize lag in days by status and processing stage, where both dates exist in the date dimension."""
    tables = Tables(spark, source)
    date_lookup = tables.calendar.groupBy("date_id").agg(F.min("full_date"))
    receipts = tables.receipts
    for date_col in RECEIPT_DATE_IDS:
        receipts = lookup(
            receipts, date_lookup.toDF(date_col, f"day_of_{date_col}"), date_col, "left"
        )
    lags = receipts.selectExpr(
        "receipt_status",
        *(
            f"datediff(day_of_{end}, day_of_{start}) AS {stage}"
            for stage, (start, end) in STAGES.items()
        ),
    ).unpivot("receipt_status", list(STAGES), "stage", "days")
    group_cols = ["receipt_status", "stage"]
    return (
        histogram(lags.filter("days IS NOT NULL"), group_cols, "days")
        .groupBy(*group_cols)
        .agg(
            expr("sum(frequency) AS lag_count"),
            expr("sum(if(days < 0, frequency, 0)) AS negative_count"),
            expr("sum(if(days > 30, frequency, 0)) AS over_30_count"),
            expr("sum(days * frequency) / sum(frequency) AS avg_days"),
            percentile("days", 95).alias("p95_days"),
        )
    )
