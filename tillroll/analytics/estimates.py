"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, hll_union_agg, lit

from tillroll.analytics.grains import receipt_brands
from tillroll.functions.dates import valid_year_month
from tillroll.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_group_key,
)
from tillroll.operators.joins import lookup
from tillroll.sources.tables import Source, Tables

SPEND_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}

# A KLL sketch of this size has a normalized rank error of about 0.02%.
_QUANTILE_SKETCH_SIZE = 16384

# A frequent-items sketch overcounts by at most 3.5 / this value, as a fraction of the reporting threshold.
_COUNTERS_PER_REPORTED_ITEM = 20


def approx_brand_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct users who bought each brand, per scan month and overall (null ``scan_month``).

    Users are pre-aggregated into HLL sketches before the join, so even a receipt id shared by many users adds
    only one row per brand and month. The overall estimate comes from the union of the monthly sketches.
    """
    tables = Tables(spark, source)
    user_sketches = (
        tables.receipts.select(
            "receipt_id",
            "user_id",
            valid_year_month("scan_date_id").alias("scan_month"),
        )
        .dropna()
        .groupBy("receipt_id", "scan_month")
        .agg(distinct_sketch("user_id").alias("users"))
    )
    monthly_sketches = (
        lookup(receipt_brands(tables.items), user_sketches, "receipt_id")
        .groupBy("brand_id", "scan_month")
        .agg(hll_union_agg("users").alias("users"))
    )
    return (
        monthly_sketches.withColumn(
            "scan_month", explode(expr("array(scan_month, NULL)"))
        )
        .groupBy("brand_id", "scan_month")
        .agg(distinct_estimate("users").alias("user_estimate"))
    )


def approx_spend_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper quantiles of ``total_spent`` per status, for setting high-spend thresholds.

    Each quantile is an observed value, with a rank error of at most 0.1% of the status's rows.
    """
    quantile_exprs = (
        f"cast(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS decimal(10,2)) AS {name}"
        for name, rank in SPEND_QUANTILES.items()
    )
    return (
        Tables(spark, source)
        .receipts.filter("total_spent IS NOT NULL")
        .groupBy("receipt_status", merge_group_key())
        .agg(
            expr(
                f"kll_sketch_agg_bigint(bigint(total_spent * 100), {_QUANTILE_SKETCH_SIZE}) AS cents"
            )
        )
        .groupBy("receipt_status")
        .agg(expr(f"kll_merge_agg_bigint(cents, {_QUANTILE_SKETCH_SIZE}) AS cents"))
        .selectExpr(
            "receipt_status",
            "kll_sketch_get_n_bigint(cents) AS receipt_count",
            *quantile_exprs,
        )
    )


def approx_frequent_barcodes(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find barcodes that account for at least ``1 / one_in`` of item rows with a barcode, in a single pass.

    ``item_estimate`` never undercounts, so there are no false negatives; barcodes just below the threshold may appear.
    """
    num_counters = one_in * _COUNTERS_PER_REPORTED_ITEM
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (barcode, item_estimate)"
    return (
        Tables(spark, source)
        .items.filter("barcode IS NOT NULL")
        .groupBy(merge_group_key())
        .agg(
            expr(f"approx_top_k_accumulate(barcode, {num_counters}) AS sketch"),
            count("*").alias("items"),
        )
        # Group by a constant so empty input yields no rows: Spark fails when combining zero sketches.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("items").alias("total_items"),
        )
        .selectExpr(top_k_sql, "total_items")
        .filter(col("item_estimate") * one_in >= col("total_items"))
    )
