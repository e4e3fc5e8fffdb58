"""Brand performance by month, user cohort and manufacturer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    struct,
    when,
)

from tillroll.analytics.business import brand_names, rank_brands
from tillroll.analytics.grains import receipt_brands, distinct_scan_months
from tillroll.analytics.users import user_cohorts
from tillroll.functions.dates import year_month_diff
from tillroll.functions.money import item_spend, money_sum_or_zero
from tillroll.operators.joins import lookup
from tillroll.operators.rows import union_all
from tillroll.sources.constants import constant_rows
from tillroll.sources.tables import Source, Tables


def brand_rank_history(spark: SparkSession, source: Source, top: int = 5) -> DataFrame:
    """Return each scan month's top brands by receipt count, with their rank in the previous calendar month."""
    tables = Tables(spark, source)
    branded_items = lookup(tables.items, brand_names(tables.brands), "brand_id").select(
        "receipt_id", "brand_name"
    )
    counts = (
        lookup(
            branded_items.distinct(),
            distinct_scan_months(tables.receipts, "receipt_id"),
            "receipt_id",
        )
        .groupBy("scan_month", "brand_name")
        .agg(count("*").alias("receipt_count"))
    )
    brand_window = Window.partitionBy("brand_name").orderBy("scan_month")
    is_comparable = (year_month_diff("before.scan_month", "scan_month") == 1) & col(
        "brand_name"
    ).isNotNull()
    return (
        rank_brands(counts, "scan_month")
        .withColumn(
            "before", lag(struct("scan_month", "brand_rank")).over(brand_window)
        )
        .filter(col("brand_rank") <= top)
        .withColumn("previous_rank", when(is_comparable, col("before.brand_rank")))
        .withColumn("rank_change", expr("previous_rank - brand_rank"))
        .select(
            "scan_month",
            "brand_rank",
            "brand_name",
            "receipt_count",
            "previous_rank",
            "rank_change",
        )
    )


def cohort_brand_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top brand by ``spend`` and by ``transactions`` for each monthly sign-up cohort."""
    tables = Tables(spark, source)
    receipts = lookup(tables.receipts, user_cohorts(tables.users), "user_id").select(
        "receipt_id", "cohort_month"
    )
    brand_totals = (
        lookup(receipt_brands(tables.items), receipts.distinct(), "receipt_id")
        .groupBy("cohort_month", "brand_id")
        .agg(
            money_sum_or_zero("spend").alias("total_spend"),
            count("*").alias("transaction_count"),
        )
    )
    measures_sql = "struct(brand_id, total_spend, transaction_count)"
    leaders_sql = f"""map('spend', min_by({measures_sql}, struct(-total_spend, brand_id)),
                      'transactions', min_by({measures_sql}, struct(-transaction_count, brand_id)))"""
    return (
        brand_totals.groupBy("cohort_month")
        .agg(expr(leaders_sql).alias("leaders"))
        .selectExpr("cohort_month", "explode(leaders) AS (measure, leader)")
        .select("cohort_month", "measure", "leader.*")
    )


def cpg_category_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up brands, receipts and spend to three levels: ``category`` within manufacturer, ``cpg`` and ``total``.

    Brand counts include brands with no sales. Receipt counts are non-additive, since a receipt may contain brands
    from several groups. If a brand has conflicting rows, the minimum ``cpg_id`` and minimum ``category`` are used.
    """
    tables = Tables(spark, source)
    brands = (
        tables.brands.filter("brand_id IS NOT NULL")
        .groupBy("brand_id")
        .agg(F.min("cpg_id").alias("cpg_id"), F.min("category").alias("category"))
    )
    sales = lookup(tables.items, brands, "brand_id").select(
        "cpg_id", "category", "receipt_id", item_spend().alias("spend")
    )
    # A rollup of empty input has no grand total, so add a placeholder row and drop the subtotals that contain only it.
    placeholder = constant_rows(spark, [{"is_brand": False}])
    rolled_up = (
        union_all(
            [
                sales,
                brands.selectExpr("cpg_id", "category", "true AS is_brand"),
                placeholder,
            ]
        )
        .rollup("cpg_id", "category")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'cpg' ELSE 'total' END AS level"
            ),
            count_if("is_brand").alias("brand_count"),
            count_distinct("receipt_id").alias("receipt_count"),
            money_sum_or_zero("spend").alias("total_spend"),
        )
        .filter("brand_count > 0 OR level = 'total'")
    )
    cpg_names = tables.cpgs.groupBy("cpg_id").agg(F.min("name").alias("cpg_name"))
    return rolled_up.join(cpg_names, "cpg_id", "left").select(
        "level",
        "cpg_id",
        "category",
        "cpg_name",
        "brand_count",
        "receipt_count",
        "total_spend",
    )
