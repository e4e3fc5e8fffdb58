"""User analytics: distribution by state, cohort retention and points earned."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillroll.analytics.grains import distinct_scan_months
from tillroll.functions.dates import EPOCH, to_year_month, year_month_diff
from tillroll.functions.money import MONEY_TOTAL, money_sum
from tillroll.sources.tables import Source, Tables


def users_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count users and their receipts by state, using the state from each user's latest login."""
    tables = Tables(spark, source)
    users = tables.users.filter("user_id IS NOT NULL")
    latest_login_first = (
        f"struct(last_login IS NULL, {EPOCH} - last_login, state IS NULL, state)"
    )
    user_states = users.groupBy("user_id").agg(
        expr(f"min_by(state, {latest_login_first}) AS state")
    )
    receipt_counts = tables.receipts.groupBy("user_id").agg(
        count_distinct("receipt_id").alias("receipts")
    )
    total_users = users.select(count_distinct("user_id")).scalar()
    return (
        user_states.join(receipt_counts, "user_id", "left")
        .groupBy("state")
        .agg(
            count("*").alias("user_count"),
            expr("count_if(receipts > 0) AS scanning_users"),
            expr("coalesce(sum(receipts), 0) AS receipt_count"),
        )
        .withColumn("user_share", col("user_count") / total_users)
        .select("state", "user_count", "user_share", "scanning_users", "receipt_count")
    )


def signup_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that scans receipts in each month from sign-up onward."""
    tables = Tables(spark, source)
    cohorts = user_cohorts(tables.users)
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return (
        distinct_scan_months(tables.receipts, "user_id")
        .join(cohorts, "user_id")
        .withColumn("months_since", year_month_diff("cohort_month", "scan_month"))
        .filter("months_since >= 0")
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_month")
        .withColumn("retention", expr("active_users / cohort_size"))
        .select(
            "cohort_month", "months_since", "cohort_size", "active_users", "retention"
        )
    )


def user_points_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's points per award day, with a running balance.

    Receipts are deduplicated by earliest award day, then by highest points. The running sum is computed over
    daily totals, so even the most active user's window partition has only one row per day.
    """
    earliest_credit_sql = """min_by(struct(user_id, points_awarded_date_id, points_earned),
                       struct(points_awarded_date_id, -points_earned, user_id))"""
    balance_window = Window.partitionBy("user_id").orderBy("points_awarded_date_id")
    return (
        Tables(spark, source)
        .receipts.dropna(
            subset=["receipt_id", "user_id", "points_awarded_date_id", "points_earned"]
        )
        .groupBy("receipt_id")
        .agg(expr(earliest_credit_sql).alias("credit"))
        .select("credit.*")
        .groupBy("user_id", "points_awarded_date_id")
        .agg(
            count("*").alias("receipt_count"),
            money_sum("points_earned").alias("points"),
        )
        .withColumn("balance", F.sum("points").over(balance_window).cast(MONEY_TOTAL))
    )


def user_cohorts(users: DataFrame) -> DataFrame:
    """Return each user's ``cohort_month``, the YYYYMM of their earliest creation date."""
    return (
        users.filter("user_id IS NOT NULL AND created_date IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min(to_year_month("created_date")).alias("cohort_month"))
    )
