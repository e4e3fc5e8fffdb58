"""Date defects not covered by the routine checks: date dimension errors and out-of-order events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, when

from tillroll.clock import now
from tillroll.functions.dates import calendar_columns, real_date
from tillroll.functions.flags import matching_condition_names
from tillroll.operators.joins import lookup
from tillroll.schema import RECEIPT_DATE_IDS
from tillroll.sources.tables import Source, Tables


def calendar_defects(spark: SparkSession, source: Source) -> DataFrame:
    """Return receipt date ids that have a date dimension defect, with a ``use_count`` for prioritizing fixes.

    ``defect`` is the first that applies: ``not_a_date``; ``missing`` from the dimension, which drops receipts
    from reports; ``wrong_values`` in one of its rows; or ``repeated``, which duplicates receipts in joins.
    """
    tables = Tables(spark, source)
    usage = (
        used_date_ids(tables.receipts)
        .groupBy("date_id")
        .agg(count("*").alias("use_count"))
    )
    is_valid = " AND ".join(
        f"{column} <=> ({expected})"
        for column, expected in calendar_columns("true_date").items()
    )
    date_stats = (
        tables.calendar.withColumn("true_date", real_date("date_id"))
        .groupBy("date_id")
        .agg(count("*").alias("rows"), expr(f"bool_and({is_valid}) AS is_right"))
    )
    defect = (
        when(real_date("date_id").isNull(), "not_a_date")
        .when(col("rows").isNull(), "missing")
        .when(~col("is_right"), "wrong_values")
        .when(col("rows") > 1, "repeated")
    )
    return (
        usage.join(date_stats, "date_id", "left")
        .select("date_id", defect.alias("defect"), "use_count")
        .dropna()
    )


def receipt_timeline_violations(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return receipt rows with out-of-order or future dates, each with its list of ``violations``.

    Only valid dates are compared. A user's sign-up date is their earliest stored ``created_date``.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    sign_up_dates = tables.users.groupBy("user_id").agg(
        expr("date(min(created_date)) AS signed_up")
    )
    date_columns = dict(
        zip(
            ("bought", "scanned", "finished", "awarded"),
            map(real_date, RECEIPT_DATE_IDS),
        )
    )
    violations = {
        "scan_before_purchase": "scanned < bought",
        "scan_before_sign_up": "scanned < signed_up",
        "finish_before_scan": "finished < scanned",
        "award_before_finish": "awarded < finished",
        "future_date": f"greatest({', '.join(date_columns)}) > DATE '{as_of.date()}'",
    }
    return (
        lookup(
            tables.receipts.withColumns(date_columns), sign_up_dates, "user_id", "left"
        )
        .select(
            "receipt_id",
            "user_id",
            matching_condition_names(violations).alias("violations"),
        )
        .filter("size(violations) > 0")
    )


def used_date_ids(receipts: DataFrame) -> DataFrame:
    """Explode the receipt date id columns into one ``date_id`` row per non-null value."""
    return receipts.select(explode(array(*RECEIPT_DATE_IDS)).alias("date_id")).dropna()
