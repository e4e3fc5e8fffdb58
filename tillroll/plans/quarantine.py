"""Validate receipts and split the fact tables into clean and quarantined rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    expr,
    lit,
    size,
    when,
    zeroifnull,
)

from tillroll.functions.flags import matching_condition_names
from tillroll.functions.money import differs_beyond_tolerance
from tillroll.operators.joins import lookup
from tillroll.operators.key_filter import KeyFilter
from tillroll.operators.rows import union_all
from tillroll.quality.checks import (
    DEFAULT_THRESHOLDS,
    IMPORTANT_RECEIPT_COLUMNS,
    Thresholds,
    item_totals,
)
from tillroll.schema import FACTS
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

FLAGS = (
    "repeated",
    "missing_value",
    "unknown_user",
    "high_spend",
    "total_mismatch",
    "count_mismatch",
    "late_scan",
)


def receipt_quarantine(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Run the warehouse checks on each receipt and return the flags per receipt id.

    Publishes clean receipts and their items as the two fact tables. All other rows, including null ids and orphan
    items, go to ``NAME_quarantined`` with their ``reasons``. Each row is written exactly once.

    A key filter on the failed ids routes their rows, plus a few false positives, to an exact join that adds the
    reasons. The remaining rows are clean and are written without a shuffle.
    """
    tables = Tables(spark, source)
    reasons = matching_condition_names(
        {flag: flag for flag in FLAGS} | {"unknown_receipt": "clean IS NULL"}
    )
    validated_df = materialize(validate_receipts(tables, thresholds, with_orphans=True))
    failed_df = materialize(
        validated_df.filter("clean IS NOT TRUE").select(
            "receipt_id", reasons.alias("reasons")
        )
    )
    failed_id_filter = KeyFilter(failed_df, "receipt_id")
    with Editions(spark, output_dir).publish() as edition:
        results_df = edition.write("verdicts", validated_df.filter("clean IS NOT NULL"))
        for fact in FACTS:
            clean_name, quarantine_name = fact.name, f"{fact.name}_quarantined"
            classified_df = _sparse_lookup(
                tables.read(fact), failed_df, "receipt_id", failed_id_filter
            ).selectExpr(
                *fact.columns,
                "if(receipt_id IS NULL, array('null_receipt_id'), coalesce(reasons, array())) AS reasons",
            )
            target_table = when(size("reasons") == 0, clean_name).otherwise(
                quarantine_name
            )
            edition.write_split(
                classified_df.withColumn("table", target_table),
                [clean_name, quarantine_name],
            )
    return results_df


def validate_receipts(
    tables: Tables,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    with_orphans: bool = False,
) -> DataFrame:
    """Return one row per receipt id with ``FLAGS`` and ``clean``. A flag is set if any row for that id fails.

    ``with_orphans`` also includes ids found only in the item table. They have no flags set, and ``clean`` is null.
    """
    any_null = " OR ".join(f"{column} IS NULL" for column in IMPORTANT_RECEIPT_COLUMNS)
    row_flags = {
        "missing_value": expr(any_null),
        "unknown_user": col("is_unknown_user"),
        "high_spend": col("total_spent") > thresholds.max_total_spent,
        "late_scan": datediff("scan_date", "purchase_date")
        > thresholds.max_scan_gap_days,
    }
    # Checking the min and max is enough: if any row of a receipt mismatches the items, one of those two does.
    tolerance = thresholds.total_tolerance
    barcoded_items = zeroifnull("barcoded_items")
    item_flags = {
        "total_mismatch": differs_beyond_tolerance(
            "least_total", "calculated_total", tolerance
        )
        | differs_beyond_tolerance("greatest_total", "calculated_total", tolerance),
        "count_mismatch": (col("least_count") != barcoded_items)
        | (col("greatest_count") != barcoded_items),
    }
    return (
        _aggregate_per_receipt(_join_dimensions(tables), row_flags)
        .join(
            item_totals(tables.items), "receipt_id", "full" if with_orphans else "left"
        )
        .withColumns({"repeated": col("copies") > 1} | item_flags)
        .fillna(False)
        .selectExpr(
            "receipt_id",
            *FLAGS,
            f"if(copies IS NULL, NULL, NOT ({' OR '.join(FLAGS)})) AS clean",
        )
    )


def _aggregate_per_receipt(
    receipts_df: DataFrame, row_flags: dict[str, Column]
) -> DataFrame:
    """Aggregate each id's row count (``copies``), flags set on any row, and min and max total and item count.

    Each reported item count is divided by the number of rows reporting it, since a receipt stored twice
    double-counts its items.
    """
    by_item_count_df = receipts_df.groupBy("receipt_id", "purchased_item_count").agg(
        count("*").alias("copies"),
        F.min("total_spent").alias("least_total"),
        F.max("total_spent").alias("greatest_total"),
        *(bool_or(condition).alias(flag) for flag, condition in row_flags.items()),
    )
    return by_item_count_df.groupBy("receipt_id").agg(
        expr("min(purchased_item_count / copies) AS least_count"),
        expr("max(purchased_item_count / copies) AS greatest_count"),
        F.sum("copies").alias("copies"),
        F.min("least_total").alias("least_total"),
        F.max("greatest_total").alias("greatest_total"),
        *(bool_or(flag).alias(flag) for flag in row_flags),
    )


def _join_dimensions(tables: Tables) -> DataFrame:
    """Enrich receipts with dates and an unknown-user flag. Conflicting calendar rows resolve to the widest scan gap."""
    date_bounds_df = tables.calendar.groupBy("date_id").agg(
        F.min("full_date").alias("earliest"), F.max("full_date").alias("latest")
    )
    date_lookups = {
        "purchase_date_id": date_bounds_df.selectExpr(
            "date_id AS purchase_date_id", "earliest AS purchase_date"
        ),
        "scan_date_id": date_bounds_df.selectExpr(
            "date_id AS scan_date_id", "latest AS scan_date"
        ),
    }
    receipts_df = tables.receipts.filter("receipt_id IS NOT NULL")
    receipt_users_df = receipts_df.select("user_id").dropna().distinct()
    unknown_users_df = materialize(
        receipt_users_df.join(
            tables.users.select("user_id").distinct(), "user_id", "left_anti"
        )
    )
    flagged_users_df = unknown_users_df.withColumn("is_unknown_user", lit(True))
    receipts_df = _sparse_lookup(
        receipts_df, flagged_users_df, "user_id", KeyFilter(unknown_users_df, "user_id")
    )
    for join_key, lookup_df in date_lookups.items():
        receipts_df = lookup(receipts_df, lookup_df, join_key, "left")
    return receipts_df


def _sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, key_filter: KeyFilter
) -> DataFrame:
    """Left join to ``lookup_df``, shuffling only the rows that may have a match."""
    return union_all(
        [
            lookup(key_filter.passing(df), lookup_df, join_key, "left"),
            key_filter.failing(df),
        ]
    )
