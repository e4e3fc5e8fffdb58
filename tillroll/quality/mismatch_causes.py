"""Root cause analysis for mismatches between receipt totals and item totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, when

from tillroll.functions.money import differs_beyond_tolerance, item_spend, money_sum
from tillroll.functions.sketches import row_fingerprint
from tillroll.operators.joins import lookup, semi_join
from tillroll.operators.key_filter import KeyFilter
from tillroll.quality.checks import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    receipt_total_mismatch,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# Maps each cause to a SQL expression for the total it would have produced, in evaluation order.
_MISMATCH_CAUSES = {
    "repeated_item_rows": "without_repeats",
    "total_sign_flipped": "-calculated_total",
    "total_in_cents": "calculated_total * 100",
    "item_sign_flipped": "unsigned",
    "list_prices_summed": "at_list_price",
    "quantities_ignored": "one_of_each",
}


def total_mismatch_causes(
    spark: SparkSession, source: Source, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the mismatch count and total absolute difference for each ``cause``, to help prioritize fixes.

    A receipt row is assigned the first cause that, once corrected, reconciles its items with the reported total.
    Remaining rows are ``unpriced_items`` if an item has a null price or quantity, otherwise ``unexplained``.
    """
    mismatches = materialize(
        receipt_total_mismatch(spark, source, thresholds)
        .groupBy("receipt_id", "total_spent", "calculated_total")
        .agg(count("*").alias("rows"))
    )
    items = _item_amounts(Tables(spark, source).items, mismatches)
    cause_exprs = (
        when(
            ~differs_beyond_tolerance(
                "total_spent", f"({total_expr})", thresholds.total_tolerance
            ),
            cause,
        )
        for cause, total_expr in _MISMATCH_CAUSES.items()
    )
    cause = coalesce(
        *cause_exprs, expr("if(has_unpriced, 'unpriced_items', 'unexplained')")
    )
    return (
        lookup(mismatches, _alternative_totals(items), "receipt_id")
        .groupBy(cause.alias("cause"))
        .agg(
            F.sum("rows").alias("receipt_rows"),
            money_sum(expr("rows * abs(total_spent - calculated_total)")).alias(
                "total_difference"
            ),
        )
    )


def _item_amounts(items: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Return the amounts and row fingerprint of each item on a mismatched receipt.

    Prunes the other columns and filters out most unrelated items before the join to avoid shuffling them.
    """
    candidates = KeyFilter(mismatches, "receipt_id").passing(items)
    fingerprint = row_fingerprint(items.columns).alias("fingerprint")
    amounts = candidates.select(
        "receipt_id", "final_price", "item_price", "quantity_purchased", fingerprint
    )
    return semi_join(amounts, mismatches, "receipt_id")


def _alternative_totals(items: DataFrame) -> DataFrame:
    return (
        items.groupBy(items.columns)
        .agg(count("*").alias("copies"))
        .withColumn("spend", item_spend())
        .groupBy("receipt_id")
        .agg(
            expr("sum(spend) AS without_repeats"),
            expr("sum(copies * abs(spend)) AS unsigned"),
            expr("sum(copies * item_price * quantity_purchased) AS at_list_price"),
            expr("sum(copies * final_price) AS one_of_each"),
            expr("bool_or(spend IS NULL) AS has_unpriced"),
        )
    )
