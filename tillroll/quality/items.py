"""Data quality checks for receipt items: price outliers and user corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillroll.operators.joins import lookup
from tillroll.operators.quantiles import histogram, median
from tillroll.sources.tables import Source, Tables

# Maps each correction type to the user-entered column and the scanned column it corrects.
CORRECTIONS = {
    "barcode": ("user_flagged_barcode", "barcode"),
    "price": ("user_flagged_price", "final_price"),
    "quantity": ("user_flagged_quantity", "quantity_purchased"),
}

_HAS_BARCODE_AND_PRICE = "barcode IS NOT NULL AND final_price > 0"


def item_price_outliers(
    spark: SparkSession, source: Source, factor: int = 10, min_rows: int = 5
) -> DataFrame:
    """Return item rows priced more than ``factor`` times above or below the median for their barcode."""
    items = Tables(spark, source).items
    price = col("final_price")
    median_price = col("median_price")
    return (
        lookup(
            items.filter(_HAS_BARCODE_AND_PRICE),
            median_prices(items, min_rows),
            "barcode",
        )
        .filter((price > median_price * factor) | (price * factor < median_price))
        .select("receipt_id", "barcode", "final_price", "median_price")
    )


def item_review_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item review rate and user correction counts for each brand id, including null."""
    correction_counts = (
        expr(
            f"count_if({flagged} IS NOT NULL AND NOT {flagged} <=> {scanned}) AS {correction_type}_corrections"
        )
        for correction_type, (flagged, scanned) in CORRECTIONS.items()
    )
    return (
        Tables(spark, source)
        .items.groupBy("brand_id")
        .agg(
            expr("count(*) AS item_count"),
            expr("count_if(needs_review) AS review_count"),
            expr("count_if(needs_review) / count(*) AS review_rate"),
            expr("count_if(user_flagged_new_item) AS new_item_count"),
            *correction_counts,
        )
    )


def median_prices(items: DataFrame, min_rows: int) -> DataFrame:
    """Compute the exact ``median_price`` for each barcode with at least ``min_rows`` positive prices."""
    return (
        histogram(items.filter(_HAS_BARCODE_AND_PRICE), ["barcode"], "final_price")
        .filter(col("total") >= min_rows)
        .groupBy("barcode")
        .agg(median("final_price").cast("decimal(11,3)").alias("median_price"))
    )
