"""Pre-aggregate the two fact tables to the grain at which reports join them.

Both tables may contain duplicate receipt ids. After pre-aggregation, a join yields at most one row per receipt,
brand and period, so a row count equals the distinct receipt count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tillroll.functions.dates import valid_year_month
from tillroll.functions.money import item_spend


def receipt_brands(items: DataFrame, by_receipt: bool = False) -> DataFrame:
    """Return total ``quantity`` and ``spend`` per receipt and non-null brand id.

    With ``by_receipt``, the aggregation shares the shuffle and sort required by a join on ``receipt_id``. All items
    for an id then go to one task, so the input must not contain hot keys.
    """
    branded = items.filter("brand_id IS NOT NULL")
    sums = {"quantity": F.sum("quantity_purchased"), "spend": F.sum(item_spend())}
    if not by_receipt:
        return branded.groupBy("receipt_id", "brand_id").agg(
            *(total.alias(name) for name, total in sums.items())
        )
    # Use a window because groupBy would keep two hash tables in memory alongside the join's sort.
    window = Window.partitionBy("receipt_id", "brand_id").orderBy("brand_id")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = (total.over(unbounded_window).alias(name) for name, total in sums.items())
    return (
        branded.repartition("receipt_id")
        .select(
            "receipt_id", "brand_id", *totals, row_number().over(window).alias("place")
        )
        .filter("place = 1")
        .drop("place")
    )


def distinct_scan_months(receipts: DataFrame, *columns: str) -> DataFrame:
    """Return distinct combinations of ``columns`` and ``scan_month``, excluding nulls and invalid scan dates."""
    return (
        receipts.select(*columns, valid_year_month("scan_date_id").alias("scan_month"))
        .dropna()
        .distinct()
    )
