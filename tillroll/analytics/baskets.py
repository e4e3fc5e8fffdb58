"""Market basket analysis of brands. A basket is the set of brands on one receipt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit, size, try_divide

from tillroll.operators.itemsets import frequent_pairs, frequent_sets
from tillroll.sources.tables import Source, Tables


def brand_pair_affinity(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Return frequent brand pairs with their ``lift``: observed co-occurrence relative to that expected by chance."""
    basket_items = _basket_items(Tables(spark, source).items)
    total_baskets = basket_items.select(count_distinct("basket")).scalar()
    return (
        frequent_pairs(basket_items, min_baskets)
        .withColumnsRenamed({"item_a": "brand_a", "item_b": "brand_b"})
        .withColumn(
            "lift",
            expr("double(pair_count)")
            * total_baskets
            / expr("double(count_a) * count_b"),
        )
    )


def frequent_brand_sets(
    spark: SparkSession, source: Source, min_baskets: int = 5, one_in: int = 2000
) -> DataFrame:
    """Return itemsets of three or more brands with count >= ``min_baskets`` and support >= ``1 / one_in``."""
    basket_items = _basket_items(Tables(spark, source).items)
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, (total_baskets + one_in - 1) // one_in)
    return frequent_sets(basket_items, min_count).select(
        col("items").alias("brand_ids"),
        size("items").alias("set_size"),
        col("count").alias("basket_count"),
        try_divide("count", lit(total_baskets)).alias("support"),
    )


def _basket_items(items: DataFrame) -> DataFrame:
    valid_items = items.filter("receipt_id IS NOT NULL AND brand_id IS NOT NULL")
    return valid_items.selectExpr("receipt_id AS basket", "brand_id AS item")
