"""Stratified random sampling of receipts for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, struct, xxhash64

from tillroll.operators.quantiles import histogram
from tillroll.sources.tables import Source, Tables

_BAND_BITS = 16


def receipt_audit_sample(
    spark: SparkSession, source: Source, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` receipts per status, rounded up. The result is deterministic for a given seed.

    Receipts are ranked by a seeded hash of their status and id, and the lowest hashes are selected. To avoid
    sorting an entire status in one task, hashes are counted in 65,536 equal-width buckets (``band``). A
    receipt's ``draw_no`` is the number of receipts in lower buckets plus its rank within its own bucket.
    """
    hashed_receipts = (
        Tables(spark, source)
        .receipts.filter("receipt_id IS NOT NULL")
        .select("receipt_status", "receipt_id")
        .distinct()
        .withColumn("stratum", struct("receipt_status"))
        .withColumn("ticket", xxhash64(lit(seed), "receipt_status", "receipt_id"))
        .withColumn("band", shiftright("ticket", 64 - _BAND_BITS))
    )
    sampled_buckets = (
        histogram(hashed_receipts, ["stratum"], "band")
        .selectExpr(
            "stratum",
            "band",
            "cumulative - frequency AS in_lower_bands",
            "total AS stratum_size",
            f"(total + {one_in - 1}) DIV {one_in} AS draws",
        )
        .filter("in_lower_bands < draws")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("stratum", "band").orderBy("ticket", "receipt_id")
    )
    return (
        hashed_receipts.join(sampled_buckets, ["stratum", "band"])
        .withColumn("draw_no", col("in_lower_bands") + rank_in_bucket)
        .filter("draw_no <= draws")
        .select("receipt_status", "draw_no", "receipt_id", "stratum_size")
    )
