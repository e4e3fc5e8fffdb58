"""Detect duplicate scans of the same physical receipt, and accounts that share receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tillroll.operators.graphs import connected_components, build_group_edges
from tillroll.operators.joins import lookup
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# With fewer distinct barcodes than this, unrelated purchases are too likely to match by chance.
MIN_BARCODES = 3


def resubmitted_receipts(
    spark: SparkSession, source: Source, min_barcodes: int = MIN_BARCODES
) -> DataFrame:
    """Return receipts that duplicate an earlier scan under a new id, each with the original receipt id."""
    scans = fingerprint_receipts(Tables(spark, source), min_barcodes)
    first_scan = "min_by(struct(receipt_id, user_id), struct(scan_date_id IS NULL, scan_date_id, receipt_id))"
    duplicate_groups = (
        scans.groupBy("paper")
        .agg(count("*").alias("group_size"), expr(first_scan).alias("original"))
        .filter("group_size > 1")
    )
    return (
        lookup(scans, duplicate_groups, "paper")
        .filter("receipt_id <> original.receipt_id")
        .selectExpr(
            "receipt_id",
            "original.receipt_id AS original_receipt_id",
            "group_size",
            "coalesce(user_id = original.user_id, false) AS same_user",
        )
    )


def receipt_sharing_rings(
    spark: SparkSession, source: Source, min_barcodes: int = MIN_BARCODES
) -> DataFrame:
    """Group users connected, directly or transitively, by scans of the same physical receipts.

    ``ring_id`` is the minimum user id in the ring. ``shared_receipts`` counts a user's scans of shared receipts.
    """
    scans = fingerprint_receipts(Tables(spark, source), min_barcodes).filter(
        "user_id IS NOT NULL"
    )
    shared_receipts = (
        scans.groupBy("paper")
        .agg(expr("min(user_id) < max(user_id) AS shared"))
        .filter("shared")
    )
    scan_counts = materialize(
        lookup(scans, shared_receipts, "paper", "left_semi")
        .groupBy("paper", "user_id")
        .count()
    )
    rings = connected_components(build_group_edges(scan_counts, "paper", "user_id"))
    members = (
        scan_counts.groupBy("user_id")
        .agg(F.sum("count").alias("shared_receipts"))
        .join(rings.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("ring_id", coalesce("component", "user_id"))
    )
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    return lookup(members, ring_sizes, "ring_id").select(
        "user_id", "ring_id", "ring_size", "shared_receipts"
    )


def fingerprint_receipts(tables: Tables, min_barcodes: int) -> DataFrame:
    """Return one row per receipt with ``paper``, a fingerprint of its purchase date, total and barcodes.

    The barcode set is reduced to an order-independent 128-bit hash, which allows partial aggregation and
    avoids collecting all of a receipt's barcodes in one task.
    """
    columns = ("user_id", "purchase_date_id", "scan_date_id", "total_spent")
    receipts = (
        tables.receipts.groupBy("receipt_id")
        .agg(*(F.max(column).alias(column) for column in columns))
        .dropna(subset=["purchase_date_id", "total_spent"])
    )
    baskets = (
        tables.items.filter("barcode IS NOT NULL")
        .select("receipt_id", "barcode")
        .distinct()
        .groupBy("receipt_id")
        .agg(
            count("*").alias("barcodes"),
            expr("bit_xor(xxhash64(1, barcode)) AS high_bits"),
            expr("bit_xor(xxhash64(2, barcode)) AS low_bits"),
        )
        .filter(col("barcodes") >= min_barcodes)
    )
    fingerprint = "concat_ws('/', purchase_date_id, total_spent, barcodes, hex(high_bits), hex(low_bits)) AS paper"
    return materialize(
        receipts.join(baskets, "receipt_id").selectExpr(
            "receipt_id", "user_id", "scan_date_id", fingerprint
        )
    )
