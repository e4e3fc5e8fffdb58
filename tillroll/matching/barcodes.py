"""Resolve misread barcodes using user-submitted corrections."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.graphs import resolve_roots
from tillroll.operators.rows import mode_per_key
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables


def barcode_correction_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each corrected barcode to a ``final_barcode`` by transitively following the most frequent correction.

    If the chain reaches a cycle, ``final_barcode`` is null and ``in_cycle`` is true.
    """
    corrected_items = Tables(spark, source).items.filter(
        "barcode IS NOT NULL AND user_flagged_barcode IS NOT NULL"
    )
    corrections = corrected_items.selectExpr(
        "barcode", "user_flagged_barcode AS successor"
    )
    return resolve_barcode_corrections(corrections).selectExpr(
        "barcode",
        "final_barcode",
        "int(hops) AS hops",
        "final_barcode IS NULL AS in_cycle",
    )


def resolve_barcode_corrections(corrections: DataFrame) -> DataFrame:
    """Resolve (``barcode``, ``successor``) corrections into each barcode's ``final_barcode`` and ``hops``."""
    successors = materialize(mode_per_key(corrections, ["barcode"], "successor"))
    edges = successors.filter("barcode <> successor").selectExpr(
        "barcode AS node", "successor AS target"
    )
    resolved = resolve_roots(edges).selectExpr(
        "node AS barcode", "root AS final_barcode", "hops"
    )
    self_loops = successors.filter("barcode = successor")
    return resolved.unionByName(
        self_loops.selectExpr("barcode", "barcode AS final_barcode", "0L AS hops")
    )
