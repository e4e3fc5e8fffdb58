"""Detect changes between the receipt exports and the warehouse before merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.exports.parsing import RECORD_ID, parse_lines
from tillroll.exports.staging import stage_receipts, select_loadable_rows
from tillroll.operators.joins import in_key_range, anti_join
from tillroll.operators.merging import compare_with_stored
from tillroll.operators.rows import union_all
from tillroll.schema import FACT_RECEIPT, RAW_RECEIPTS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables


def export_warehouse_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Classify exported receipts as ``new``, ``same`` as stored or ``changed``, and list the changed columns."""
    tables = Tables(spark, source)
    staged = stage_receipts(tables.export_lines(RAW_RECEIPTS), item_columns=())
    incoming = materialize(select_loadable_rows(staged, FACT_RECEIPT))
    return compare_with_stored(incoming, tables.receipts, "receipt_id").selectExpr(
        "receipt_id",
        """CASE WHEN stored_rows = 0 THEN 'new'
                WHEN array_size(changed_columns) = 0 THEN 'same'
                ELSE 'changed'
           END AS outcome""",
        "stored_rows",
        "changed_columns",
    )


def export_update_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count the new, updated, resent and skipped lines in each receipt export file.

    Files are ordered by name, and lines without a receipt id are skipped. A line is resent if it duplicates an
    earlier line's text. Otherwise it is an update if its id appeared earlier or is already stored, and new if not.
    Only the first file containing each text and id matters, so two aggregations replace a global sort.
    Line text is compared by SHA-256 hash.
    """
    tables = Tables(spark, source)
    lines = materialize(
        parse_lines(tables.export_lines(RAW_RECEIPTS)).selectExpr(
            "file_path",
            f"{RECORD_ID} AS receipt_id",
            "unhex(sha2(line, 256)) AS digest",
        )
    )
    valid_lines = lines.filter("receipt_id IS NOT NULL")
    first_file = F.min("file_path").alias("file_path")
    first_file_by_id = valid_lines.groupBy("receipt_id").agg(first_file)
    stored = tables.receipts.filter(in_key_range(valid_lines, "receipt_id"))
    labeled_dfs = [
        lines.selectExpr(
            "file_path", "if(receipt_id IS NULL, 'skipped', 'used') AS mark"
        ),
        valid_lines.groupBy("digest")
        .agg(first_file)
        .selectExpr("file_path", "'first_text' AS mark"),
        anti_join(first_file_by_id, stored, "receipt_id").selectExpr(
            "file_path", "'new' AS mark"
        ),
    ]
    return (
        union_all(labeled_dfs)
        .groupBy("file_path")
        .agg(
            expr("count_if(mark = 'new') AS new_count"),
            expr(
                "count_if(mark = 'first_text') - count_if(mark = 'new') AS updated_count"
            ),
            expr(
                "count_if(mark = 'used') - count_if(mark = 'first_text') AS resent_count"
            ),
            expr("count_if(mark = 'skipped') AS skipped_count"),
        )
    )
