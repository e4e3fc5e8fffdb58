"""Deduplicate export lines to the latest version of each user, brand or receipt.

A *staged* table has one row per id, with all values taken from its latest record, plus one row per rejected line.
Once materialized, it feeds both the target tables and the quarantine table without re-parsing the JSON.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tillroll.exports.typed import (
    ITEM_COLUMNS,
    parse_brands,
    parse_receipts,
    parse_users,
)
from tillroll.operators.rows import latest_per_key, union_all
from tillroll.schema import Table

# Ordering columns for deduplication: the latest record for an id has the greatest values, and nulls sort as oldest.
DELIVERY_ORDER = ("file_path", "line_no")
USER_VERSION_COLUMNS = ("last_login", *DELIVERY_ORDER)
RECEIPT_VERSION_COLUMNS = ("modified_at", *DELIVERY_ORDER)
RECEIPT_VERSION_SCHEMA = "modified_at timestamp_ntz, file_path string, line_no bigint"


def stage_users(lines: DataFrame) -> DataFrame:
    return _deduplicate_versions(parse_users(lines), "user_id", USER_VERSION_COLUMNS)


def stage_brands(lines: DataFrame) -> DataFrame:
    return _deduplicate_versions(parse_brands(lines), "brand_id", DELIVERY_ORDER)


def stage_receipts(
    lines: DataFrame, item_columns: Collection[str] = ITEM_COLUMNS
) -> DataFrame:
    return _deduplicate_versions(
        parse_receipts(lines, item_columns), "receipt_id", RECEIPT_VERSION_COLUMNS
    )


def select_loadable_rows(staged_df: DataFrame, table: Table) -> DataFrame:
    """Return the staged rows with a non-null key, projected to the warehouse table's columns."""
    return staged_df.filter(col(table.key[0]).isNotNull()).select(table.columns)


def explode_receipt_items(staged_receipts: DataFrame) -> DataFrame:
    """Explode receipts into item fact rows, with ``item_index`` giving the position in the receipt's item list."""
    return staged_receipts.filter("receipt_id IS NOT NULL").selectExpr(
        "receipt_id", "inline(items)"
    )


def extract_cpg_rows(brand_lines: DataFrame) -> DataFrame:
    """Return each manufacturer referenced by any brand version, with its latest non-null name."""
    return (
        parse_brands(brand_lines)
        .filter("brand_id IS NOT NULL AND cpg_id IS NOT NULL")
        .groupBy("cpg_id")
        .agg(
            expr(
                "max_by(cpg_name, struct(file_path, line_no)) FILTER (WHERE cpg_name IS NOT NULL) AS name"
            )
        )
    )


def quarantine_table_name(raw_table: Table) -> str:
    """Return a raw table's quarantine table name. Each has its own, so one load can't mask another's rejected lines."""
    return f"{raw_table.name}_quarantine"


def select_quarantine_rows(*staged_dfs: DataFrame) -> DataFrame:
    """Return the rejected lines with ``file_path``, ``line_no``, ``reason`` and the raw ``line``."""
    return union_all(
        df.filter("rejected IS NOT NULL").select("file_path", "line_no", "rejected.*")
        for df in staged_dfs
    )


def _deduplicate_versions(
    parsed_df: DataFrame, key: str, version_columns: tuple[str, ...]
) -> DataFrame:
    # Group rejected lines by source position so that all are retained and their null keys don't cause skew.
    keyed_df = parsed_df.withColumn(
        "position", when(col(key).isNull(), struct(*DELIVERY_ORDER))
    )
    return latest_per_key(keyed_df, [key, "position"], version_columns).drop("position")
