"""Load raw exports into individual warehouse tables, each in its declared layout.

Lines without a valid id are written to the raw table's quarantine table, such as ``raw_users_quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.exports import staging
from tillroll.operators.rows import cluster_for_write
from tillroll.plans.merges import build_quarantine_tables
from tillroll.schema import (
    DIM_BRAND,
    DIM_CPG,
    DIM_USER,
    FACT_RECEIPT,
    FACT_RECEIPT_ITEM,
    RAW_BRANDS,
    RAW_RECEIPTS,
    RAW_USERS,
    Table,
)
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables


def load_dim_user(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load one typed row per exported user, keeping the record with the latest login."""
    lines_df = Tables(spark, source).export_lines(RAW_USERS)
    return _publish_staged(
        staging.stage_users(lines_df), RAW_USERS, DIM_USER, Editions(spark, output_dir)
    )


def load_dim_brand(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load one typed row per exported brand, keeping the most recently delivered record."""
    lines_df = Tables(spark, source).export_lines(RAW_BRANDS)
    return _publish_staged(
        staging.stage_brands(lines_df),
        RAW_BRANDS,
        DIM_BRAND,
        Editions(spark, output_dir),
    )


def load_dim_cpg(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load one row per manufacturer nested in the brand exports."""
    lines_df = Tables(spark, source).export_lines(RAW_BRANDS)
    with Editions(spark, output_dir).publish() as edition:
        return edition.write(
            DIM_CPG.name,
            cluster_for_write(staging.extract_cpg_rows(lines_df), DIM_CPG.layout),
        )


def load_fact_receipt(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load one typed row per exported receipt, keeping the most recently modified version."""
    lines_df = Tables(spark, source).export_lines(RAW_RECEIPTS)
    staged_df = staging.stage_receipts(lines_df, item_columns=())
    return _publish_staged(
        staged_df, RAW_RECEIPTS, FACT_RECEIPT, Editions(spark, output_dir)
    )


def load_fact_receipt_item(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load one typed row per item in the latest version of each exported receipt, with its array index."""
    staged_df = materialize(
        staging.stage_receipts(Tables(spark, source).export_lines(RAW_RECEIPTS))
    )
    with Editions(spark, output_dir).publish() as edition:
        return edition.write(
            FACT_RECEIPT_ITEM.name,
            cluster_for_write(
                staging.explode_receipt_items(staged_df), FACT_RECEIPT_ITEM.layout
            ),
        )


def _publish_staged(
    staged_df: DataFrame, raw_table: Table, table: Table, output: Editions
) -> DataFrame:
    staged_df = materialize(staged_df)
    loadable_df = cluster_for_write(
        staging.select_loadable_rows(staged_df, table), table.layout
    )
    return output.publish_tables(
        {table.name: loadable_df} | build_quarantine_tables(raw_table, staged_df)
    )[table.name]
