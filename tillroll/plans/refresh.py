"""Periodic refresh job that merges new exports and recomputes the brand ranking."""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillroll import clock
from tillroll.analytics.business import brand_rank_change
from tillroll.concurrency import map_concurrently, run_concurrently
from tillroll.exports import staging
from tillroll.plans.merges import Merge, build_quarantine_tables
from tillroll.schema import (
    DIM_BRAND,
    DIM_DATE,
    FACT_RECEIPT,
    FACT_RECEIPT_ITEM,
    RAW_BRANDS,
    RAW_RECEIPTS,
)
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables, keyed


def refresh_and_rank_brands(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Merge the brand and receipt exports into the warehouse, then report rank changes for the top brands.

    The brand, receipt, item and quarantine tables are published together, followed by ``brand_rank_change``.
    If the tables already exist in the output folder, only the exported keys are written. A restart with the same
    ``run_id`` skips the merge if it already completed.
    """
    tables = Tables(spark, source)
    output = Editions(spark, output_dir)
    output.publish_once(
        f"merge-{run_id or uuid4().hex}", partial(_merge_exports, tables, output)
    )
    refreshed_dfs = {
        table.name: keyed(table).read(output)
        for table in (DIM_BRAND, FACT_RECEIPT, FACT_RECEIPT_ITEM)
    }
    as_of = as_of or clock.now("refresh")
    ranking_df = brand_rank_change(
        spark, refreshed_dfs | {DIM_DATE.name: tables.calendar}, as_of
    )
    with output.publish("report") as edition:
        return edition.write("brand_rank_change", ranking_df).orderBy("current_rank")


def _merge_exports(tables: Tables, output: Editions, edition: Edition) -> None:
    brands_df, receipts_df = map_concurrently(
        tables.spark,
        materialize,
        [
            staging.stage_brands(tables.export_lines(RAW_BRANDS)),
            staging.stage_receipts(tables.export_lines(RAW_RECEIPTS)),
        ],
    )
    staged_dfs = {
        DIM_BRAND: brands_df,
        FACT_RECEIPT: receipts_df,
        FACT_RECEIPT_ITEM: receipts_df,
    }
    run_concurrently(
        tables.spark,
        *(
            partial(Merge(tables, output, table).write, edition, df)
            for table, df in staged_dfs.items()
        ),
        partial(
            edition.write_all,
            build_quarantine_tables(RAW_BRANDS, brands_df)
            | build_quarantine_tables(RAW_RECEIPTS, receipts_df),
        ),
    )
