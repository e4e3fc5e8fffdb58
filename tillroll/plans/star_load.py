"""Run a full warehouse load from a folder of JSON Lines exports."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.concurrency import map_concurrently
from tillroll.exports import staging
from tillroll.functions.money import money_sum
from tillroll.operators.rows import cluster_for_write, union_all
from tillroll.plans.calendar_days import calendar_for_years_of
from tillroll.schema import (
    AMOUNT_COLUMNS,
    DIM_BRAND,
    DIM_CPG,
    DIM_DATE,
    DIM_USER,
    DIMENSIONS,
    FACT_RECEIPT,
    FACT_RECEIPT_ITEM,
    FACTS,
    WAREHOUSE,
)
from tillroll.sources import files
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.json_lines import find_json_lines, read_json_lines

EXPORT_KINDS = ("users", "brands", "receipts")


def load_star_from_json(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load the six warehouse tables from JSON Lines files and return each table's control totals.

    A file's export kind is inferred from its subfolder of ``input_dir`` (``users``, ``brands`` or ``receipts``),
    falling back to its filename prefix, as in ``receipts.retry.json``. Lines without a valid id go to
    ``quarantine``, and superseded versions are dropped. All tables are published atomically, in their declared
    layout. A restart with the same ``run_id`` skips the expensive parsing step if it already completed.
    """
    label = f"load-{run_id or uuid4().hex}"
    warehouse = Editions(spark, output_dir)
    staging_area = Editions(spark, f"{warehouse.folder}/_staging" if run_id else None)
    staged_edition = staging_area.publish_once(
        label, lambda edition: _stage_exports(spark, input_dir, edition)
    )
    loaded_edition = warehouse.publish_once(
        label, lambda edition: _load_warehouse(staged_edition, edition)
    )
    return union_all(
        loaded_edition.read(name).select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            money_sum(AMOUNT_COLUMNS.get(name, lit(None))).alias("control_total"),
        )
        for name in [*(table.name for table in WAREHOUSE), "quarantine"]
    )


def find_export_paths(spark: SparkSession, input_dir: str) -> dict[str, list[str]]:
    """Group the files under ``input_dir`` by export kind. Unrecognized files raise an error and are never skipped."""
    paths_by_kind = {kind: [] for kind in EXPORT_KINDS}
    root = files.qualify_path(spark, input_dir)
    for path, file_name in find_json_lines(spark, root).items():
        prefixes = (path.partition("/")[0], file_name.partition(".")[0])
        kind = next((prefix for prefix in prefixes if prefix in paths_by_kind), None)
        if kind is None:
            raise ValueError(
                f"Can't tell which of {', '.join(EXPORT_KINDS)} the file {path} holds."
            )
        paths_by_kind[kind].append(f"{root}/{path}")
    return paths_by_kind


def _stage_exports(spark: SparkSession, input_dir: str, edition: Edition) -> None:
    paths_by_kind = find_export_paths(spark, input_dir)
    users_df, brands_df, receipts_df = map_concurrently(
        spark, lambda kind: read_json_lines(spark, paths_by_kind[kind]), EXPORT_KINDS
    )
    edition.write_all(
        {
            "users": staging.stage_users(users_df),
            "brands": staging.stage_brands(brands_df),
            "cpgs": staging.extract_cpg_rows(brands_df),
            "receipts": staging.stage_receipts(receipts_df),
        }
    )


def _load_warehouse(staged_edition: Edition, edition: Edition) -> None:
    users_df, brands_df, receipts_df = (
        staged_edition.read(kind) for kind in EXPORT_KINDS
    )
    fact_receipt_df = staging.select_loadable_rows(receipts_df, FACT_RECEIPT)
    table_dfs = {
        DIM_USER: staging.select_loadable_rows(users_df, DIM_USER),
        DIM_CPG: staged_edition.read("cpgs"),
        DIM_BRAND: staging.select_loadable_rows(brands_df, DIM_BRAND),
        DIM_DATE: calendar_for_years_of(fact_receipt_df),
        FACT_RECEIPT: fact_receipt_df,
        FACT_RECEIPT_ITEM: staging.explode_receipt_items(receipts_df),
    }
    dimensions, facts = (
        {
            table.name: cluster_for_write(table_dfs[table], table.layout)
            for table in group
        }
        for group in (DIMENSIONS, FACTS)
    )
    edition.write_all(
        dimensions
        | {
            "quarantine": staging.select_quarantine_rows(
                users_df, brands_df, receipts_df
            )
        }
    )
    edition.write_all(facts)
