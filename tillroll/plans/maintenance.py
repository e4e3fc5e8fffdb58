"""Routine maintenance for a warehouse folder that accumulates changes from merges and streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tillroll.concurrency import map_concurrently, run_concurrently
from tillroll.exports import staging
from tillroll.operators.rows import union_all
from tillroll.plans.brand_summary import BRAND_MONTH_SUMMARY, COUNTED_MONTHS
from tillroll.plans.merges import Merge, build_quarantine_tables
from tillroll.schema import DIMENSIONS, FACTS, RAW_RECEIPTS, Table
from tillroll.sources import files
from tillroll.sources.editions import CHANGES, Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables, keyed
from tillroll.streaming.versions import LIVE_ITEMS, LIVE_RECEIPTS, STREAM_QUARANTINE

# Tables whose changes accumulate until compaction. The fact tables retain the columns added by streaming.
KEYED_TABLES = (
    *map(keyed, DIMENSIONS),
    LIVE_RECEIPTS,
    LIVE_ITEMS,
    BRAND_MONTH_SUMMARY,
    COUNTED_MONTHS,
)

# Append-only tables. Every edition adds rows, so none of their editions is ever superseded.
APPENDED_TABLES = {
    "alerts",
    "line_findings",
    "versions",
    STREAM_QUARANTINE,
    *(f"{fact.name}_archive" for fact in FACTS),
}


def warehouse_vacuum(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge the receipt exports into both fact tables, then run ``maintain_warehouse`` and return its statistics."""
    tables = Tables(spark, source)
    output = Editions(spark, output_dir)
    staged_df = materialize(staging.stage_receipts(tables.export_lines(RAW_RECEIPTS)))
    with output.publish("merge") as edition:
        merge_tasks = (
            partial(Merge(tables, output, fact).write, edition, staged_df)
            for fact in FACTS
        )
        run_concurrently(
            spark,
            *merge_tasks,
            partial(
                edition.write_all, build_quarantine_tables(RAW_RECEIPTS, staged_df)
            ),
        )
    return maintain_warehouse(spark, output.folder)


def maintain_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Compact pending changes into their tables, restoring the declared layout, and refresh fact table statistics.

    The data is unchanged, and tables without pending changes aren't rewritten. Publishes and returns
    ``layout_statistics``: the null count, min, max and row count of the most frequent value for each layout column
    of the fact tables. Afterwards, replaced rows exist only in the folders listed by ``superseded_tables``.
    """
    output = Editions(spark, folder)
    if changed_tables := [
        table for table in KEYED_TABLES if table.stored_paths(output)[1]
    ]:
        with output.publish("vacuum") as edition:
            map_concurrently(
                spark,
                lambda table: table.replace(edition, table.read(output)),
                changed_tables,
            )
    tables = Tables(spark, folder)
    statistics_df = union_all(
        _statistics(tables.read(fact), fact, column)
        for fact in FACTS
        for column in fact.layout
    )
    with output.publish("statistics") as edition:
        return edition.write("layout_statistics", statistics_df)


def superseded_tables(spark: SparkSession, folder: str, keep: int = 1) -> DataFrame:
    """List obsolete table folders and their sizes so that an operator can delete them.

    The latest ``keep`` full snapshots of each table are retained, along with all later changes. Keep more than one
    if queries that started before the last job may still be running. This function does not delete anything.
    """
    if keep < 1:
        raise ValueError("The newest copy of a table is always needed.")
    snapshot_counts, superseded = {}, []
    for edition in Editions(spark, folder).newest_first():
        for stored_name in edition.tables():
            table_name = stored_name.removesuffix(CHANGES)
            path = edition.path_of(stored_name)
            if snapshot_counts.get(table_name, 0) >= keep:
                superseded.append(
                    (table_name, edition.number, path, files.size_in_bytes(spark, path))
                )
            elif stored_name == table_name and table_name not in APPENDED_TABLES:
                snapshot_counts[table_name] = snapshot_counts.get(table_name, 0) + 1
    return spark.createDataFrame(
        superseded, "table_name string, edition bigint, path string, bytes bigint"
    )


def _statistics(df: DataFrame, table: Table, column: str) -> DataFrame:
    return (
        df.groupBy(column)
        .agg(count("*").alias("rows"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"'{column}' AS column_name",
            "coalesce(sum(rows), 0) AS row_count",
            f"coalesce(sum(rows) FILTER (WHERE {column} IS NULL), 0) AS null_count",
            f"coalesce(max(rows) FILTER (WHERE {column} IS NOT NULL), 0) AS largest_group",
            f"string(min({column})) AS min_value",
            f"string(max({column})) AS max_value",
        )
    )
