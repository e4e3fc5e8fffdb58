"""Repair the violations found by the key audits: duplicate keys and orphaned foreign keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, struct, zeroifnull

from tillroll.concurrency import map_concurrently, run_concurrently
from tillroll.functions.money import money_sum
from tillroll.operators.joins import lookup
from tillroll.operators.key_filter import KeyFilter
from tillroll.operators.rows import cluster_for_write, union_all
from tillroll.quality.audits import foreign_key_audit
from tillroll.schema import (
    AMOUNT_COLUMNS,
    DIM_BRAND,
    DIM_CPG,
    DIM_DATE,
    WAREHOUSE,
    Table,
)
from tillroll.sources.constants import constant_rows
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# These tables don't grow with users or scans, so comparing all rows is cheaper than pre-filtering for duplicates.
_LOOKUP_TABLES = (DIM_CPG, DIM_BRAND, DIM_DATE)


class RepairError(RuntimeError):
    """Raised when the repaired tables still violate a key constraint."""


class _DedupResult(NamedTuple):
    """The result of deduplicating one table.

    ``kept`` and ``removed`` hold the retained and dropped rows. ``census`` has a ``rows`` column that sums to the
    input row count. ``mentions`` is the output of ``_extract_id_references`` for the retained rows.
    """

    kept: DataFrame
    removed: DataFrame
    census: DataFrame
    mentions: DataFrame


def warehouse_key_repair(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish a warehouse with unique keys and referential integrity, and return change counts per table.

    Rows with a null id are dropped. For each id, the row with the fewest nulls is kept, with ties broken by the
    greatest column values. Items may share a key, so only exact duplicates are removed. An id that is referenced
    but missing gets a placeholder row with null non-key columns, so no facts are lost. ``NAME_removed`` holds each
    distinct removed row with its ``reason`` and ``copies``. Keys are validated before publishing, and the repair
    is idempotent.
    """
    tables = Tables(spark, source)
    inputs = {table: tables.read(table) for table in WAREHOUSE}
    dedup_results = dict(
        zip(
            WAREHOUSE,
            map_concurrently(
                spark, lambda table: _deduplicate(inputs[table], table), WAREHOUSE
            ),
        )
    )
    missing_ids_df = materialize(
        _find_missing_ids(
            union_all(result.mentions for result in dedup_results.values())
        )
    )
    outputs = {}
    for table, result in dedup_results.items():
        outputs[table.name] = cluster_for_write(
            union_all([result.kept, *_placeholders(table, missing_ids_df)]),
            table.layout,
        )
        outputs[f"{table.name}_removed"] = result.removed
    with Editions(spark, output_dir).publish() as edition:
        written = edition.write_all(outputs)
        _validate_keys(spark, written)
    return _counts(spark, dedup_results, written)


def _deduplicate(df: DataFrame, table: Table) -> _DedupResult:
    """Deduplicate a table, splitting it into kept and removed rows.

    Candidate ids are found using only ids and row hashes, so only their rows are shuffled and compared in full.
    """
    if table in _LOOKUP_TABLES:
        return _deduplicate_single_pass(df, table)
    key = table.key[0]
    candidate_counts_df = materialize(_find_candidate_ids(df, table))
    candidate_filter = KeyFilter(candidate_counts_df, key)
    candidate_result = _deduplicate_single_pass(candidate_filter.passing(df), table)
    deduped_df = union_all([candidate_filter.failing(df), candidate_result.kept])
    # Every id keeps a row, so a foreign key reference is only lost when a row is dropped in favor of a different one.
    may_lose_references = len(table.key) == 1 and bool(table.foreign_keys)
    references_df = _extract_id_references(
        deduped_df if may_lose_references else df.dropna(subset=key), table
    )
    return _DedupResult(
        deduped_df, candidate_result.removed, candidate_counts_df, references_df
    )


def _deduplicate_single_pass(df: DataFrame, table: Table) -> _DedupResult:
    """Deduplicate in a single pass by comparing all rows on all columns."""
    classified_df = materialize(_classify_rows(df, table))
    deduped_df = classified_df.filter("is_kept").select(table.columns)
    removed_df = classified_df.filter("copies > 0").drop("is_kept")
    return _DedupResult(
        deduped_df,
        removed_df,
        classified_df.selectExpr("copies + int(is_kept) AS rows"),
        _extract_id_references(deduped_df, table),
    )


def _find_candidate_ids(df: DataFrame, table: Table) -> DataFrame:
    """Count the potential duplicate ``rows`` per id. All other rows, and null keys, are counted under a null id."""
    key = table.key[0]
    dedup_keys = [key] if len(table.key) == 1 else [key, F.hash(*table.columns)]
    duplicate_id = expr(f"if(count > 1, {key}, NULL) AS {key}")
    return (
        df.groupBy(*dedup_keys)
        .count()
        .groupBy(duplicate_id)
        .agg(F.sum("count").alias("rows"))
    )


def _classify_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return each distinct row with ``is_kept``, the number of ``copies`` removed and the removal ``reason``."""
    key = table.key[0]
    distinct_df = df.groupBy(table.columns).agg(count("*").alias("stored"))
    is_kept = col(key).isNotNull()
    if len(table.key) == 1:
        # Both sides of the join use all columns and rows of ``distinct_df``, including null ids, to reuse its scan.
        priority = struct(-expr(_null_count_sql(table)), *distinct_df.columns)
        keyed_df = distinct_df.withColumn("_id", struct(key))
        distinct_df = lookup(
            keyed_df,
            keyed_df.groupBy("_id").agg(F.max(priority).alias("best")),
            "_id",
            "left",
        )
        is_kept &= priority.eqNullSafe(col("best"))
    return distinct_df.withColumn("is_kept", is_kept).selectExpr(
        *table.columns,
        "is_kept",
        "stored - int(is_kept) AS copies",
        f"CASE WHEN {key} IS NULL THEN 'null_key' WHEN is_kept THEN 'repeated_row' ELSE 'repeated_key' END AS reason",
    )


def _extract_id_references(df: DataFrame, table: Table) -> DataFrame:
    """Unpivot primary and foreign keys into ``id`` rows. ``owner`` is the parent table's index in ``WAREHOUSE``."""
    parent_tables = table.foreign_keys | (
        {table.key[0]: table} if len(table.key) == 1 else {}
    )
    stack_args = (
        f"{WAREHOUSE.index(parent)}, string({column}), {parent is table}"
        for column, parent in parent_tables.items()
    )
    return df.selectExpr(
        f"stack({len(parent_tables)}, {', '.join(stack_args)}) AS (owner, id, is_key)"
    )


def _find_missing_ids(references_df: DataFrame) -> DataFrame:
    """Return the foreign key values that have no parent row, across all tables."""
    ids_df = (
        references_df.filter("id IS NOT NULL")
        .groupBy("owner", "id")
        .agg(bool_or("is_key").alias("is_stored"))
    )
    return ids_df.filter("NOT is_stored").select("owner", "id").hint("rebalance")


def _placeholders(parent: Table, missing: DataFrame) -> list[DataFrame]:
    key = parent.key[0]
    ids_df = missing.filter(col("owner") == WAREHOUSE.index(parent))
    return (
        [ids_df.select(col("id").cast(parent.types[key]).alias(key))]
        if len(parent.key) == 1
        else []
    )


def _validate_keys(spark: SparkSession, written: dict[str, DataFrame]) -> None:
    keys_df = union_all(
        written[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"string({table.key[0]}) AS id"
        )
        for table in WAREHOUSE
        if len(table.key) == 1
    )
    violations = run_concurrently(
        spark,
        keys_df.groupBy("table_name", "id")
        .count()
        .filter("count > 1 OR id IS NULL")
        .first,
        foreign_key_audit(spark, written).filter("orphan_rows > 0").first,
    )
    if any(violations):
        raise RepairError(
            f"The repaired warehouse still breaks a key: {list(filter(None, violations))}"
        )


def _counts(
    spark: SparkSession,
    sifted: dict[Table, _DedupResult],
    written: dict[str, DataFrame],
) -> DataFrame:
    metric_dfs = [
        constant_rows(spark, [{"table_name": table.name} for table in WAREHOUSE])
    ]
    for table, result in sifted.items():
        name_expr = f"'{table.name}' AS table_name"
        amount_expr = AMOUNT_COLUMNS.get(table.name, "cast(NULL AS decimal(10,2))")
        null_count_expr = f"{_null_count_sql(table)} AS nulls"
        metric_dfs += [
            result.census.selectExpr(name_expr, "rows AS read"),
            written[f"{table.name}_removed"].selectExpr(name_expr, "copies AS removed"),
            written[table.name].selectExpr(
                name_expr, "1 AS written", null_count_expr, f"{amount_expr} AS amount"
            ),
        ]
    rows_read, rows_removed, rows_written, null_cells = (
        zeroifnull(F.sum(metric)) for metric in ("read", "removed", "written", "nulls")
    )
    return (
        union_all(metric_dfs)
        .groupBy("table_name")
        .agg(
            rows_read.alias("rows_read"),
            rows_removed.alias("rows_removed"),
            (rows_written - rows_read + rows_removed).alias("rows_added"),
            rows_written.alias("rows_written"),
            null_cells.alias("null_cells"),
            money_sum("amount").alias("control_total"),
        )
    )


def _null_count_sql(table: Table) -> str:
    return " + ".join(f"int(`{column}` IS NULL)" for column in table.columns)
