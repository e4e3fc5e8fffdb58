"""Idempotently merge new exports into the warehouse.

The first merge into an output folder writes the full table in its declared layout. If the table already exists
there, as it does in the warehouse's own folder, the merge is incremental and writes only the exported keys. Read
the result through ``Tables``, or pass the folder to any query; ``warehouse_vacuum`` compacts the changes.

Each upsert also publishes its raw table's quarantine table and ``NAME_actions``, the action taken for each incoming
id. It returns the merged table with an ``action`` column, set to ``kept`` for rows the merge didn't affect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillroll.concurrency import run_concurrently
from tillroll.exports import staging
from tillroll.functions.money import item_spend, money_sum
from tillroll.operators.joins import lookup
from tillroll.operators.merging import (
    compare_with_stored,
    with_stored_aggregates,
    upsert_by_key,
)
from tillroll.operators.rows import union_all
from tillroll.schema import (
    DIM_BRAND,
    DIM_USER,
    FACT_RECEIPT,
    FACT_RECEIPT_ITEM,
    RAW_BRANDS,
    RAW_RECEIPTS,
    RAW_USERS,
    Table,
)
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables, keyed

_UPSERT_ACTION_SQL = "if(stored_rows = 0, 'inserted', 'updated') AS action"


class Merge:
    """Merges staged rows into one table in an output folder. ``stored`` holds the table before the merge."""

    def __init__(self, tables: Tables, output: Editions, table: Table):
        self.output = output
        self.table = table
        self.target = keyed(table)
        self.is_first = not self.target.exists(output)
        self.stored = tables.read(table) if self.is_first else self.target.read(output)

    def write(self, edition: Edition, staged_df: DataFrame) -> None:
        """Replace all stored rows for each staged id with its staged row or, for the item table, its items if any."""
        (key,) = self.target.key
        ids_df = staged_df.select(key).dropna()
        if self.table is FACT_RECEIPT_ITEM:
            updates_df = staging.explode_receipt_items(staged_df).drop("item_index")
            delete_keys_df = ids_df
        else:
            updates_df = staging.select_loadable_rows(staged_df, self.table)
            delete_keys_df = None
        if self.is_first:
            self.target.replace(
                edition, upsert_by_key(self.stored, ids_df, key, updates_df)
            )
        else:
            self.target.add_changes(edition, updates_df, delete_keys_df)

    def publish(
        self, staged_df: DataFrame, extra_tables: dict[str, DataFrame]
    ) -> DataFrame:
        """Publish the merge and ``extra_tables`` in one edition, and return the merged table."""
        with self.output.publish() as edition:
            run_concurrently(
                edition.spark,
                partial(self.write, edition, staged_df),
                partial(edition.write_all, extra_tables),
            )
        return self.target.read(self.output)


def upsert_dim_user(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert exported users. A record is skipped as stale if a stored row for that user has a later login."""
    tables = Tables(spark, source)
    merge = Merge(tables, Editions(spark, output_dir), DIM_USER)
    staged_df = materialize(staging.stage_users(tables.export_lines(RAW_USERS)))
    stored_login = F.max("last_login").alias("stored_login")
    accepted_df = materialize(
        with_stored_aggregates(
            staging.select_loadable_rows(staged_df, DIM_USER),
            merge.stored,
            "user_id",
            stored_login,
        ).filter("stored_login IS NULL OR last_login >= stored_login")
    )
    actions_df = accepted_df.selectExpr("user_id", _UPSERT_ACTION_SQL)
    return _with_actions(
        merge, accepted_df, actions_df, build_quarantine_tables(RAW_USERS, staged_df)
    )


def upsert_dim_brand(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert exported brands. Records that match the stored data are marked ``unchanged`` instead of ``updated``."""
    tables = Tables(spark, source)
    merge = Merge(tables, Editions(spark, output_dir), DIM_BRAND)
    staged_df = materialize(staging.stage_brands(tables.export_lines(RAW_BRANDS)))
    actions_df = compare_with_stored(
        staging.select_loadable_rows(staged_df, DIM_BRAND), merge.stored, "brand_id"
    ).selectExpr(
        "brand_id",
        """CASE WHEN stored_rows = 0 THEN 'inserted'
                WHEN array_size(changed_columns) = 0 THEN 'unchanged'
                ELSE 'updated'
           END AS action""",
    )
    return _with_actions(
        merge, staged_df, actions_df, build_quarantine_tables(RAW_BRANDS, staged_df)
    )


def upsert_fact_receipt(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and revised receipts, including late-arriving ones. Exported rows always overwrite stored rows."""
    tables = Tables(spark, source)
    merge = Merge(tables, Editions(spark, output_dir), FACT_RECEIPT)
    staged_df = materialize(
        staging.stage_receipts(tables.export_lines(RAW_RECEIPTS), item_columns=())
    )
    actions_df = with_stored_aggregates(
        exported_ids(staged_df), merge.stored, "receipt_id"
    ).selectExpr("receipt_id", _UPSERT_ACTION_SQL)
    return _with_actions(
        merge, staged_df, actions_df, build_quarantine_tables(RAW_RECEIPTS, staged_df)
    )


def replace_receipt_items(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replace the stored items of every exported receipt with the items from its latest version.

    Publishes the merged item table. Returns one row per receipt id with a ``replaced`` flag, the item counts
    before and after the merge, and the total item spend in the published table.
    """
    tables = Tables(spark, source)
    merge = Merge(tables, Editions(spark, output_dir), FACT_RECEIPT_ITEM)
    staged_df = materialize(staging.stage_receipts(tables.export_lines(RAW_RECEIPTS)))
    merged_df = merge.publish(
        staged_df, build_quarantine_tables(RAW_RECEIPTS, staged_df)
    )
    tagged_dfs = [
        exported_ids(staged_df).selectExpr("receipt_id", "'exported' AS mark"),
        merge.stored.selectExpr("receipt_id", "'before' AS mark"),
        merged_df.select(
            "receipt_id", lit("after").alias("mark"), item_spend().alias("spend")
        ),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy("receipt_id")
        .agg(
            expr("bool_or(mark = 'exported') AS replaced"),
            expr("count_if(mark = 'before') AS items_before"),
            expr("count_if(mark = 'after') AS items_after"),
            money_sum("spend").alias("total_after"),
        )
    )


def exported_ids(staged_receipts_df: DataFrame) -> DataFrame:
    return staged_receipts_df.select("receipt_id").filter("receipt_id IS NOT NULL")


def build_quarantine_tables(
    raw_table: Table, staged_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        staging.quarantine_table_name(raw_table): staging.select_quarantine_rows(
            staged_df
        )
    }


def _with_actions(
    merge: Merge,
    staged_df: DataFrame,
    actions_df: DataFrame,
    extra_tables: dict[str, DataFrame],
) -> DataFrame:
    actions_table_name = f"{merge.table.name}_actions"
    merged_df = merge.publish(
        staged_df, extra_tables | {actions_table_name: actions_df}
    )
    return lookup(
        merged_df, merge.output.read(actions_table_name), merge.table.key, "left"
    ).fillna({"action": "kept"})
