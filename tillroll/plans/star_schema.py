"""Create and populate the six warehouse tables with their declared types, column widths and layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillroll.concurrency import map_concurrently
from tillroll.functions.flags import matching_condition_names
from tillroll.operators.rows import cluster_for_write, union_all
from tillroll.schema import DIMENSIONS, FACTS, WAREHOUSE, Table
from tillroll.sources import files
from tillroll.sources.constants import constant_rows
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.tables import Source, Tables


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def star_schema_create(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Copy the warehouse into new tables, dimensions first, and count the rows read, written and rejected.

    Each table is stored in its declared sort order. Rows with a string that exceeds its declared width are written,
    untruncated, to ``NAME_rejected`` with their ``offending_columns``. Key constraints are not enforced. If
    ``database`` is given, the tables are also registered there, with their column widths, for use from SQL.
    """
    tables = Tables(spark, source)
    inputs = dict(
        zip(
            WAREHOUSE,
            map_concurrently(
                spark, lambda table: _validate_schema(tables, table), WAREHOUSE
            ),
        )
    )
    with Editions(spark, output_dir).publish() as edition:
        for group in (DIMENSIONS, FACTS):
            edition.write_all(
                {
                    name: df
                    for table in group
                    for name, df in _split_oversized_rows(inputs[table], table).items()
                }
            )
    if database:
        register_tables(spark, edition, database)
    return _row_counts(inputs, edition)


def register_tables(spark: SparkSession, edition: Edition, database: str) -> None:
    """Point external catalog tables at an edition of the warehouse, creating them if they don't exist."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table in WAREHOUSE:
        columns_ddl = ", ".join(
            f"`{column}` {data_type}"
            for column, data_type in table.declared_types.items()
        )
        name = f"{database}.{table.name}"
        path = files.qualify_path(spark, edition.path_of(table.name))
        if spark.catalog.tableExists(name):
            statement = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :path"
        else:
            statement = f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :path"
        spark.sql(statement, {"name": name, "path": path})


def _validate_schema(tables: Tables, table: Table) -> DataFrame:
    df = tables.read_as_stored(table)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in table.types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(table.columns)


def _split_oversized_rows(df: DataFrame, table: Table) -> dict[str, DataFrame]:
    oversized_conditions = {
        column: f"octet_length({column}) > {width}"
        for column, width in table.widths.items()
    }
    is_rejected = expr(
        f"({' OR '.join(oversized_conditions.values()) or 'false'}) IS TRUE"
    )
    rejected_df = df.filter(is_rejected).withColumn(
        "offending_columns", matching_condition_names(oversized_conditions)
    )
    return {
        table.name: cluster_for_write(df.filter(~is_rejected), table.layout),
        f"{table.name}_rejected": rejected_df,
    }


def _row_counts(inputs: dict[Table, DataFrame], edition: Edition) -> DataFrame:
    """Count the rows read, written and rejected. Each count comes from a stored table so they can be reconciled."""
    tagged_dfs = [
        constant_rows(edition.spark, [{"table_name": table.name} for table in inputs])
    ]
    for table, input_df in inputs.items():
        dfs_by_tag = {
            "read": input_df,
            "written": edition.read(table.name),
            "rejected": edition.read(f"{table.name}_rejected"),
        }
        tagged_dfs += [
            df.selectExpr(f"'{table.name}' AS table_name", f"'{tag}' AS mark")
            for tag, df in dfs_by_tag.items()
        ]
    count_exprs = (
        expr(f"count_if(mark = '{tag}') AS rows_{tag}")
        for tag in ("read", "written", "rejected")
    )
    return union_all(tagged_dfs).groupBy("table_name").agg(*count_exprs)
