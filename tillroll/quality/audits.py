"""Audits of every column, primary key and foreign key declared in the schema. Each audit scans a table once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, expr, lit, struct

from tillroll.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_group_key,
    row_fingerprint,
)
from tillroll.operators.rows import union_all
from tillroll.schema import WAREHOUSE, Table
from tillroll.sources.constants import constant_rows
from tillroll.sources.tables import Source, Tables


def warehouse_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count, null count and approximate distinct count of every warehouse column."""
    tables = Tables(spark, source)
    all_columns = constant_rows(
        spark,
        [
            {"table_name": table.name, "column_name": column}
            for table in WAREHOUSE
            for column in table.columns
        ],
    )
    return (
        union_all(
            [
                *(_partial_profiles(tables.read(table), table) for table in WAREHOUSE),
                all_columns,
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            _sum_or_zero("rows", "row_count"),
            _sum_or_zero("nulls", "null_count"),
            distinct_estimate("sketch").alias("distinct_estimate"),
        )
    )


def primary_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's rows with a null key column, duplicate keys, and duplicate keys with conflicting rows."""
    tables = Tables(spark, source)
    all_tables = constant_rows(
        spark, [{"table_name": table.name} for table in WAREHOUSE]
    )
    return (
        union_all(
            [
                *(_key_counts(tables.read(table), table) for table in WAREHOUSE),
                all_tables,
            ]
        )
        .groupBy("table_name")
        .agg(
            _sum_or_zero("rows", "row_count"),
            _sum_or_zero("if(is_complete, 0, rows)", "null_key_rows"),
            expr("count_if(is_complete AND rows > 1) AS repeated_keys"),
            _sum_or_zero("if(is_complete, rows - 1, 0)", "surplus_rows"),
            expr("count_if(is_complete AND rows_differ) AS conflicting_keys"),
        )
    )


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls, orphan rows and distinct orphan values of each foreign key."""
    tables = Tables(spark, source)
    children = [table for table in WAREHOUSE if table.foreign_keys]
    parents = dict.fromkeys(
        parent for child in children for parent in child.foreign_keys.values()
    )
    parent_keys = union_all(
        tables.read(parent).selectExpr(
            f"'{parent.name}' AS parent", f"string({parent.key[0]}) AS value"
        )
        for parent in parents
    )
    value_counts = (
        union_all(_foreign_key_values(tables.read(child), child) for child in children)
        .groupBy("child_table", "child_column", "parent", "value")
        .agg(count("*").alias("rows"))
        .join(
            parent_keys.distinct().withColumn("is_known", lit(True)),
            ["parent", "value"],
            "left",
        )
        .withColumn("is_orphan", expr("value IS NOT NULL AND is_known IS NULL"))
    )
    all_foreign_keys = constant_rows(
        spark,
        [
            {"child_table": child.name, "child_column": column}
            for child in children
            for column in child.foreign_keys
        ],
    )
    return (
        union_all([value_counts, all_foreign_keys])
        .groupBy("child_table", "child_column")
        .agg(
            _sum_or_zero("rows", "row_count"),
            _sum_or_zero("if(value IS NULL, rows, 0)", "null_rows"),
            _sum_or_zero("if(is_orphan, rows, 0)", "orphan_rows"),
            count_if("is_orphan").alias("orphan_values"),
        )
    )


def _sum_or_zero(count_expr: str, alias: str) -> Column:
    return expr(f"coalesce(sum({count_expr}), 0) AS {alias}")


def _partial_profiles(df: DataFrame, table: Table) -> DataFrame:
    profiles = (
        struct(
            lit(column).alias("column_name"),
            expr(f"count_if({column} IS NULL) AS nulls"),
            distinct_sketch(column).alias("sketch"),
        )
        for column in table.columns
    )
    return (
        df.groupBy(merge_group_key())
        .agg(count("*").alias("rows"), array(*profiles).alias("profiles"))
        .selectExpr(f"'{table.name}' AS table_name", "rows", "inline(profiles)")
    )


def _key_counts(df: DataFrame, table: Table) -> DataFrame:
    """Count rows per key and flag conflicts, comparing fingerprints to avoid shuffling full rows."""
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in table.key)
    return (
        df.withColumn("fingerprint", row_fingerprint(table.columns))
        .groupBy(*table.key)
        .agg(
            count("*").alias("rows"),
            expr("min(fingerprint) <> max(fingerprint) AS rows_differ"),
        )
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{is_complete} AS is_complete",
            "rows",
            "rows_differ",
        )
    )


def _foreign_key_values(df: DataFrame, child: Table) -> DataFrame:
    struct_exprs = ", ".join(
        f"struct('{column}' AS child_column, '{parent.name}' AS parent, string({column}) AS value)"
        for column, parent in child.foreign_keys.items()
    )
    return df.selectExpr(
        f"'{child.name}' AS child_table", f"inline(array({struct_exprs}))"
    )
