"""Helpers to union, deduplicate and partition DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, monotonically_increasing_id, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task reduces to one row per key before the shuffle.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def mode_per_key(
    df: DataFrame, keys: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return the most frequent non-null value of ``column`` for each key, or null if there is none.

    Ties resolve to the smallest value. ``weight`` is a SQL expression for each row's weight. The result includes
    the mode's weight as ``votes`` and the key's total weight, including null values, as ``total_votes``.
    """
    weighted_counts = df.groupBy(*keys, column).agg(expr(f"sum({weight}) AS votes"))
    mode = expr(
        f"min_by(struct({column}, votes), struct({column} IS NULL, -votes, {column})) AS winner"
    )
    return (
        weighted_counts.groupBy(*keys)
        .agg(mode, F.sum("votes").alias("total_votes"))
        .select(*keys, "winner.*", "total_votes")
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Add an optimization barrier so that downstream filters don't recompute expensive columns.

    The optimizer pushes a filter below a projection by inlining the projection's expressions into it, but it
    can't push a filter through a generator. The rows are unchanged.
    """
    return df.selectExpr("inline(array(struct(*)))")


def ensure_min_partitions(df: DataFrame, *partition_by: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, *partition_by)
    )


def cluster_for_write(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so that the output files are globally ordered by ``order_by``.

    Unlike hash partitioning, this keeps a skewed key contiguous while letting it span adjacent files. The
    row id allows even identical rows to be split across tasks.
    """
    with_row_id = df.withColumn("_row", monotonically_increasing_id())
    return (
        with_row_id.repartitionByRange(*order_by, "_row")
        .drop("_row")
        .sortWithinPartitions(*order_by)
    )
