"""Exact order statistics from histograms.

Rows are first counted per distinct value using partial aggregation. Only the histogram is sorted, so the cost
per group scales with its number of distinct values (prices in cents, days, sizes) rather than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def histogram(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with ``frequency``, ``cumulative`` and the group's ``total``."""
    group_window = Window.partitionBy(*group_by)
    return (
        df.groupBy(*group_by, value_col)
        .agg(count("*").alias("frequency"))
        .withColumns(
            {
                "cumulative": F.sum("frequency").over(group_window.orderBy(value_col)),
                "total": F.sum("frequency").over(group_window),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value with at least ``percent`` percent of rows at or below it."""
    return expr(
        f"min({value_col}) FILTER (WHERE cumulative * 100 >= total * {percent})"
    )


def median(value_col: str) -> Column:
    """Aggregate a histogram to its median, averaging the two middle values when the row count is even."""
    upper_middle = expr(f"min({value_col}) FILTER (WHERE cumulative * 2 > total)")
    return (percentile(value_col, 50) + upper_middle) / 2
