"""Joins that tolerate skewed keys."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tillroll.sources.scratch import materialize

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_KEY_RANGES = 32


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` reduced to one or a few rows per key.

    Adaptive query execution broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions of ``df`` across tasks. Splitting requires both sides to come directly from a shuffle, but a
    table just aggregated by the join key would reuse its partitioning. Wrapping the key in ``greatest``
    forces a new shuffle without changing its values.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other_df``."""
    return lookup(df, other_df.select(key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key has no match in ``other_df``, including rows with null keys."""
    return lookup(df, other_df.select(key).distinct(), key, "left_anti")


def in_key_range(other_df: DataFrame, key: str) -> Column:
    """Build a pre-join filter for keys between the minimum and maximum key in ``other_df``.

    The bounds are computed eagerly and pushed down to the scan as literals. When keys increase over time, as
    receipt ids do, a join with one month of ``other_df`` skips the files of most other months.
    """
    min_key, max_key = other_df.select(F.min(key), F.max(key)).first()
    return lit(False) if min_key is None else col(key).between(min_key, max_key)


def key_ranges(df: DataFrame, lower_expr: str, upper_expr: str) -> list[tuple]:
    """Return at most ``MAX_KEY_RANGES`` ranges that cover every row's interval.

    ``lower_expr`` and ``upper_expr`` are SQL expressions for a row's bounds. Unlike a single range, multiple
    ranges stay narrow when a few late-arriving rows lie far from the rest.
    """
    bounds = (
        df.selectExpr(f"{lower_expr} AS least", f"{upper_expr} AS greatest")
        .dropna()
        .distinct()
    )
    by_partition = bounds.repartitionByRange(MAX_KEY_RANGES, "least").groupBy(
        spark_partition_id().alias("part")
    )
    return [
        tuple(row[1:])
        for row in by_partition.agg(F.min("least"), F.max("greatest")).collect()
    ]


def in_any_key_range(other_df: DataFrame, key: str) -> Column:
    """Build a multi-range ``in_key_range`` filter, to prune a long history when a batch may have late rows."""
    return overlaps(key_ranges(other_df, key, key), key, key)


def overlaps(ranges: Sequence[tuple], start_col: str, end_col: str) -> Column:
    """Build a pushdown-friendly predicate for rows whose interval overlaps any of ``ranges``.

    Parquet data skipping works on numbers, dates and strings, but not on timestamps without a time zone.
    """

    def to_literal(value: object) -> Column:
        return (
            lit(value.isoformat()).cast("date")
            if isinstance(value, date)
            else lit(value)
        )

    conditions = (
        (col(end_col) >= to_literal(low)) & (col(start_col) <= to_literal(high))
        for low, high in ranges
    )
    return reduce(or_, conditions, lit(False))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits in ``max_bytes``, or a sort-merge join otherwise.

    The extra job pays off when the other side is too wide to risk an unnecessary shuffle. Size is measured on
    the rows serialized as JSON, so compression can't cause an underestimate.
    """
    materialized = materialize(df)
    (size_bytes,) = materialized.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return materialized.hint("broadcast" if size_bytes <= max_bytes else "merge")
