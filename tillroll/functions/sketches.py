"""Fixed-size summaries: HyperLogLog sketches and row fingerprints."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, spark_partition_id

# 2^14 registers give a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return expr(
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_DISTINCT_SKETCH_BITS})"
    )


def distinct_estimate(sketch: str) -> Column:
    """Merge a group's ``distinct_sketch`` values and return the approximate distinct count."""
    return expr(f"hll_sketch_estimate(hll_union_agg({sketch}))")


def merge_group_key() -> Column:
    """Return a grouping key for a two-stage sketch merge, so that no task receives a sketch from every partition."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of a row's values that is sensitive to which columns are null."""
    return expr(
        f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"
    )
