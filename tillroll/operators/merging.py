"""Merge incoming rows with unique keys into a stored table that may have duplicate keys.

Stored rows outside the incoming key range are never joined. Materialize ``incoming`` before passing it: it is
read more than once, and its known size lets Spark broadcast it when it is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tillroll.functions.flags import matching_condition_names
from tillroll.operators.joins import in_key_range, lookup
from tillroll.operators.rows import union_all


def upsert_by_key(
    stored: DataFrame, keys_df: DataFrame, key: str, replacements: DataFrame
) -> DataFrame:
    """Drop all stored rows matching the distinct keys in ``keys_df``, then append ``replacements``."""
    in_range = in_key_range(keys_df, key)
    out_of_range = stored.filter(~in_range | col(key).isNull())
    return union_all(
        [
            out_of_range,
            lookup(stored.filter(in_range), keys_df, key, "left_anti"),
            replacements,
        ]
    )


def with_stored_aggregates(
    incoming: DataFrame, stored: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Add ``stored_rows``, the count of stored rows with the same key, and ``aggregates`` to each incoming row.

    The aggregates can reference stored columns by name and the incoming row as the struct ``incoming``. They are
    null for keys with no stored rows.
    """
    candidates = (
        stored.filter(in_key_range(incoming, key))
        .groupBy(incoming.columns)
        .agg(count("*").alias("copies"))
    )
    matches = lookup(
        candidates, incoming.select(key, struct("*").alias("incoming")), key
    )
    aggregated = matches.groupBy(key).agg(
        F.sum("copies").alias("stored_rows"), *aggregates
    )
    return incoming.join(aggregated, key, "left").fillna({"stored_rows": 0})


def compare_with_stored(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Add ``stored_rows`` and ``changed_columns``, the sorted columns that differ in any matching stored row."""
    value_columns = sorted(set(incoming.columns) - {key})
    changed = matching_condition_names(
        {name: f"NOT bool_and({name} <=> incoming.{name})" for name in value_columns}
    )
    return with_stored_aggregates(
        incoming, stored, key, changed.alias("changed_columns")
    ).withColumn("changed_columns", expr("coalesce(changed_columns, array())"))
