"""Profile the exports to discover their actual schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, split

from tillroll.exports.parsing import parse_lines
from tillroll.exports.rules import DEPTH_SEQUENCE
from tillroll.functions.json_values import json_type
from tillroll.operators.rows import prevent_filter_pushdown
from tillroll.sources.tables import Source, Tables


def _nodes_sql(array_sql: str, lambda_params: str, path: str, value: str) -> str:
    return f"transform({array_sql}, {lambda_params} -> struct({path} AS path, {json_type(value)} AS type, {value} AS value))"


_TOP_LEVEL_NODES = _nodes_sql(
    "map_entries(record)", "entry", "entry.key", "entry.value"
)
_ENTRIES = "map_entries(cast(parent.value AS map<string,variant>))"
_MEMBER_NODES = _nodes_sql(
    _ENTRIES, "entry", "concat(parent.path, '.', entry.key)", "entry.value"
)
_ELEMENT_NODES = _nodes_sql(
    "cast(parent.value AS array<variant>)",
    "element",
    "concat(parent.path, '[]')",
    "element",
)

# A "type path" string for every value in a record, collected breadth-first with one tree level per step.
_TYPED_PATHS = f"""
    aggregate(
        {DEPTH_SEQUENCE},
        struct({_TOP_LEVEL_NODES} AS level, cast(array() AS array<string>) AS noted),
        (walk, step) -> if(
            array_size(walk.level) = 0,
            walk,
            struct(
                flatten(transform(
                    filter(walk.level, node -> node.type IN ('object', 'array')),
                    parent -> if(parent.type = 'object', {_MEMBER_NODES}, {_ELEMENT_NODES})
                )) AS level,
                concat(walk.noted, transform(walk.level, node -> concat(node.type, ' ', node.path))) AS noted
            )
        )
    ).noted"""
_DEEP_TYPED_PATHS = f"""transform(deep, found -> concat({json_type("parse_json(found.json)")}, ' ', found.shape))"""


def json_path_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each path in the exports, such as ``items[].price``, by JSON type.

    ``value_count`` counts values and ``record_count`` counts the records with at least one. The profile covers
    the same records as the checks and loads, and includes every value at any depth.
    """
    records = parse_lines(Tables(spark, source).export_lines()).filter(
        "record IS NOT NULL"
    )
    typed_paths = prevent_filter_pushdown(
        records.selectExpr(
            "source_table", f"concat({_TYPED_PATHS}, {_DEEP_TYPED_PATHS}) AS found"
        )
    )
    return (
        typed_paths.selectExpr(
            "source_table",
            "array_size(found) AS n",
            "posexplode(concat(found, array_distinct(found)))",
        )
        .groupBy("source_table", "col")
        .agg(
            expr("count_if(pos < n) AS value_count"),
            expr("count_if(pos >= n) AS record_count"),
        )
        .withColumn("parts", split("col", " ", 2))
        .selectExpr(
            "source_table",
            "parts[1] AS path",
            "parts[0] AS json_type",
            "value_count",
            "record_count",
        )
    )
