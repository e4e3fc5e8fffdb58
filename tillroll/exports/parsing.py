"""Parse export lines strictly, preserving the defects that a schema-based JSON reader would hide.

A *record* is a line that is exactly one JSON object. For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length

from tillroll.exports.outsize import is_oversized, parse_oversized
from tillroll.functions import json_values
from tillroll.operators.rows import prevent_filter_pushdown
from tillroll.session import configure
from tillroll.sources.json_lines import read_json_lines

# SQL for a record's id, the string at ``_id.$oid``.
RECORD_ID = json_values.object_id("record['_id']")

_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+)({_SURROGATE})"
)
_UP_TO_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Spark decodes a lone surrogate as "?", but only after deduplicating keys, and fails the job if two keys
# then collide. Replace these escapes before parsing to avoid that.
_DECODABLE_LINE = rf"""if(contains(line, r'\u'), regexp_replace(line, r'{_UP_TO_LONE_SURROGATE}', '$1?'), line)"""

# The line with every number literal quoted as a string and lone surrogates preserved as escape sequences.
LINE_WITH_RAW_LITERALS = rf"""
    regexp_replace(regexp_replace(line, r'{_UP_TO_LONE_SURROGATE}', r'$1\\$2'), r'{_UP_TO_NUMBER}', '$1"$2"')"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``record``, a map from top-level key to JSON value, or set ``problem`` on failure.

    ``problem`` is ``not_an_object`` for a single non-object JSON value, ``record_too_large`` for a valid record that
    exceeds the size limits, and ``malformed_json`` otherwise. ``deep`` lists the values nested too deeply to store in
    the record, and is nearly always empty: see ``outsize``.
    """
    configure(lines.sparkSession)
    # Spark's parser ignores trailing content after the first value. Parse "[line, checksum]" to detect it:
    # the checksum is the second element only if the line is exactly one value.
    wrapped_sql = f"if(outsize IS NULL, try_parse_json(concat('[', {_DECODABLE_LINE}, ',', xxhash64(line), ']')), NULL)"
    is_one_value_sql = "try_variant_get(wrapped, '$[1]', 'bigint') <=> xxhash64(line)"
    record_sql = f"""if({is_one_value_sql}, try_variant_get(wrapped, '$[0]', 'map<string,variant>'),
                    cast(outsize.value AS map<string,variant>))"""
    problem_sql = "if(record IS NULL, coalesce(problem, if(is_one_value, 'not_an_object', 'malformed_json')), NULL)"
    parsed = (
        lines.withColumn(
            "outsize",
            parse_oversized(
                expr(f"if({is_oversized('line')}, {_DECODABLE_LINE}, NULL)")
            ),
        )
        .withColumn("wrapped", expr(wrapped_sql))
        .withColumns(
            {"is_one_value": expr(is_one_value_sql), "record": expr(record_sql)}
        )
        .select(
            *lines.columns, "is_one_value", "record", "outsize.problem", "outsize.deep"
        )
    )
    return prevent_filter_pushdown(parsed).selectExpr(
        *lines.columns,
        "record",
        f"{problem_sql} AS problem",
        "coalesce(deep, array()) AS deep",
    )


def entity_from_path(path_column: str = "file_path") -> Column:
    """Derive the entity name from a file path: the file name without its last extension."""
    return expr(
        rf"regexp_replace(substring_index({path_column}, '/', -1), r'\.[^.]*\z', '')"
    )


def index_json_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the entity, line index, byte length and record id of every line in the given JSON-lines files."""
    return parse_lines(read_json_lines(spark, paths)).select(
        entity_from_path().alias("entity"),
        col("line_no").alias("line_index"),
        octet_length("line").cast("bigint").alias("byte_length"),
        expr(RECORD_ID).alias("record_id"),
    )
