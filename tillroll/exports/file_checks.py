"""File-level checks that compare lines within the same export file.

The checks use line summaries: a few narrow columns per line, materialized after a single parse. A file is never
collected in one place; per-file statistics are aggregated and joined back to its lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillroll.exports import rules
from tillroll.exports.parsing import entity_from_path, parse_lines
from tillroll.operators.joins import broadcast_if_small, lookup
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables


def json_schema_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report each record's missing and extra top-level keys relative to the first record in its file."""
    parsed = parse_lines(Tables(spark, source).export_lines())
    line_summaries = materialize(
        summarize_lines(parsed).select("file_path", "line_no", "keys")
    )
    return find_schema_drift(
        line_summaries, broadcast_if_small(summarize_files(line_summaries))
    )


def json_duplicate_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate ids within each file. The string "1" and the number 1 are distinct ids."""
    line_summaries = materialize(
        summarize_lines(parse_lines(Tables(spark, source).export_lines()))
    )
    return find_duplicate_ids(line_summaries, summarize_files(line_summaries))


def summarize_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each line's sorted top-level ``keys`` (null if it is not a record) and its scalar id, if any."""
    with_ids = parsed.withColumn("oid_type", expr(rules.OID_TYPE)).withColumn(
        "parsed_oid", expr(rules.PARSED_OID)
    )
    return with_ids.selectExpr(
        "file_path",
        "line_no",
        "sort_array(map_keys(record)) AS keys",
        "oid_type",
        f"{rules.OID_TEXT} AS oid",
        "length(parsed_oid) AS oid_length",
        *extra_columns,
    )


def summarize_files(line_summaries: DataFrame) -> DataFrame:
    """Return one row per non-empty file with its line and record counts, first invalid line and ``expected_keys``."""
    key_set_stats = line_summaries.groupBy("file_path", "keys").agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )
    return key_set_stats.groupBy("file_path").agg(
        expr("sum(lines) AS line_count"),
        expr("sum(if(keys IS NULL, 0, lines)) AS record_count"),
        expr("min(first_line_no) FILTER (WHERE keys IS NULL) AS first_bad_line"),
        expr(
            "min_by(keys, first_line_no) FILTER (WHERE keys IS NOT NULL) AS expected_keys"
        ),
    )


def find_schema_drift(
    line_summaries: DataFrame, file_summaries: DataFrame
) -> DataFrame:
    """Return the records with missing or extra top-level keys."""
    return (
        lookup(
            line_summaries,
            file_summaries.select("file_path", "expected_keys"),
            "file_path",
        )
        .filter("keys <> expected_keys")
        .selectExpr(
            "file_path",
            "line_no",
            "array_except(expected_keys, keys) AS missing_keys",
            "array_except(keys, expected_keys) AS extra_keys",
        )
    )


def find_duplicate_ids(
    line_summaries: DataFrame, file_summaries: DataFrame
) -> DataFrame:
    """Return the duplicate ids in files whose expected keys include ``_id``."""
    duplicates = (
        line_summaries.filter("oid_type IS NOT NULL")
        # A lone surrogate is rendered as its escape sequence; the length distinguishes it from that literal text.
        .groupBy("file_path", "oid_type", "oid", "oid_length")
        .agg(count("*").alias("occurrences"), F.min("line_no").alias("first_line_no"))
        .filter("occurrences > 1")
        .drop("oid_length")
    )
    return lookup(duplicates, files_with_ids(file_summaries), "file_path", "left_semi")


def files_with_ids(file_summaries: DataFrame) -> DataFrame:
    return file_summaries.filter("array_contains(expected_keys, '_id')").select(
        "file_path"
    )


def file_statuses(file_summaries: DataFrame, expected_files: DataFrame) -> DataFrame:
    """Classify each expected or non-empty file as ``missing``, ``empty``, ``invalid`` or ``ok``."""
    return (
        file_summaries.join(expected_files, "file_path", "full")
        .withColumn("entity", entity_from_path())
        .selectExpr(
            "file_path",
            "entity",
            """CASE WHEN line_count IS NULL THEN if(landed_at IS NULL, 'missing', 'empty')
                    WHEN first_bad_line IS NOT NULL THEN 'invalid'
                    ELSE 'ok'
               END AS status""",
            "coalesce(line_count, 0) AS line_count",
            "coalesce(record_count, 0) AS record_count",
            "first_bad_line",
        )
    )
