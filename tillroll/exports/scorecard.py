"""Data quality scorecard with checked, passed and failed counts per export file and check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.exports.findings import ValidationResult
from tillroll.exports.parsing import entity_from_path
from tillroll.exports.rules import DATE_FIELDS

_RECORD_COUNT = "count(keys)"
_EXPECTED_DATE_FIELD_COUNT = " + ".join(
    f"int(entity = '{entity}' OR array_contains(keys, '{field}'))"
    for field, entity in DATE_FIELDS.items()
)

# Check name -> (SQL counting the units checked in a file's outlines, finding types that count as failures).
CHECKS = {
    "json_unreadable_lines": (
        "count(line_no)",
        ["malformed_json", "not_an_object", "record_too_large"],
    ),
    "json_negative_values": (_RECORD_COUNT, ["negative_value"]),
    "json_schema_drift": (_RECORD_COUNT, ["inconsistent_schema"]),
    "json_null_fields": (_RECORD_COUNT, ["null_value"]),
    "json_negative_measures": (_RECORD_COUNT, ["negative_measure"]),
    "json_empty_lists": (_RECORD_COUNT, ["empty_list"]),
    "json_id_type_check": (
        "count_if(array_contains(keys, '_id'))",
        ["invalid_id", "invalid_oid"],
    ),
    "json_date_check": (
        f"sum(if(keys IS NOT NULL AND dates_checked, {_EXPECTED_DATE_FIELD_COUNT}, 0))",
        ["invalid_date", "incorrect_date_format", "missing_date"],
    ),
    "json_duplicate_ids": (
        "bigint(min_by(array_contains(keys, '_id'), line_no) FILTER (WHERE keys IS NOT NULL) IS TRUE)",
        ["duplicate_id"],
    ),
}

# Failures are counted per file for duplicate ids, per line and field for dates, and per line otherwise.
_FAILURE_KEY = "struct(if(check_name = 'json_duplicate_ids', NULL, line_no), if(check_name = 'json_date_check', field, NULL))"


def build_scorecard(validation: ValidationResult) -> DataFrame:
    """Return ``checked``, ``passed`` and ``failed`` counts and a ``status`` for each file and check."""
    count_structs = ", ".join(
        f"struct('{name}' AS check_name, {count} AS checked)"
        for name, (count, _) in CHECKS.items()
    )
    checked_counts = (
        validation.outlines.unionByName(
            validation.files.select("file_path"), allowMissingColumns=True
        )
        .withColumn("entity", entity_from_path())
        .groupBy("file_path")
        .agg(expr(f"array({count_structs}) AS units"))
        .selectExpr("file_path", "inline(units)")
    )
    finding_to_check = ", ".join(
        f"'{finding}', '{name}'"
        for name, (_, findings) in CHECKS.items()
        for finding in findings
    )
    failed_counts = (
        validation.findings.withColumn(
            "check_name", expr(f"map({finding_to_check})[check_name]")
        )
        .groupBy("file_path", "check_name")
        .agg(expr(f"count(DISTINCT {_FAILURE_KEY}) AS failed"))
    )
    return (
        checked_counts.join(failed_counts, ["file_path", "check_name"], "left")
        .fillna({"failed": 0})
        .selectExpr(
            "file_path",
            "check_name",
            "checked",
            "checked - failed AS passed",
            "failed",
            "CASE WHEN checked = 0 THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS status",
        )
    )
