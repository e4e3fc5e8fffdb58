"""Combine the results of all export checks into a common schema with one row per finding."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.exports import file_checks, rules
from tillroll.exports.parsing import entity_from_path, parse_lines
from tillroll.exports.typed import ITEM_LIST
from tillroll.operators.joins import anti_join
from tillroll.operators.rows import union_all
from tillroll.sources.scratch import materialize


@dataclass(frozen=True)
class CheckOptions:
    """Options for the line-level checks.

    ``always_check_dates`` also checks the dates of records without any top-level string.
    ``prefixed_paths`` reports each negative value a second time, with its path prefixed by the item list's key,
    for log searches that expect that format. ``verbose`` adds INFO findings for checks that passed.
    """

    always_check_dates: bool = False
    prefixed_paths: bool = False
    verbose: bool = False


DEFAULT_CHECK_OPTIONS = CheckOptions()


@dataclass(frozen=True)
class ValidationResult:
    """Export validation results: all findings, per-file statuses and line summaries (``outlines``)."""

    findings: DataFrame
    files: DataFrame
    outlines: DataFrame


def validate_exports(
    lines: DataFrame,
    expected_files: DataFrame,
    options: CheckOptions = DEFAULT_CHECK_OPTIONS,
) -> ValidationResult:
    """Run all checks, parsing each line once. An invalid line or file doesn't stop validation of the others."""
    parsed = parse_lines(lines).withColumn("entity", entity_from_path())
    dates_checked = (
        f"{options.always_check_dates} OR {rules.HAS_STRING} AS dates_checked"
    )
    line_summaries = materialize(
        file_checks.summarize_lines(
            parsed, f"{_line_findings_sql(options)} AS findings", dates_checked
        )
    )
    file_summaries = materialize(file_checks.summarize_files(line_summaries))
    file_statuses = file_checks.file_statuses(file_summaries, expected_files)
    duplicates = file_checks.find_duplicate_ids(line_summaries, file_summaries)
    findings = [
        line_summaries.selectExpr("file_path", "line_no", "inline(findings)"),
        file_checks.find_schema_drift(line_summaries, file_summaries).selectExpr(
            "file_path", "line_no", "'inconsistent_schema' AS check_name"
        ),
        duplicates.selectExpr(
            "file_path",
            "first_line_no AS line_no",
            "'duplicate_id' AS check_name",
            "oid AS field",
            "string(occurrences) AS value",
        ),
        file_statuses.filter("line_count = 0").selectExpr(
            "file_path", "concat(status, '_file') AS check_name"
        ),
    ]
    if options.verbose:
        files_without_duplicates = anti_join(
            file_checks.files_with_ids(file_summaries), duplicates, "file_path"
        )
        findings.append(
            files_without_duplicates.selectExpr(
                "file_path", "'no_duplicates' AS check_name"
            )
        )
    return ValidationResult(
        _with_entity_and_level(union_all(findings)), file_statuses, line_summaries
    )


def line_findings(
    lines: DataFrame, options: CheckOptions = DEFAULT_CHECK_OPTIONS
) -> DataFrame:
    """Return the findings that depend only on a single line and its file name. Supports streaming DataFrames."""
    parsed = parse_lines(lines).withColumn("entity", entity_from_path())
    return _with_entity_and_level(
        parsed.selectExpr(
            "file_path", "line_no", f"inline({_line_findings_sql(options)})"
        )
    )


def _with_entity_and_level(findings: DataFrame) -> DataFrame:
    level_sql = """CASE WHEN check_name = 'missing_file' THEN 'ERROR'
                    WHEN check_name IN ('valid_date', 'no_negative_values', 'no_duplicates') THEN 'INFO'
                    ELSE 'WARNING'
               END"""
    return findings.select(
        entity_from_path().alias("entity"),
        "file_path",
        "line_no",
        "check_name",
        "field",
        expr(level_sql).alias("level"),
        "value",
    )


def _finding_sql(check_name: str, field: str = "NULL", value: str = "NULL") -> str:
    return f"struct({check_name} AS check_name, string({field}) AS field, string({value}) AS value)"


def _findings_array_sql(
    array_sql: str, check_name: str, field: str = "NULL", value: str = "NULL"
) -> str:
    """Build SQL that maps each element ``d`` of an array to a finding."""
    return f"transform({array_sql}, d -> {_finding_sql(check_name, field, value)})"


def _line_findings_sql(options: CheckOptions) -> str:
    """Build SQL for the array of a parsed line's findings."""
    record_findings = [
        _negative_value_findings_sql(options),
        _date_findings_sql(options),
        _findings_array_sql(rules.NULL_FIELDS, "'null_value'", "d"),
        _findings_array_sql(
            rules.NEGATIVE_MEASURES, "'negative_measure'", "d.field", "d.value"
        ),
        _findings_array_sql(rules.EMPTY_LISTS, "'empty_list'", "d"),
        _findings_array_sql(f"array_compact(array({rules.ID_PROBLEM}))", "d"),
    ]
    return f"if(record IS NULL, array({_finding_sql('problem')}), concat({', '.join(record_findings)}))"


def _negative_value_findings_sql(options: CheckOptions) -> str:
    paths = (
        ["d.path", f"concat('{ITEM_LIST}.', d.path)"]
        if options.prefixed_paths
        else ["d.path"]
    )
    parts = [
        _findings_array_sql(rules.NEGATIVE_VALUES, "'negative_value'", path, "d.text")
        for path in paths
    ]
    if options.verbose:
        no_negatives_finding = _finding_sql("'no_negative_values'")
        parts.append(
            f"if(array_size({rules.NEGATIVE_VALUES}) = 0, array({no_negatives_finding}), array())"
        )
    return f"concat({', '.join(parts)})"


def _date_findings_sql(options: CheckOptions) -> str:
    parts = [
        _findings_array_sql(
            f"filter({rules.DATE_CHECK_RESULTS}, d -> d.outcome <> 'valid')",
            "d.outcome",
            "d.field",
        )
    ]
    if options.verbose:
        local_time = f"date_format(timestamp_micros({rules.date_micros('d.field')}), 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
        valid_dates = f"filter({rules.DATE_CHECK_RESULTS}, d -> d.outcome = 'valid')"
        parts.append(
            _findings_array_sql(
                valid_dates,
                "'valid_date'",
                "d.field",
                f"replace({local_time}, '.000000', '')",
            )
        )
    return f"if({options.always_check_dates} OR {rules.HAS_STRING}, concat({', '.join(parts)}), array())"
