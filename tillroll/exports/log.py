"""Format findings as a human-readable log that alerts can search."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, find_in_set, lit, when

from tillroll.exports.parsing import entity_from_path
from tillroll.operators.rows import union_all
from tillroll.sources import files
from tillroll.sources.constants import constant_rows

# Message template for each finding type; placeholders refer to columns of the findings table.
# Log searches depend on the exact text, including the two spaces before a negative measure's line number.
MESSAGE_TEMPLATES = {
    "malformed_json": "Invalid JSON structure",
    "not_an_object": "Invalid JSON structure",
    "record_too_large": "Record too large to check in {entity} at line number {line_no}",
    "missing_file": "File not found: {entity}",
    "empty_file": "The file is empty",
    "negative_value": "Negative values found:",
    "no_negative_values": "No negative values found in {entity}.",
    "inconsistent_schema": "Inconsistent schema in {entity} at line number {line_no}",
    "null_value": "Null value for {field} found in {entity} at line number {line_no}",
    "valid_date": "{field}: Valid date - {value} in {entity}",
    "invalid_date": "{field}: Invalid date format in {entity}",
    "incorrect_date_format": (
        "{field}: Incorrect date format found in {entity} at line number {line_no}"
        " (expected {'$date': timestamp})"
    ),
    "missing_date": "Missing date field '{field}' in {entity} data at line number {line_no}",
    "negative_measure": "Negative value for {field} found in {entity} at line number  {line_no}",
    "empty_list": "Empty list for {field} in {entity} at line number {line_no}",
    "invalid_id": "Invalid _id type found in {entity} at line number {line_no}",
    "invalid_oid": "Invalid $oid type in _id in {entity} at line number {line_no}",
    "duplicate_id": "Duplicate OIDs found in {entity}",
    "no_duplicates": "No duplicates found in {entity}.",
}
RUN_STARTED = "Starting data quality check..."
FILE_STARTED = "Checking {entity} data quality..."
CHECK_PASSED = "{check_name}: {passed} of {checked} passed in {entity}"
FILE_COMPLETED = "Data quality check completed"

# Sections of each file's log, in output order.
_START, _LINES, _IDS, _COUNTS, _END = range(5)
_LOG_ORDER = ("file_path", "section", "line_no", "step", "is_detail", "message")

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def with_messages(findings: DataFrame) -> DataFrame:
    """Add a ``message`` column rendered from each finding's template."""
    cases = " ".join(
        f"WHEN '{name}' THEN {_template_to_sql(template)}"
        for name, template in MESSAGE_TEMPLATES.items()
    )
    return findings.withColumn("message", expr(f"CASE check_name {cases} END"))


def build_log_entries(
    findings: DataFrame, checked_files: DataFrame, scorecard: DataFrame | None = None
) -> DataFrame:
    """Build log entries (file, line, level, message and sort keys) from the output of ``with_messages``.

    Negative values get one warning per record and duplicate ids one per file, each followed by an INFO
    entry per value. INFO entries also mark the start of the run and the start and end of each file, and report
    the pass counts from ``scorecard``, if given.
    """
    detail_sql = "if(check_name = 'duplicate_id', field, concat(field, ': ', value))"
    has_detail = col("check_name").isin("negative_value", "duplicate_id")
    with_sort_keys = findings.withColumns(
        {
            "section": expr(
                f"if(check_name IN ('duplicate_id', 'no_duplicates'), {_IDS}, {_LINES})"
            ),
            "step": find_in_set("check_name", lit(",".join(MESSAGE_TEMPLATES))),
        }
    )
    header_line_no = expr("if(check_name = 'negative_value', line_no, NULL) AS line_no")
    entries = [
        with_sort_keys.withColumns(
            {
                name: when(has_detail, value).otherwise(col(name))
                for name, value in _info_entry_columns(detail_sql).items()
            }
        ).withColumn("is_detail", has_detail),
        with_sort_keys.filter(has_detail)
        .select("file_path", "section", header_line_no, "step", "level", "message")
        .distinct(),
        constant_rows(
            findings.sparkSession, [{"level": "INFO", "message": RUN_STARTED}]
        ),
        checked_files.withColumns(
            _info_entry_columns(_template_to_sql(FILE_STARTED), section=_START)
        ),
        checked_files.withColumns(
            _info_entry_columns(_template_to_sql(FILE_COMPLETED), section=_END)
        ),
    ]
    if scorecard is not None:
        check_counts = scorecard.filter("checked > 0").withColumn(
            "entity", entity_from_path()
        )
        entries.append(
            check_counts.withColumns(
                _info_entry_columns(_template_to_sql(CHECK_PASSED), section=_COUNTS)
            )
        )
    return union_all(entries).select("level", *_LOG_ORDER)


def log_folder(output_dir: str) -> str:
    """Return the root log folder under ``output_dir``. Each run writes to its own ``run=NUMBER`` subfolder."""
    return f"{output_dir}/log"


def latest_log_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the latest run's log folder, whose part files are in log order."""
    return _run_log_folder(output_dir, _last_run_number(spark, output_dir))


def write_text_log(entries: DataFrame, output_dir: str) -> None:
    """Write ``time - level - message`` lines, globally sorted across as many part files as the log's size requires."""
    line_sql = "concat_ws(' - ', date_format(current_timestamp(), 'yyyy-MM-dd HH:mm:ss'), level, message)"
    # Escape line breaks in keys and ids so they aren't mistaken for the start of another entry.
    escaped_line_sql = rf"replace(replace({line_sql}, '\n', r'\n'), '\r', r'\r')"
    folder = _run_log_folder(
        output_dir, _last_run_number(entries.sparkSession, output_dir) + 1
    )
    entries.orderBy(*_LOG_ORDER).selectExpr(escaped_line_sql).write.text(folder)


def _last_run_number(spark: SparkSession, output_dir: str) -> int:
    return int(
        next(
            files.list_names_descending(spark, log_folder(output_dir), "run=*"), "run=0"
        ).removeprefix("run=")
    )


def _run_log_folder(output_dir: str, run_number: int) -> str:
    return f"{log_folder(output_dir)}/run={run_number:08d}"


def _info_entry_columns(message_sql: str, **sort_keys: object) -> dict[str, Column]:
    constants = {"level": "INFO", **sort_keys}
    return {"message": expr(message_sql)} | {
        name: lit(value) for name, value in constants.items()
    }


def _template_to_sql(template: str) -> str:
    """Build SQL that fills a template's placeholders from the row's columns."""
    pattern = _PLACEHOLDER.sub("%s", template)
    arguments = ", ".join([f'"{pattern}"', *_PLACEHOLDER.findall(template)])
    return f"format_string({arguments})"
