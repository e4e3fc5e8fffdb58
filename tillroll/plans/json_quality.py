"""Data quality jobs for raw JSON files: findings, a text log, and a quality gate that accepts only valid files."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr

from tillroll.exports.file_checks import file_statuses, summarize_lines, summarize_files
from tillroll.exports.findings import (
    DEFAULT_CHECK_OPTIONS,
    CheckOptions,
    ValidationResult,
    validate_exports,
)
from tillroll.exports.log import build_log_entries, with_messages, write_text_log
from tillroll.exports.parsing import parse_lines
from tillroll.exports.scorecard import build_scorecard
from tillroll.operators.joins import lookup
from tillroll.schema import EXPORT_FILES
from tillroll.sources import files
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.json_lines import (
    list_file_paths,
    read_json_lines,
    write_json_lines,
)
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables


class MalformedExportError(ValueError):
    """Raised in strict mode when a line is not a JSON object."""


def json_quality_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
    options: CheckOptions = DEFAULT_CHECK_OPTIONS,
) -> DataFrame:
    """Run all checks on the brand, user and receipt exports and return one row per finding.

    Publishes ``findings``, which adds the offending ``value`` and a ``message``, and ``checked_files``, which
    records each file's completion. With ``strict``, a missing file or malformed line is logged and fails the run.
    """
    tables = Tables(spark, source)
    output = Editions(spark, output_dir)
    result = _inspect_exports(
        tables.export_lines(), tables.export_files, output, strict, options
    )
    with output.publish() as edition:
        return _write_findings(edition, result).findings.drop("value", "message")


def json_quality_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
    options: CheckOptions = DEFAULT_CHECK_OPTIONS,
) -> DataFrame:
    """Validate as in ``json_quality_run``, write a log under ``OUTPUT_DIR/log`` and return its warnings and errors."""
    tables = Tables(spark, source)
    output = Editions(spark, output_dir)
    result = _inspect_exports(
        tables.export_lines(), tables.export_files, output, strict, options
    )
    with output.publish() as edition:
        entries = _write_log(output, _write_findings(edition, result))
    return entries.filter("level <> 'INFO'").select(
        "file_path", "line_no", "level", "message"
    )


def json_quality_scorecard(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
    options: CheckOptions = DEFAULT_CHECK_OPTIONS,
) -> DataFrame:
    """Return pass and fail counts, with one row per export file and check.

    Publishes ``export_scorecard`` alongside the ``json_quality_run`` tables, and adds the counts to the log under
    ``OUTPUT_DIR/log``. A check with nothing to evaluate in a file is marked ``skipped``.
    """
    tables = Tables(spark, source)
    output = Editions(spark, output_dir)
    result = _inspect_exports(
        tables.export_lines(), tables.export_files, output, strict, options
    )
    with output.publish() as edition:
        written = _write_findings(edition, result)
        scorecard = edition.write("export_scorecard", build_scorecard(written))
        _write_log(output, written, scorecard)
    return scorecard


def check_json_files(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str | None = None,
    strict: bool = False,
    options: CheckOptions = DEFAULT_CHECK_OPTIONS,
) -> DataFrame:
    """Run all checks on the given JSON Lines files, publish the findings and log, and return the findings."""
    requested = {files.qualify_path(spark, path) for path in paths}
    existing = sorted(path for path in requested if files.exists(spark, path))
    arrival_times = dict.fromkeys(requested.difference(existing)) | dict.fromkeys(
        list_file_paths(spark, existing), datetime.now()
    )
    expected_files = spark.createDataFrame(
        list(arrival_times.items()), EXPORT_FILES.schema
    )
    output = Editions(spark, output_dir)
    result = _inspect_exports(
        read_json_lines(spark, existing), expected_files, output, strict, options
    )
    with output.publish() as edition:
        written = _write_findings(edition, result)
        _write_log(output, written)
    return written.findings


def json_file_gate(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Classify each export file as ``missing``, ``empty``, ``invalid`` or ``ok`` to load.

    One malformed line makes a file invalid, and the whole file is rejected. Publishes ``file_status``, where a missing
    file is an ERROR and an empty or invalid one a WARNING, and writes the valid files to ``accepted`` as JSON Lines.
    """
    tables = Tables(spark, source)
    lines = tables.export_lines()
    statuses = file_statuses(
        summarize_files(summarize_lines(parse_lines(lines))), tables.export_files
    )
    level = expr(
        "CASE status WHEN 'missing' THEN 'ERROR' WHEN 'ok' THEN 'INFO' ELSE 'WARNING' END"
    )
    with Editions(spark, output_dir).publish() as edition:
        statuses = edition.write("file_status", statuses.withColumn("level", level))
        accepted = lookup(
            lines, statuses.filter("status = 'ok'"), "file_path", "left_semi"
        )
        write_json_lines(accepted, edition.path_of("accepted"))
    return statuses.drop("level")


def _inspect_exports(
    lines: DataFrame,
    expected_files: DataFrame,
    output: Editions,
    strict: bool,
    options: CheckOptions,
) -> ValidationResult:
    result = validate_exports(lines, expected_files, options)
    failure = (
        strict
        and result.files.filter("status IN ('missing', 'invalid')")
        .orderBy("file_path")
        .first()
    )
    if not failure:
        return result
    _write_log(output, replace(result, findings=with_messages(result.findings)))
    if failure.status == "missing":
        raise FileNotFoundError(f"File not found: {failure.file_path}")
    raise MalformedExportError(
        f"Invalid JSON structure in {failure.file_path} at line number {failure.first_bad_line}"
    )


def _write_findings(edition: Edition, result: ValidationResult) -> ValidationResult:
    written = edition.write_all(
        {
            "findings": with_messages(result.findings),
            "checked_files": result.files.withColumn(
                "completed_at", current_timestamp()
            ),
        }
    )
    return replace(result, findings=written["findings"], files=written["checked_files"])


def _write_log(
    output: Editions, result: ValidationResult, scorecard: DataFrame | None = None
) -> DataFrame:
    entries = materialize(build_log_entries(result.findings, result.files, scorecard))
    write_text_log(entries, output.folder)
    return entries
