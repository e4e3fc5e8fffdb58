"""End-to-end tests for the JSON data quality jobs. The export lines in this module are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest

from tests.support import naive_checks as naive
from tests.support.tables import (
    assert_same_rows,
    make_export_rows,
    select_columns,
    collect_tuples,
)
from tillroll import Editions
from tillroll.exports.findings import CheckOptions
from tillroll.exports.log import latest_log_folder
from tillroll.plans.json_quality import (
    MalformedExportError,
    check_json_files,
    json_file_gate,
    json_quality_log,
    json_quality_run,
    json_quality_scorecard,
)
from tillroll.sources.json_lines import find_json_lines, read_json_lines

RAW_TABLES = ("raw_brands", "raw_users", "raw_receipts")


def read_latest_log(spark, output_dir) -> list[str]:
    """Return the lines of the latest log with timestamps stripped."""
    folder = Path(latest_log_folder(spark, output_dir))
    assert folder.parent == Path(output_dir, "log")
    lines = [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]
    return [
        re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - (.*)", line)[1]
        for line in lines
    ]


def write_lines(path: Path, *lines: str) -> str:
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def test_run_publishes_all_findings_and_file_completion_statuses(
    spark, dataset, output_dir
):
    lines = dataset.rows(*RAW_TABLES)
    expected_files = dataset.rows("export_files")
    assert_same_rows(
        json_quality_run(spark, dataset.folder, output_dir),
        naive.findings(lines, expected_files),
    )
    checked_files_df = (
        Editions(spark, output_dir)
        .read("checked_files")
        .filter("completed_at IS NOT NULL")
    )
    assert_same_rows(
        checked_files_df.drop("completed_at"),
        naive.file_statuses(lines, expected_files),
    )


def test_log_has_one_warning_per_record_with_negatives_and_per_file_with_duplicates(
    spark, dataset
):
    expected = {}
    for index, row in enumerate(
        naive.findings(dataset.rows(*RAW_TABLES), dataset.rows("export_files"))
    ):
        line_no = None if row["check_name"] == "duplicate_id" else row["line_no"]
        is_aggregated = row["check_name"] in ("negative_value", "duplicate_id")
        expected[(row["file_path"], line_no) if is_aggregated else index] = row | {
            "line_no": line_no
        }
    log_df = (
        json_quality_log(spark, dataset.folder)
        .filter("message IS NOT NULL")
        .drop("message")
    )
    assert_same_rows(
        log_df, select_columns(expected.values(), "file_path", "line_no", "level")
    )


def test_scorecard_reports_pass_and_fail_counts_per_check(spark, dataset, output_dir):
    def count_distinct_by_file(rows, *key_columns: str) -> Counter:
        return Counter(
            path
            for path, *_ in {
                tuple(row.values())
                for row in select_columns(rows, "file_path", *key_columns)
            }
        )

    lines = dataset.rows(*RAW_TABLES)
    records = [location for location, _ in naive.iter_records(lines)]
    dates = naive.date_check(lines)
    records_with_id = [
        location for location, record in naive.iter_records(lines) if "_id" in record
    ]
    line_checks = {
        "json_unreadable_lines": (lines, naive.unreadable_lines),
        "json_negative_values": (records, naive.negative_values),
        "json_schema_drift": (records, naive.schema_drift),
        "json_null_fields": (records, naive.null_fields),
        "json_negative_measures": (records, naive.negative_measures),
        "json_empty_lists": (records, naive.empty_lists),
        "json_id_type_check": (records_with_id, naive.id_type_check),
    }
    counts = {
        name: [
            count_distinct_by_file(rows, "line_no")
            for rows in (checked_rows, check(lines))
        ]
        for name, (checked_rows, check) in line_checks.items()
    }
    invalid_dates = [row for row in dates if row["outcome"] != "valid"]
    counts["json_date_check"] = [
        count_distinct_by_file(rows, "line_no", "field")
        for rows in (dates, invalid_dates)
    ]
    files_with_id = Counter(
        path for path, record in naive.first_records(lines).items() if "_id" in record
    )
    counts["json_duplicate_ids"] = [
        files_with_id,
        count_distinct_by_file(naive.duplicate_ids(lines)),
    ]
    expected = [
        (path, name, checked[path], checked[path] - failed[path], failed[path])
        + ("failed" if failed[path] else "passed" if checked[path] else "skipped",)
        for path in count_distinct_by_file(lines + dataset.rows("export_files"))
        for name, (checked, failed) in counts.items()
    ]
    assert sorted(
        collect_tuples(json_quality_scorecard(spark, dataset.folder, output_dir))
    ) == sorted(expected)
    assert set(read_latest_log(spark, output_dir)) >= {
        f"INFO - {name}: {passed} of {checked} passed in {naive.entity_from_path(path)}"
        for path, name, checked, passed, *_ in expected
        if checked
    }


def test_log_messages_and_order(spark, tmp_path, output_dir):
    users_path = write_lines(
        tmp_path / "users.json",
        '{"_id":{"$oid":"k"},"role":"a","lastLogin":{"$date":0}}',
        '{"_id":{"$oid":"k"},"role":"a","lastLogin":{"$date":"0"}}',
        '{"_id":{"$oid":7},"role":"a","lastLogin":null}',
        '{"_id":"k","tags":[],"itemCount":-3,"two\\nlines":{"fee":"-2.5"}}',
        "cut off",
    )
    paths = [
        users_path,
        write_lines(tmp_path / "brands.json"),
        str(tmp_path / "receipts.json"),
    ]
    check_json_files(spark, paths, output_dir)
    assert read_latest_log(spark, output_dir) == [
        "INFO - Starting data quality check...",
        "INFO - Checking brands data quality...",
        "WARNING - The file is empty",
        "INFO - Data quality check completed",
        "INFO - Checking receipts data quality...",
        "ERROR - File not found: receipts",
        "INFO - Data quality check completed",
        "INFO - Checking users data quality...",
        "WARNING - lastLogin: Invalid date format in users",
        "WARNING - Null value for lastLogin found in users at line number 2",
        "WARNING - lastLogin: Incorrect date format found in users at line number 2"
        " (expected {'$date': timestamp})",
        "WARNING - Invalid $oid type in _id in users at line number 2",
        "WARNING - Negative values found:",
        "INFO - itemCount: -3",
        "INFO - two\\nlines.fee: -2.5",
        "WARNING - Inconsistent schema in users at line number 3",
        "WARNING - Missing date field 'lastLogin' in users data at line number 3",
        "WARNING - Negative value for itemCount found in users at line number  3",
        "WARNING - Empty list for tags in users at line number 3",
        "WARNING - Invalid _id type found in users at line number 3",
        "WARNING - Invalid JSON structure",
        "WARNING - Duplicate OIDs found in users",
        "INFO - k",
        "INFO - Data quality check completed",
    ]


def test_verbose_log_includes_passed_checks_and_uses_session_time_zone(
    spark, settings, tmp_path, output_dir
):
    settings({"spark.sql.session.timeZone": "America/Chicago"})
    path = write_lines(
        tmp_path / "shops.json",
        '{"_id":{"$oid":"k"},"createDate":{"$date":1700000000250}}',
    )
    check_json_files(
        spark,
        [path],
        output_dir,
        options=CheckOptions(always_check_dates=True, verbose=True),
    )
    assert read_latest_log(spark, output_dir)[2:-1] == [
        "INFO - No negative values found in shops.",
        "INFO - createDate: Valid date - 2023-11-14 16:13:20.250000 in shops",
        "INFO - No duplicates found in shops.",
    ]


def test_prefixed_paths_also_reports_negative_values_with_item_list_prefix(
    spark, source
):
    folder = source(raw_receipts=make_export_rows("r.json", '{"fee":-5}'))
    findings_df = json_quality_run(
        spark, folder, options=CheckOptions(prefixed_paths=True)
    )
    assert sorted(collect_tuples(findings_df, "field")) == [
        ("fee",),
        ("rewardsReceiptItemList.fee",),
    ]


def test_strict_mode_failure_logs_reason_and_publishes_nothing(
    spark, tmp_path, output_dir
):
    valid_path = write_lines(tmp_path / "a.json", '{"fee":-5}')
    with pytest.raises(FileNotFoundError, match="absent.json"):
        check_json_files(
            spark, [valid_path, str(tmp_path / "absent.json")], output_dir, strict=True
        )
    assert "ERROR - File not found: absent" in read_latest_log(spark, output_dir)
    with pytest.raises(MalformedExportError, match="b.json at line number 1"):
        check_json_files(
            spark,
            [valid_path, write_lines(tmp_path / "b.json", "{}", "")],
            output_dir,
            strict=True,
        )
    assert "WARNING - Invalid JSON structure" in read_latest_log(spark, output_dir)
    assert not list(Editions(spark, output_dir).newest_first())
    assert check_json_files(spark, [valid_path], output_dir, strict=True).count() == 1


def test_directory_or_part_file_input_is_not_reported_as_empty(spark, tmp_path):
    for folder in ("day one", "users.json"):
        (tmp_path / folder).mkdir()
    write_lines(tmp_path / "day one" / "brands.json", '{"name":null}')
    write_lines(tmp_path / "day one" / "receipts.json")
    part_file = write_lines(tmp_path / "users.json" / "part-00003-a.txt", '{"tags":[]}')
    findings_df = check_json_files(spark, [str(tmp_path / "day one"), part_file])
    expected = [
        ("brands", "null_value"),
        ("receipts", "empty_file"),
        ("users", "empty_list"),
    ]
    assert sorted(collect_tuples(findings_df, "entity", "check_name")) == expected


def test_interrupted_run_preserves_findings_and_rerun_replaces_them(
    spark, source, output_dir, stop_at
):
    json_quality_run(
        spark, source(raw_users=make_export_rows("u.json", '{"old":null}')), output_dir
    )
    new_folder = source(raw_users=make_export_rows("u.json", '{"new":null}'))
    with stop_at("findings"):
        json_quality_run(spark, new_folder, output_dir)
    assert collect_tuples(Editions(spark, output_dir).read("findings"), "field") == [
        ("old",)
    ]
    json_quality_run(spark, new_folder, output_dir)
    assert collect_tuples(Editions(spark, output_dir).read("findings"), "field") == [
        ("new",)
    ]


def test_file_gate_accepts_all_valid_files_and_rejects_others(
    spark, dataset, output_dir
):
    lines = sorted(
        dataset.rows(*RAW_TABLES), key=lambda row: (row["file_path"], row["line_no"])
    )
    statuses = naive.file_statuses(lines, dataset.rows("export_files"))
    assert_same_rows(json_file_gate(spark, dataset.folder, output_dir), statuses)

    edition = next(Editions(spark, output_dir).newest_first())
    level_by_status = {
        "missing": "ERROR",
        "empty": "WARNING",
        "invalid": "WARNING",
        "ok": "INFO",
    }
    assert (
        set(collect_tuples(edition.read("file_status"), "status", "level"))
        <= level_by_status.items()
    )
    folder = edition.path_of("accepted")
    accepted_df = read_json_lines(
        spark, [f"{folder}/{path}" for path in find_json_lines(spark, folder)]
    )
    valid_paths = {row["file_path"] for row in statuses if row["status"] == "ok"}
    assert collect_tuples(
        accepted_df.orderBy("file_path", "line_no"), "file_path", "line"
    ) == [
        (row["file_path"], row["line"])
        for row in lines
        if row["file_path"] in valid_paths
    ]
