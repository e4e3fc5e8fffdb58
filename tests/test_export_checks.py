"""Test the raw export checks against a naive line-by-line implementation and on synthetic invalid lines."""

from datetime import datetime

import pytest

from tests.support import naive_checks as naive
from tests.support.messy import MALFORMED_LINES
from tests.support.tables import assert_same_rows, make_export_rows, collect_tuples
from tillroll.exports import file_checks, line_checks
from tillroll.exports.outsize import SAFE_DEPTH
from tillroll.exports.profile import json_path_profile
from tillroll.plans.loads import load_dim_user

RAW_TABLES = ("raw_brands", "raw_users", "raw_receipts")

NAIVE_IMPLEMENTATIONS = {
    line_checks.json_unreadable_lines: naive.unreadable_lines,
    line_checks.json_negative_values: naive.negative_values,
    line_checks.json_null_fields: naive.null_fields,
    line_checks.json_negative_measures: naive.negative_measures,
    line_checks.json_empty_lists: naive.empty_lists,
    line_checks.json_id_type_check: naive.id_type_check,
    line_checks.json_date_check: naive.date_check,
    file_checks.json_schema_drift: naive.schema_drift,
    file_checks.json_duplicate_ids: naive.duplicate_ids,
}


@pytest.mark.parametrize(
    "check", NAIVE_IMPLEMENTATIONS, ids=lambda check: check.__name__
)
def test_check_matches_naive_implementation(spark, dataset, check):
    assert_same_rows(
        check(spark, dataset.folder),
        NAIVE_IMPLEMENTATIONS[check](dataset.rows(*RAW_TABLES)),
    )


def test_path_profile_matches_naive_implementation(spark, dataset):
    expected = [
        row
        for table in RAW_TABLES
        for row in naive.path_profile(table, dataset.rows(table))
    ]
    assert_same_rows(json_path_profile(spark, dataset.folder), expected)


def test_reports_all_malformed_lines(spark, source):
    folder = source(
        raw_users=make_export_rows(
            "users.json", *MALFORMED_LINES, " {} ", '{"a":1,"a":2}'
        )
    )
    reported = collect_tuples(
        line_checks.json_unreadable_lines(spark, folder), "line_no", "line"
    )
    assert sorted(reported) == list(enumerate(MALFORMED_LINES))


def test_reports_negative_values_with_json_path(spark, source):
    line = '{"a":{"b":[[0,{"c":"-1_000"}],-2]},"zero":"-0.00","word":"-5d","when":{"$date":-1}}'
    negatives_df = line_checks.json_negative_values(
        spark, source(raw_users=make_export_rows("users.json", line))
    )
    assert sorted(collect_tuples(negatives_df, "path", "value")) == [
        ("a.b[0][1].c", -1000),
        ("when.$date", -1),
    ]


def test_negative_values_check_handles_unpaired_surrogates(spark, source):
    line = r'{"a":{"\ud800":1,"\uDC01":-1,"\ud83c\udf4e":-2,"\\ud800":-3}}'
    negatives_df = line_checks.json_negative_values(
        spark, source(raw_users=make_export_rows("users.json", line))
    )
    assert dict(collect_tuples(negatives_df, "value", "path")) == {
        -1: "a.?",
        -2: "a.\N{RED APPLE}",
        -3: r"a.\ud800",
    }


def test_handles_records_exceeding_parser_limits(spark, source):
    def make_user(user_id: str, fields_json: str) -> str:
        return f'{{"_id":{{"$oid":"{user_id}"}},{fields_json}}}'

    depth, long_key = 2000, "k" * 60_000
    boundary_levels = range(SAFE_DEPTH // 2 - 1, SAFE_DEPTH // 2 + 2)
    nested_objects = '{"a":' * depth + "-1" + "}" * depth
    nested_arrays = "[" * (depth - 1) + "]" * (depth - 1)
    lines = [
        make_user(
            "deep",
            f'"active":{nested_arrays},"lastLogin":{{"$date":{nested_arrays}}},"role":{nested_objects}',
        ),
        make_user("digits", f'"fee":-2.{"0" * 1001}'),
        make_user("key", f'"{long_key}":-3,"big":{"9" * 5000}'),
        make_user("abyss", '"a":' + "[" * 50_000 + "]" * 50_000),
        make_user("cut", '"a":' + "[" * 50_000 + "]" * 49_999),
        make_user("nan", f'"{long_key}":NaN'),
        "[" * 1100 + "]" * 1100,
        *(
            '{"b":[' * level + f'-9,{{"c":"-{level}"}}' + "]}" * level
            for level in boundary_levels
        ),
    ]
    folder = source(raw_users=make_export_rows("users.json", *lines))
    assert sorted(
        collect_tuples(
            line_checks.json_unreadable_lines(spark, folder), "line_no", "problem"
        )
    ) == [
        (3, "record_too_large"),
        (4, "malformed_json"),
        (5, "malformed_json"),
        (6, "not_an_object"),
    ]
    negative_paths = dict(
        collect_tuples(line_checks.json_negative_values(spark, folder), "value", "path")
    )
    array_paths = {
        -level: "b[0]." * (level - 1) + "b[1].c" for level in boundary_levels
    }
    assert (
        negative_paths
        == {-1: "role" + ".a" * depth, -2: "fee", -3: long_key} | array_paths
    )
    assert sorted(collect_tuples(load_dim_user(spark, folder), "user_id")) == [
        ("deep",),
        ("digits",),
        ("key",),
    ]
    profile = dict(
        collect_tuples(json_path_profile(spark, folder), "path", "record_count")
    )
    assert (profile["_id"], profile[negative_paths[-1]]) == (3, 1)


def test_duplicate_ids_are_compared_by_literal_text(spark, source):
    oids = [
        "1",
        "1.0",
        "2.50",
        "2.50",
        "1e2",
        "1e2",
        "100.0",
        '"?"',
        r'"\ud800"',
        r'"\\ud800"',
        *[r'"\udc00?"'] * 2,
    ]
    lines = (f'{{"note":"-1 \\" 2","_id":{{"$oid":0,"$oid": {oid} }}}}' for oid in oids)
    duplicates_df = file_checks.json_duplicate_ids(
        spark, source(raw_users=make_export_rows("users.json", *lines))
    )
    assert sorted(collect_tuples(duplicates_df, "oid", "occurrences")) == [
        ("1e2", 2),
        ("2.50", 2),
        (r"\udc00?", 2),
    ]


def test_schema_drift_uses_first_valid_record_as_baseline(spark, source):
    lines = make_export_rows(
        "users.json", "[]", '{"b":1,"a":null}', '{"a":[],"b":2}', '{"A":1,"b":1}'
    )
    drift_df = file_checks.json_schema_drift(spark, source(raw_users=lines))
    assert collect_tuples(drift_df) == [("users.json", 3, ["a"], ["A"])]


def test_duplicate_id_check_skips_files_whose_first_record_has_no_id(spark, source):
    lines = ['{"_id":{"$oid":"1"}}', '{"_id":{"$oid":1}}', '{"_id":{"$oid":"1"}}']
    folder = source(
        raw_users=make_export_rows("a/users.json", *lines)
        + make_export_rows("b/users.json", "{}", *lines)
    )
    assert collect_tuples(file_checks.json_duplicate_ids(spark, folder)) == [
        ("a/users.json", "string", "1", 2, 0)
    ]


def test_date_check_skips_records_without_strings_by_default(spark, source):
    folder = source(
        raw_users=make_export_rows("users.json", '{"createDate":{"$date":86400001}}')
    )
    assert line_checks.json_date_check(spark, folder).isEmpty()
    result_df = line_checks.json_date_check(spark, folder, always_check_dates=True)
    assert collect_tuples(result_df, "field", "outcome", "date_value") == [
        ("lastLogin", "missing_date", None),
        ("createDate", "valid", datetime(1970, 1, 2, 0, 0, 0, 1000)),
    ]
