"""Tests for query plan properties that affect scalability."""

import re

import pytest

from tillroll import analytics, exports, quality

LINE_CHECKS = (
    exports.json_negative_values,
    exports.json_null_fields,
    exports.json_negative_measures,
    exports.json_empty_lists,
    exports.json_id_type_check,
    exports.json_date_check,
)


@pytest.fixture
def plan_of(spark, messy, settings, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain_query(query) -> str:
        query(spark, messy.folder).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        getattr(package, name)
        for package in (analytics, quality)
        for name in package.__all__
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan_of, query):
    plan = plan_of(query)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


@pytest.mark.parametrize("check", LINE_CHECKS, ids=lambda check: check.__name__)
def test_each_json_line_is_parsed_once(plan_of, check):
    assert plan_of(check).count("parseJson") == 1


def test_month_filter_is_pushed_down_to_both_fact_scans_and_columns_are_pruned(plan_of):
    plan = plan_of(analytics.top_brands_recent_month)
    assert "GreaterThanOrEqual(scan_date_id,20241101)" in plan
    assert "GreaterThanOrEqual(receipt_id," in plan
    assert "ReadSchema: struct<receipt_id:string,brand_id:string>" in plan


@pytest.mark.parametrize(
    "check", [quality.receipt_total_mismatch, quality.item_count_mismatch]
)
def test_mismatch_checks_shuffle_three_times(plan_of, check):
    """Expect one shuffle per fact table, plus one to split or aggregate a skewed receipt ID before the join."""
    assert len(re.findall(r"\) Exchange", plan_of(check))) == 3


def test_total_mismatch_scans_items_once(plan_of):
    assert (
        plan_of(quality.receipt_total_mismatch).count("fact_receipt_item.parquet") == 1
    )


def test_mismatch_causes_exclude_item_text_from_shuffle(shuffled_by, wordy_warehouse):
    source_dir, text_bytes = wordy_warehouse
    causes, shuffle_bytes = shuffled_by(quality.total_mismatch_causes, source_dir)
    assert causes == [("repeated_item_rows", 10, 10)]
    assert 0 < shuffle_bytes < 0.1 * text_bytes
