"""Edge case tests for the business queries."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support.tables import collect_dicts, collect_tuples
from tillroll import clock
from tillroll.analytics import business
from tillroll.cli import COMMANDS
from tillroll.clock import month_start_id, subtract_months
from tillroll.quality.checks import duplicate_brand_codes
from tillroll.sql_definitions import get_sql_definitions


def make_scan_tables(*scans: tuple[int, str | None]) -> dict[str, list[dict]]:
    """Build tables with one receipt per (scan date ID, brand name) pair and a matching date dimension."""
    rows = [
        {
            "receipt_id": f"r{i}",
            "brand_id": f"b{i}",
            "scan_date_id": date_id,
            "date_id": date_id,
            "name": name,
        }
        for i, (date_id, name) in enumerate(scans)
    ]
    return dict.fromkeys(
        ("fact_receipt", "fact_receipt_item", "dim_brand", "dim_date"), rows
    )


def test_rank_change_compares_january_with_december_unless_within_year_is_set(
    spark, source
):
    folder = source(
        **make_scan_tables((20241231, "A"), (20241231, "B"), (20250101, "B"))
    )
    january = datetime(2025, 1, 15)
    assert collect_tuples(business.brand_rank_change(spark, folder, january)) == [
        ("B", 1, 1, 1, 2, 1)
    ]
    assert business.brand_rank_change(
        spark, folder, january, within_year=True
    ).isEmpty()


def test_ranking_is_empty_when_month_start_is_missing_from_dim_date(spark, source):
    folder = source(**make_scan_tables((20241001, "A"), (20241102, "A")))
    assert business.top_brands_recent_month(spark, folder).isEmpty()
    assert business.brand_rank_change(spark, folder).isEmpty()
    assert collect_tuples(
        business.top_brands_recent_month(spark, folder, datetime(2024, 10, 31))
    ) == [("A", 1)]


def test_top_brands_groups_by_name_and_breaks_ties_by_name_ascending(spark, source):
    folder = source(
        **make_scan_tables(*((20241101, name) for name in ["z", "z", None, "a", "B"]))
    )
    assert collect_tuples(business.top_brands_recent_month(spark, folder, top=3)) == [
        ("z", 2),
        ("B", 1),
        ("a", 1),
    ]


@pytest.mark.parametrize(
    ("values", "by_spend", "by_items"),
    [
        ({"ACCEPTED": [4, 5, None], "REJECTED": [6]}, ("REJECTED", 6), ("ACCEPTED", 9)),
        ({"ACCEPTED": [7, None], "REJECTED": [4, 4]}, ("ACCEPTED", 7), ("REJECTED", 8)),
        ({"REJECTED": [2, 3], "ACCEPTED": [1, 4]}, ("ACCEPTED", 2.5), ("ACCEPTED", 5)),
        ({"ACCEPTED": [9], "REJECTED": [None]}, ("REJECTED", None), ("REJECTED", None)),
        (
            {"REJECTED": [-1], "Accepted": [9], "ACCEPTED ": [9], None: [9]},
            ("REJECTED", -1),
            ("REJECTED", -1),
        ),
    ],
    ids=["by mean or sum", "null skipped", "tie", "unknown first", "other statuses"],
)
def test_top_status_by_average_spend_and_item_count(
    spark, source, values, by_spend, by_items
):
    receipts = [
        {
            "receipt_status": status,
            "total_spent": value and Decimal(value),
            "purchased_item_count": value,
        }
        for status in values
        for value in values[status]
    ]
    folder = source(fact_receipt=receipts)
    assert collect_tuples(business.avg_spend_by_status(spark, folder)) == [by_spend]
    assert collect_tuples(business.items_by_status(spark, folder)) == [by_items]


def test_duplicate_brand_codes_uses_exact_match_and_groups_nulls(spark, source):
    brands = [
        {"brand_id": "b", "brand_code": code}
        for code in ["A", "A", "a", "A ", "", None, None, None]
    ]
    assert set(
        collect_tuples(duplicate_brand_codes(spark, source(dim_brand=brands)))
    ) == {("A", 2), (None, 3)}


def test_as_of_defaults_to_current_time(spark, source):
    clock.pin(None)
    folder = source(
        **make_scan_tables(
            (20241101, "then"), (month_start_id(datetime.now(UTC)), "now")
        )
    )
    assert collect_tuples(business.top_brands_recent_month(spark, folder)) == [
        ("now", 1)
    ]


def test_join_fan_out_multiplies_spend_but_not_transaction_count(spark, source):
    row = {
        "user_id": "u",
        "receipt_id": "r",
        "brand_id": "b",
        "name": "A",
        "created_date": datetime(2024, 5, 21, 6),
    }
    item = row | {"final_price": Decimal("0.50"), "quantity_purchased": 2}
    folder = source(
        dim_user=[row] * 2,
        fact_receipt=[row] * 3,
        fact_receipt_item=[item] * 5,
        dim_brand=[row] * 7,
    )
    assert collect_tuples(business.top_spend_brand_new_users(spark, folder)) == [
        ("A", 2 * 3 * 5 * 7)
    ]
    assert collect_tuples(business.top_txn_brand_new_users(spark, folder)) == [("A", 1)]
    assert business.top_txn_brand_new_users(
        spark, folder, datetime(2024, 11, 21, 6, 0, 1)
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("top_brands_recent_month", "brand_name"),
        ("brand_rank_change", "current_rank"),
        ("high_receipt_users", "receipt_count"),
        ("high_spend_receipts", "receipt_id"),
        ("scan_gap", "days_difference"),
    ],
)
def test_row_order_matches_sql_definition(spark, large_sample, name, column):
    actual = collect_dicts(COMMANDS[name](spark, large_sample.folder))
    assert [row[column] for row in actual] == [
        row[column] for row in large_sample.sql(get_sql_definitions()[name])
    ]


def test_subtract_months_preserves_time_and_clamps_to_month_end():
    assert subtract_months(datetime(2024, 8, 31, 6), 6) == datetime(2024, 2, 29, 6)
    assert subtract_months(datetime(2025, 1, 15), 13) == datetime(2023, 12, 15)
