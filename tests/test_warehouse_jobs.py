"""Tests for warehouse job outputs and rerun behavior."""

import shutil
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest

from tests.support import naive_loads as naive
from tests.support.naive_answers import expected_rows
from tests.support.tables import (
    Dataset,
    assert_files_sorted,
    assert_same_rows,
    make_export_rows,
    select_columns,
    collect_dicts,
    collect_tuples,
)
from tillroll import Editions, Tables
from tillroll.analytics.grains import receipt_brands
from tillroll.plans.archive import archive_old_receipts
from tillroll.plans.brand_summary import (
    BRAND_MONTH_SUMMARY_SQL,
    brand_month_summary_refresh,
)
from tillroll.plans.bucketing import bucket_facts_by_receipt
from tillroll.plans.calendar_days import extend_dim_date
from tillroll.plans.merges import replace_receipt_items, upsert_fact_receipt
from tillroll.plans.quarantine import FLAGS, receipt_quarantine
from tillroll.plans.reports import business_report, warehouse_quality_run
from tillroll.plans.star_schema import SchemaMismatchError, star_schema_create
from tillroll.quality.checks import Thresholds, orphan_items
from tillroll.schema import FACTS, RAW_RECEIPTS, WAREHOUSE
from tillroll.sql_definitions import get_sql_definitions

QUESTIONS = (
    "top_brands_recent_month",
    "brand_rank_change",
    "avg_spend_by_status",
    "items_by_status",
    "top_spend_brand_new_users",
    "top_txn_brand_new_users",
)
COUNTING_CHECKS = ("invalid_dates", "brands_without_cpg", "orphan_items")
LISTING_CHECKS = (
    "receipt_total_mismatch",
    "duplicate_brand_codes",
    "high_receipt_users",
    "high_spend_receipts",
    "item_count_mismatch",
    "scan_gap",
)


def test_business_report_combines_and_publishes_all_six_results(
    spark, dataset, output_dir
):
    report = business_report(spark, dataset.folder, output_dir)
    published = Editions(spark, f"{output_dir}/as_of=20241121T060000")
    expected = []
    for question in QUESTIONS:
        rows = expected_rows(dataset, question)
        assert_same_rows(published.read(question), rows)
        for position, row in enumerate(rows, 1):
            subject, *_, value = row.values()
            summary = {
                "subject": subject,
                "value": value if value is None else float(value),
            }
            expected.append(
                {"question": question, "position": row.get("current_rank", position)}
                | summary
            )
    assert_same_rows(report, expected)


def test_scorecard_counts_match_published_check_results(spark, dataset, output_dir):
    scorecard = warehouse_quality_run(spark, dataset.folder, output_dir)
    violations = {}
    for check in (
        "null_counts_user",
        "null_counts_receipt",
        *COUNTING_CHECKS,
        *LISTING_CHECKS,
    ):
        rows = expected_rows(dataset, check)
        assert_same_rows(Editions(spark, output_dir).read(check), rows)
        if check in LISTING_CHECKS:
            violations[check] = len(rows)
        elif check in COUNTING_CHECKS:
            (violations[check],) = rows[0].values()
        else:
            violations |= {
                f"{check}.{column}": count for column, count in rows[0].items()
            }
    assert sorted(collect_tuples(scorecard)) == sorted(
        (name, n, n == 0) for name, n in violations.items()
    )


def test_scorecard_applies_custom_thresholds(spark, source):
    receipts = [
        {"receipt_id": receipt_id, "user_id": "u", "total_spent": Decimal(50)}
        for receipt_id in "abc"
    ]
    strict = Thresholds(
        max_receipts_per_user=2, max_total_spent=Decimal(49), high_spend_rows=2
    )
    scorecard = warehouse_quality_run(
        spark, source(fact_receipt=receipts, dim_user=receipts[:1]), thresholds=strict
    )
    violations = dict(collect_tuples(scorecard, "check_name", "violations"))
    assert (violations["high_receipt_users"], violations["high_spend_receipts"]) == (
        1,
        2,
    )


def test_star_schema_writes_sorted_files_and_preserves_all_rows(
    spark, settings, messy, output_dir
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    star_schema_create(spark, messy.folder, output_dir)
    edition = next(Editions(spark, output_dir).newest_first())
    for table in WAREHOUSE:
        assert_files_sorted(edition, table)
        stored = collect_dicts(edition.read(table.name))
        rejected = collect_dicts(edition.read(f"{table.name}_rejected"))
        for row in rejected:
            oversized_cols = [
                name
                for name, width in table.widths.items()
                if len((row[name] or "").encode()) > width
            ]
            assert row.pop("offending_columns") == oversized_cols != []
        assert_same_rows(stored + rejected, messy.rows(table.name))


def test_catalog_tables_enforce_varchar_lengths_and_update_on_rerun(
    spark, source, output_dir
):
    star_schema_create(
        spark, source(dim_user=[{"state": "CA"}]), output_dir, database="star"
    )
    assert collect_tuples(spark.sql("SELECT state FROM star.dim_user")) == [("CA",)]
    assert ("state", "varchar(2)") in collect_tuples(
        spark.sql("DESCRIBE star.dim_user"), "col_name", "data_type"
    )

    star_schema_create(
        spark, source(dim_user=[{"state": "NY"}]), output_dir, database="star"
    )
    assert collect_tuples(spark.sql("SELECT state FROM star.dim_user")) == [("NY",)]
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql("INSERT INTO star.dim_user (state) VALUES ('N/A')")


def test_star_schema_raises_on_input_schema_mismatch(spark, messy):
    inputs = {
        table.name: Tables(spark, messy.folder).read(table) for table in WAREHOUSE
    }
    inputs["dim_cpg"] = inputs["dim_cpg"].selectExpr("length(cpg_id) AS cpg_id")
    with pytest.raises(
        SchemaMismatchError,
        match="dim_cpg: cpg_id is int, expected string; name is missing",
    ):
        star_schema_create(spark, inputs)


def test_bucketed_facts_give_same_result_without_shuffling_by_receipt(
    spark, settings, messy, capsys
):
    counts = bucket_facts_by_receipt(
        spark, messy.folder, "bucketed", buckets=4, files_per_bucket=2
    )
    assert collect_tuples(counts) == [
        (f"bucketed.{fact.name}", len(messy.rows(fact.name))) for fact in FACTS
    ]
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orphans = orphan_items(
        spark, {fact.name: spark.table(f"bucketed.{fact.name}") for fact in FACTS}
    )
    assert_same_rows(orphans, messy.sql(get_sql_definitions()["orphan_items"]))
    orphans.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_extend_dim_date_preserves_existing_rows_and_is_idempotent(
    spark, messy, output_dir
):
    warehouse = shutil.copytree(messy.folder, output_dir)
    added = collect_dicts(extend_dim_date(spark, warehouse, warehouse))
    assert added
    assert extend_dim_date(spark, warehouse, warehouse).isEmpty()
    assert_same_rows(Tables(spark, warehouse).calendar, messy.rows("dim_date") + added)


def test_quarantine_writes_each_row_once_with_its_reasons(spark, dataset, output_dir):
    results = collect_dicts(receipt_quarantine(spark, dataset.folder, output_dir))
    reasons = {
        row["receipt_id"]: [flag for flag in FLAGS if row[flag]] for row in results
    }
    reasons[None] = ["null_receipt_id"]
    for fact in FACTS:
        labeled = [
            (row, reasons.get(row["receipt_id"], ["unknown_receipt"]))
            for row in dataset.rows(fact.name)
        ]
        assert_same_rows(
            Tables(spark, output_dir).read(fact),
            [row for row, failures in labeled if not failures],
        )
        quarantined = Editions(spark, output_dir).read(f"{fact.name}_quarantined")
        assert_same_rows(
            quarantined,
            [row | {"reasons": failures} for row, failures in labeled if failures],
        )


def test_quarantine_does_not_shuffle_clean_rows(shuffled_by, wordy_warehouse, source):
    folder, text_bytes = wordy_warehouse
    valid_fields = {
        "user_id": "u",
        "purchase_date_id": 20230601,
        "receipt_status": "ACCEPTED",
    }
    mostly_clean = source(
        dim_user=[{"user_id": "u"}],
        fact_receipt=[
            row | valid_fields for row in Dataset(folder).rows("fact_receipt")
        ],
        fact_receipt_item=Dataset(folder).rows("fact_receipt_item"),
    )
    results, shuffle_bytes = shuffled_by(receipt_quarantine, mostly_clean)
    assert sum(row.clean for row in results) == 490
    assert 0 < shuffle_bytes < 0.2 * text_bytes


def test_quarantine_validates_every_row_with_a_duplicate_receipt_id(spark, source):
    counts_and_totals = {
        "consistent": [(2, 2), (4, 2), (4, None), (None, 2)],
        "one too low": [(2, 2), (1, 1)],
        "one too high": [(2, 2), (3, 3)],
        "indivisible": [(5, 2), (5, 2)],
        "no items": [(0, 7), (0, 8)],
    }
    receipts = [
        {"receipt_id": key, "purchased_item_count": count, "total_spent": total}
        for key, rows in counts_and_totals.items()
        for count, total in rows
    ]
    base_item = {"barcode": "1", "final_price": Decimal(1), "quantity_purchased": 1}
    items = [
        base_item | {"receipt_id": key}
        for key in counts_and_totals
        if key != "no items"
    ] * 2
    folder = source(fact_receipt=receipts, fact_receipt_item=items)
    results = receipt_quarantine(spark, folder)
    assert sorted(
        collect_tuples(results, "receipt_id", "count_mismatch", "total_mismatch")
    ) == [
        ("consistent", False, False),
        ("indivisible", True, False),
        ("no items", False, False),
        ("one too high", True, True),
        ("one too low", True, True),
    ]
    assert_same_rows(
        results, Dataset(folder).sql(get_sql_definitions()["receipt_quarantine"])
    )


@pytest.mark.parametrize("max_blocks", [2, 1000])
def test_quarantine_is_exact_regardless_of_key_filter_saturation(
    spark, source, output_dir, monkeypatch, max_blocks
):
    monkeypatch.setattr("tillroll.operators.key_filter.MAX_BLOCKS", max_blocks)
    valid = {
        "user_id": "known",
        "purchase_date_id": 20240101,
        "total_spent": Decimal(1),
        "receipt_status": "ACCEPTED",
    }
    receipts = [
        *(
            valid | {"receipt_id": f"clean{n}", "user_id": f"known{n}", "reasons": []}
            for n in range(300)
        ),
        *(
            valid
            | {
                "receipt_id": f"bad{n}",
                "user_id": f"other{n}",
                "reasons": ["unknown_user"],
            }
            for n in range(300)
        ),
        valid | {"receipt_id": "", "user_id": None, "reasons": ["missing_value"]},
        valid | {"receipt_id": None, "reasons": ["null_receipt_id"]},
    ]
    items = [
        *receipts[:-1],
        *(
            {"receipt_id": f"orphan{n}", "reasons": ["unknown_receipt"]}
            for n in range(30)
        ),
    ]
    users = [{"user_id": None}, *({"user_id": f"known{n // 2}"} for n in range(600))]
    folder = source(dim_user=users, fact_receipt=receipts, fact_receipt_item=items)
    assert receipt_quarantine(spark, folder, output_dir).count() == 601
    for fact, rows in zip(FACTS, (receipts, items)):
        for table, has_reasons in (
            (fact.name, False),
            (f"{fact.name}_quarantined", True),
        ):
            expected = select_columns(
                (row for row in rows if bool(row["reasons"]) == has_reasons),
                "receipt_id",
                "reasons",
            )
            assert_same_rows(
                Editions(spark, output_dir).read(table).select("receipt_id", "reasons"),
                expected,
            )


def test_archive_reruns_do_not_lose_or_duplicate_rows(
    spark, messy, output_dir, stop_at
):
    warehouse = shutil.copytree(messy.folder, output_dir)
    with stop_at("fact_receipt_item_archive"):
        archive_old_receipts(spark, warehouse, warehouse)
    for retention_months in (12, 12, 1):
        archive_old_receipts(
            spark, warehouse, warehouse, retention_months=retention_months
        )
    for fact in FACTS:
        archived = Editions(spark, warehouse).read_appended(
            f"{fact.name}_archive", fact.schema
        )
        live = Tables(spark, warehouse).read(fact)
        assert_same_rows(live.unionByName(archived), messy.rows(fact.name))
        assert not archived.isEmpty()
        assert live.join(archived, "receipt_id").isEmpty()


def test_archive_splits_rows_into_tiers_without_shuffling_them(
    shuffled_by, wordy_warehouse
):
    folder, text_bytes = wordy_warehouse
    totals, shuffle_bytes = shuffled_by(archive_old_receipts, folder)
    item_counts = {
        row.tier: row.row_count
        for row in totals
        if row.table_name == "fact_receipt_item"
    }
    assert item_counts == {"archive": 510, "live": 500}
    assert 0 < shuffle_bytes < 0.1 * text_bytes


def test_archive_is_exact_with_saturated_key_filters(
    spark, source, output_dir, monkeypatch
):
    monkeypatch.setattr("tillroll.operators.key_filter.MAX_BLOCKS", 2)
    old = [{"receipt_id": f"old{n}", "scan_date_id": 20230101} for n in range(300)]
    recent = [
        {"receipt_id": f"new{n}", "scan_date_id": day}
        for n in range(300)
        for day in (20230101, 20240101)
    ]
    receipts = [*old, *recent, {"receipt_id": None, "scan_date_id": 20230101}]
    items = [*receipts, *({"receipt_id": f"orphan{n}"} for n in range(300))]
    archive_old_receipts(
        spark, source(fact_receipt=receipts, fact_receipt_item=items), output_dir
    )
    for fact, rows in zip(FACTS, (receipts, items)):
        archived = Editions(spark, output_dir).read(f"{fact.name}_archive")
        assert sorted(collect_tuples(archived, "receipt_id")) == sorted(
            (row["receipt_id"],) for row in old
        )
        assert Tables(spark, output_dir).read(fact).count() == len(rows) - len(old)


def test_summary_refresh_matches_full_rebuild_from_merged_facts(spark, dataset, source):
    expected = Dataset(source(**naive.merged_tables(dataset))).sql(
        BRAND_MONTH_SUMMARY_SQL
    )
    assert_same_rows(brand_month_summary_refresh(spark, dataset.folder), expected)


def test_summary_shuffles_items_once_and_refresh_shuffles_only_affected_months(
    shuffled_by, source
):
    # The long brand ids are random test data. The March receipts have the minimum and maximum receipt ids.
    rng = Random(0)
    items = [
        {"receipt_id": f"r{n:03}", "brand_id": rng.randbytes(2000).hex()}
        for n in range(500)
    ]
    receipts = [
        {"receipt_id": key, "scan_date_id": 20240301} for key in ("r000", "r499")
    ]
    scanned_in_march = make_export_rows(
        "receipts.json", '{"_id":{"$oid":"new"},"dateScanned":{"$date":1710000000000}}'
    )
    folder = source(
        fact_receipt=receipts, fact_receipt_item=items, raw_receipts=scanned_in_march
    )
    summary, shuffle_bytes = shuffled_by(brand_month_summary_refresh, folder)
    assert {row.brand_id for row in summary} == {
        items[0]["brand_id"],
        items[-1]["brand_id"],
    }
    assert 0 < shuffle_bytes < 1.3 * sum(len(item["brand_id"]) for item in items)


def test_summary_hot_key_detection_does_not_shuffle_receipt_ids(shuffled_by, source):
    # The long receipt ids are random test data.
    rng = Random(0)
    unbranded = [{"receipt_id": rng.randbytes(2000).hex()} for _ in range(500)]
    folder = source(
        fact_receipt=[{"receipt_id": "r", "scan_date_id": 20240301}],
        fact_receipt_item=[{"receipt_id": "r", "brand_id": "a"}, *unbranded],
    )
    summary, shuffle_bytes = shuffled_by(brand_month_summary_refresh, folder)
    assert summary == [(202403, "a", 1, 0, 0)]
    assert 0 < shuffle_bytes < 0.1 * sum(len(item["receipt_id"]) for item in unbranded)


@pytest.fixture
def hot_receipt(source):
    """Build a warehouse with a hot receipt key, duplicate rows and nulls, plus an export that affects March."""
    days = [20240301, 20240301, 20240302, 20240401, 20240230, None]
    base_item = {
        "brand_id": "a",
        "final_price": Decimal("1.5"),
        "quantity_purchased": 2,
    }
    items = [
        base_item,
        base_item,
        base_item | {"final_price": None},
        {"brand_id": ""},
        base_item | {"brand_id": None},
    ]
    repeats = {"hot": 3000, "short": 1, "orphan": 1, None: 3000}
    return source(
        fact_receipt=[
            {"receipt_id": key, "scan_date_id": day}
            for key in ("hot", "short", None)
            for day in days
        ],
        fact_receipt_item=[
            item | {"receipt_id": key}
            for key, count in repeats.items()
            for item in items * count
        ],
        raw_receipts=make_export_rows(
            "receipts.json",
            '{"_id":{"$oid":"new"},"dateScanned":{"$date":1710000000000}}',
        ),
    )


def test_summary_handles_duplicates_and_nulls_consistently_for_hot_and_regular_keys(
    spark, hot_receipt
):
    expected = Dataset(hot_receipt).sql(BRAND_MONTH_SUMMARY_SQL)
    assert [row["receipt_count"] for row in expected] == [2] * 4
    assert_same_rows(brand_month_summary_refresh(spark, hot_receipt), expected)


def test_summary_is_exact_for_receipts_sharing_a_bucket_with_a_hot_key(
    spark, hot_receipt, source, monkeypatch
):
    monkeypatch.setattr("tillroll.plans.brand_summary.ID_BUCKETS", 4)
    regular_rows = [
        {"receipt_id": f"r{n // 2}", "scan_date_id": 20240301, "brand_id": "a"}
        for n in range(200)
    ]
    facts = {
        fact.name: Dataset(hot_receipt).rows(fact.name) + regular_rows for fact in FACTS
    }
    folder = source(**facts, raw_receipts=Dataset(hot_receipt).rows("raw_receipts"))
    assert_same_rows(
        brand_month_summary_refresh(spark, folder),
        Dataset(folder).sql(BRAND_MONTH_SUMMARY_SQL),
    )


def test_summary_never_shuffles_a_hot_key_into_one_task(
    spark, hot_receipt, output_dir, monkeypatch
):
    repartitioned_ids = set()

    def receipt_brands_spy(items, by_receipt=False):
        if by_receipt:
            repartitioned_ids.update(
                collect_tuples(items.select("receipt_id").distinct())
            )
        return receipt_brands(items, by_receipt)

    monkeypatch.setattr(
        "tillroll.plans.brand_summary.receipt_brands", receipt_brands_spy
    )
    initial_rows = collect_dicts(
        brand_month_summary_refresh(spark, hot_receipt, output_dir)
    )
    assert_same_rows(
        brand_month_summary_refresh(spark, hot_receipt, output_dir), initial_rows
    )
    assert repartitioned_ids == {("short",), ("orphan",)}


@pytest.fixture
def moved_receipt(source):
    """Build a warehouse whose export moves one of its two receipts from January to March."""
    scan_dates = {"moved": 20240105, "stays": 20240205}
    updated_receipt = '{"_id":{"$oid":"moved"},"dateScanned":{"$date":1710000000000},"rewardsReceiptItemList":[{"brandId":"new"}]}'
    return source(
        fact_receipt=[
            {"receipt_id": key, "scan_date_id": day} for key, day in scan_dates.items()
        ],
        fact_receipt_item=[
            {"receipt_id": key, "brand_id": "old"} for key in scan_dates
        ],
        raw_receipts=make_export_rows("receipts.json", updated_receipt),
    )


def test_summary_refresh_after_merge_removes_stale_month_of_moved_receipt(
    spark, moved_receipt, output_dir
):
    tables = Tables(spark, moved_receipt)
    initial_tables = {fact.name: tables.read(fact) for fact in FACTS}
    initial_tables[RAW_RECEIPTS.name] = tables.read(RAW_RECEIPTS).limit(0)
    assert (
        brand_month_summary_refresh(spark, initial_tables, output_dir)
        .filter("scan_month = 202401")
        .count()
        == 1
    )
    upsert_fact_receipt(spark, moved_receipt, moved_receipt)
    replace_receipt_items(spark, moved_receipt, moved_receipt)
    refreshed = brand_month_summary_refresh(spark, moved_receipt, output_dir)
    assert sorted(collect_tuples(refreshed)) == [
        (202402, "old", 1, 0, 0),
        (202403, "new", 1, 0, 0),
    ]


def test_summary_refresh_rewrites_only_affected_months(
    spark, moved_receipt, output_dir, stop_at
):
    folder = moved_receipt
    expected = [(202402, "old", 1, 0, 0), (202403, "new", 1, 0, 0)]
    assert (
        sorted(collect_tuples(brand_month_summary_refresh(spark, folder, output_dir)))
        == expected
    )
    with stop_at("brand_month_summary"):
        brand_month_summary_refresh(spark, folder, output_dir)
    assert (
        sorted(collect_tuples(brand_month_summary_refresh(spark, folder, output_dir)))
        == expected
    )
    output = Editions(spark, output_dir)
    assert len(list(output.holding("brand_month_summary"))) == 1
    rewritten = output.read_appended("brand_month_summary.changes", "scan_month int")
    assert set(collect_tuples(rewritten)) == {(202401,), (202403,)}


def test_reports_with_different_as_of_times_do_not_overwrite_each_other(
    spark, source, output_dir
):
    def run_report(status: str, day: int) -> None:
        business_report(
            spark,
            source(fact_receipt=[{"receipt_status": status}]),
            output_dir,
            datetime(2024, 1, day),
        )

    run_report("ACCEPTED", day=1)
    run_report("ACCEPTED", day=2)
    run_report("REJECTED", day=2)
    for day, status in {1: "ACCEPTED", 2: "REJECTED"}.items():
        report = Editions(spark, f"{output_dir}/as_of=2024010{day}T000000").read(
            "report"
        )
        assert collect_tuples(report, "subject") == [(status,), (status,)]
