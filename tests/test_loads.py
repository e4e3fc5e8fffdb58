"""Test export loads and merges against a naive record-by-record implementation."""

import shutil
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import naive_loads as naive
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
from tillroll.exports.changes import (
    export_update_frequency,
    export_warehouse_reconciliation,
)
from tillroll.exports.readiness import export_scan_lateness, export_unknown_ids
from tillroll.plans import loads, merges
from tillroll.plans.refresh import refresh_and_rank_brands
from tillroll.plans.star_load import find_export_paths, load_star_from_json
from tillroll.schema import (
    DIM_BRAND,
    DIM_USER,
    FACT_RECEIPT,
    FACT_RECEIPT_ITEM,
    WAREHOUSE,
)
from tillroll.sql_definitions import get_sql_definitions

LOADS = {
    "dim_user": (loads.load_dim_user, "raw_users", naive.users),
    "dim_brand": (loads.load_dim_brand, "raw_brands", naive.brands),
    "dim_cpg": (loads.load_dim_cpg, "raw_brands", naive.cpgs),
    "fact_receipt": (loads.load_fact_receipt, "raw_receipts", naive.receipts),
    "fact_receipt_item": (loads.load_fact_receipt_item, "raw_receipts", naive.items),
}


def group_by_key(rows: list[dict], key: str) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def naive_upsert(
    existing: list[dict], incoming: list[dict], key: str, get_action
) -> list[dict]:
    """Upsert ``incoming`` into ``existing`` by key, tagging each row with its merge action.

    ``get_action`` takes an incoming row and the existing rows with the same key, and returns
    the action, or None to skip the row.
    """
    existing_by_key = group_by_key(existing, key)
    upserted = {}
    for row in incoming:
        if action := (
            get_action(row, existing_by_key[row[key]])
            if existing_by_key[row[key]]
            else "inserted"
        ):
            upserted[row[key]] = row | {"action": action}
    return [
        *upserted.values(),
        *(row | {"action": "kept"} for row in existing if row[key] not in upserted),
    ]


@pytest.mark.parametrize("table", LOADS)
def test_load_matches_naive_implementation(spark, dataset, output_dir, table):
    load, raw_table, naive_load = LOADS[table]
    lines = dataset.rows(raw_table)
    assert_same_rows(load(spark, dataset.folder, output_dir), naive_load(lines))
    (table_def,) = (candidate for candidate in WAREHOUSE if candidate.name == table)
    assert_files_sorted(next(Editions(spark, output_dir).newest_first()), table_def)
    if table in ("dim_user", "dim_brand", "fact_receipt"):
        quarantine_df = Editions(spark, output_dir).read(f"{raw_table}_quarantine")
        assert_same_rows(
            quarantine_df.filter("reason IS NOT NULL").drop("reason"),
            naive.rejected_lines(lines),
        )


def test_upsert_dim_user_ignores_stale_records(spark, dataset):
    def get_action(row, existing_rows):
        logins = [
            existing["last_login"]
            for existing in existing_rows
            if existing["last_login"]
        ]
        is_stale = logins and (
            row["last_login"] is None or row["last_login"] < max(logins)
        )
        return None if is_stale else "updated"

    expected = naive_upsert(
        dataset.rows("dim_user"),
        naive.users(dataset.rows("raw_users")),
        "user_id",
        get_action,
    )
    assert_same_rows(merges.upsert_dim_user(spark, dataset.folder), expected)


def test_upsert_dim_brand_distinguishes_updated_from_unchanged_rows(spark, dataset):
    def get_action(row, existing_rows):
        return (
            "unchanged"
            if all(existing == row for existing in existing_rows)
            else "updated"
        )

    expected = naive_upsert(
        dataset.rows("dim_brand"),
        naive.brands(dataset.rows("raw_brands")),
        "brand_id",
        get_action,
    )
    assert_same_rows(merges.upsert_dim_brand(spark, dataset.folder), expected)


def test_upsert_fact_receipt_replaces_all_rows_with_matching_id(spark, dataset):
    incoming = naive.receipts(dataset.rows("raw_receipts"))
    expected = naive_upsert(
        dataset.rows("fact_receipt"),
        incoming,
        "receipt_id",
        lambda row, existing_rows: "updated",
    )
    assert_same_rows(merges.upsert_fact_receipt(spark, dataset.folder), expected)


def test_replace_receipt_items(spark, dataset, output_dir):
    merged = naive.merged_tables(dataset)["fact_receipt_item"]
    before = group_by_key(dataset.rows("fact_receipt_item"), "receipt_id")
    after = group_by_key(merged, "receipt_id")
    exported_ids = {
        row["receipt_id"] for row in naive.receipts(dataset.rows("raw_receipts"))
    }
    expected = [
        {
            "receipt_id": receipt_id,
            "replaced": receipt_id in exported_ids,
            "items_before": len(before[receipt_id]),
            "items_after": len(after[receipt_id]),
            "total_after": naive.items_total(after[receipt_id]),
        }
        for receipt_id in before.keys() | exported_ids
    ]
    assert_same_rows(
        merges.replace_receipt_items(spark, dataset.folder, output_dir), expected
    )
    assert_same_rows(Tables(spark, output_dir).items, merged)


@pytest.mark.parametrize(
    ("merge", "table"),
    [
        (merges.upsert_dim_user, DIM_USER),
        (merges.upsert_dim_brand, DIM_BRAND),
        (merges.upsert_fact_receipt, FACT_RECEIPT),
        (merges.replace_receipt_items, FACT_RECEIPT_ITEM),
    ],
)
def test_in_place_merge_is_atomic_and_idempotent(
    spark, messy, output_dir, stop_at, merge, table
):
    warehouse_dir = shutil.copytree(messy.folder, output_dir)
    with stop_at(table.name):
        merge(spark, warehouse_dir, warehouse_dir)
    assert_same_rows(Tables(spark, warehouse_dir).read(table), messy.rows(table.name))

    merge(spark, warehouse_dir, warehouse_dir)
    first_merge_rows = collect_dicts(Tables(spark, warehouse_dir).read(table))
    merge(spark, warehouse_dir, warehouse_dir)
    assert len(first_merge_rows) != len(messy.rows(table.name))
    assert_same_rows(Tables(spark, warehouse_dir).read(table), first_merge_rows)
    assert Dataset(warehouse_dir).rows(table.name) == messy.rows(table.name)


def test_reconciliation_reports_changed_columns(spark, dataset):
    existing_by_id = group_by_key(dataset.rows("fact_receipt"), "receipt_id")
    expected = []
    for row in naive.receipts(dataset.rows("raw_receipts")):
        existing_rows = existing_by_id[row["receipt_id"]]
        changed_columns = sorted(
            column
            for column in row
            if any(existing[column] != row[column] for existing in existing_rows)
        )
        outcome = "changed" if changed_columns else "same" if existing_rows else "new"
        expected.append(
            (row["receipt_id"], outcome, len(existing_rows), changed_columns)
        )
    assert sorted(
        collect_tuples(export_warehouse_reconciliation(spark, dataset.folder))
    ) == sorted(expected)


def test_update_frequency_matches_naive_implementation(spark, dataset):
    known_ids = {row["receipt_id"] for row in dataset.rows("fact_receipt")}
    seen_lines = set()
    counts_by_file = defaultdict(Counter)
    for row in sorted(
        dataset.rows("raw_receipts"), key=lambda row: (row["file_path"], row["line_no"])
    ):
        receipt_id = naive.record_id(row["line"])
        change_type = (
            "resent"
            if row["line"] in seen_lines
            else "updated" if receipt_id in known_ids else "new"
        )
        counts_by_file[row["file_path"]][
            "skipped" if receipt_id is None else change_type
        ] += 1
        known_ids.add(receipt_id)
        seen_lines.add(row["line"])
    expected = [
        {"file_path": path}
        | {
            f"{kind}_count": counts[kind]
            for kind in ("new", "updated", "resent", "skipped")
        }
        for path, counts in counts_by_file.items()
    ]
    assert_same_rows(export_update_frequency(spark, dataset.folder), expected)


def test_unknown_ids_reports_keys_missing_from_warehouse_and_exports(spark, dataset):
    known_keys = {
        ("user", row["user_id"])
        for row in dataset.rows("dim_user") + naive.users(dataset.rows("raw_users"))
    }
    brands = dataset.rows("dim_brand") + naive.brands(dataset.rows("raw_brands"))
    known_keys |= {("brand", row["brand_id"]) for row in brands} | {
        ("user", None),
        ("brand", None),
    }
    paths_by_key = defaultdict(list)
    for row in naive.receipt_versions(dataset.rows("raw_receipts")):
        for foreign_key in {
            ("user", row["user_id"]),
            *(("brand", item["brand_id"]) for item in row["items"]),
        } - known_keys:
            paths_by_key[foreign_key].append(row["file_path"])
    expected = [
        (*foreign_key, len(paths), min(paths))
        for foreign_key, paths in paths_by_key.items()
    ]
    assert sorted(collect_tuples(export_unknown_ids(spark, dataset.folder))) == sorted(
        expected
    )


def test_scan_lateness_matches_exact_percentiles_per_file(spark, dataset):
    landed_at_by_file = {
        row["file_path"]: row["landed_at"] for row in dataset.rows("export_files")
    }
    lags_by_file = defaultdict(list)
    for row in naive.receipt_versions(dataset.rows("raw_receipts")):
        if row["scanned_at"] and landed_at_by_file.get(row["file_path"]):
            lags_by_file[row["file_path"]].append(
                (
                    landed_at_by_file[row["file_path"]].date()
                    - row["scanned_at"].date()
                ).days
            )
    expected = [
        (
            path,
            len(lags),
            *(
                sorted(lags)[(len(lags) * percentile + 99) // 100 - 1]
                for percentile in (50, 99, 100)
            ),
        )
        for path, lags in lags_by_file.items()
    ]
    assert sorted(
        collect_tuples(export_scan_lateness(spark, dataset.folder))
    ) == sorted(expected)


def test_refresh_ranks_brands_from_merged_tables(spark, dataset, source, output_dir):
    merged = naive.merged_tables(dataset)
    december_sql = (
        get_sql_definitions()["brand_rank_change"]
        .replace("20241101", "20241201")
        .replace("20241001", "20241101")
    )
    expected = Dataset(source(**merged, dim_date=dataset.rows("dim_date"))).sql(
        december_sql
    )
    assert (
        collect_dicts(refresh_and_rank_brands(spark, dataset.folder, output_dir))
        == expected
    )
    for table, rows in merged.items():
        assert_same_rows(Editions(spark, output_dir).read(table), rows)


def test_refresh_reports_only_after_all_merges_and_resumes(
    spark, messy, output_dir, stop_at
):
    def get_published_labels() -> list[str]:
        return [edition.label for edition in Editions(spark, output_dir).newest_first()]

    with stop_at("fact_receipt_item"):
        refresh_and_rank_brands(spark, messy.folder, output_dir, run_id="night")
    assert get_published_labels() == []
    with stop_at("brand_rank_change"):
        refresh_and_rank_brands(spark, messy.folder, output_dir, run_id="night")
    refresh_and_rank_brands(spark, messy.folder, output_dir, run_id="night")
    assert get_published_labels() == ["report", "merge-night"]
    merges.upsert_dim_user(spark, messy.folder, output_dir)
    for raw_table in ("raw_brands", "raw_receipts", "raw_users"):
        quarantine_df = (
            Editions(spark, output_dir).read(f"{raw_table}_quarantine").drop("reason")
        )
        assert_same_rows(quarantine_df, naive.rejected_lines(messy.rows(raw_table)))


def test_star_load_resumes_and_matches_individual_table_loads(
    spark, sample, tmp_path, output_dir, stop_at
):
    lines = sample.rows("raw_users", "raw_brands", "raw_receipts")
    for path, rows in group_by_key(
        sorted(lines, key=lambda row: row["line_no"]), "file_path"
    ).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("".join(f"{row['line']}\n" for row in rows))
    input_dir = str(tmp_path / "exports")
    with stop_at("fact_receipt"):
        load_star_from_json(spark, input_dir, output_dir, run_id="first")
    assert not list(Editions(spark, output_dir).newest_first())

    totals = {
        name: metrics
        for name, *metrics in collect_tuples(
            load_star_from_json(spark, input_dir, output_dir, "first")
        )
    }
    assert len(list(Path(output_dir, "_staging").iterdir())) == 1
    editions = Editions(spark, output_dir)
    amount_columns = {"fact_receipt": "total_spent", "fact_receipt_item": "final_price"}
    for table, (_, raw_table, naive_load) in LOADS.items():
        rows = naive_load(sample.rows(raw_table))
        assert_same_rows(editions.read(table), rows)
        assert totals[table] == [
            len(rows),
            amount_columns.get(table)
            and sum(row[amount_columns[table]] or 0 for row in rows),
        ]
    for table in WAREHOUSE:
        assert_files_sorted(next(editions.newest_first()), table)
    assert_same_rows(
        editions.read("quarantine").select("line"),
        select_columns(naive.rejected_lines(lines), "line"),
    )


def test_star_load_dim_date_covers_only_referenced_years_in_full(
    spark, tmp_path, output_dir
):
    (tmp_path / "in").mkdir()
    date_fields = (
        '"purchaseDate":{"$date":-62135596800000},"dateScanned":{"$date":1720000000000}'
    )
    (tmp_path / "in" / "receipts.json").write_text(
        f'{{"_id":{{"$oid":"r"}},{date_fields}}}'
    )
    totals_df = load_star_from_json(spark, str(tmp_path / "in"), output_dir)
    assert {name: count for name, count, _ in collect_tuples(totals_df) if count} == {
        "fact_receipt": 1,
        "dim_date": 365 + 366,
    }
    assert totals_df.count() == 7
    date_rows = collect_tuples(Tables(spark, output_dir).calendar.orderBy("date_id"))
    assert date_rows[0] == (10101, date(1, 1, 1), 1, 1, 1, 1, 2, False)
    assert date_rows[-3] == (20241229, date(2024, 12, 29), 2024, 12, 29, 4, 1, True)


def test_star_load_rejects_file_with_unknown_entity(spark, tmp_path):
    (tmp_path / "shops.json").write_text("{}")
    with pytest.raises(ValueError, match="shops.json"):
        find_export_paths(spark, str(tmp_path))


def test_user_deduplication_keeps_whole_record_with_latest_login_regardless_of_arrival_order(
    spark, source
):
    newer = '{"_id":{"$oid":"u"},"lastLogin":{"$date":2000},"active":"true"}'
    older = '{"_id":{"$oid":"u"},"lastLogin":{"$date":1000},"active":true,"state":"CA"}'
    users_df = loads.load_dim_user(
        spark, source(raw_users=make_export_rows("users.json", newer, older))
    )
    assert collect_tuples(users_df, "last_login", "active", "state") == [
        (datetime(1970, 1, 1, 0, 0, 2), None, None)
    ]
