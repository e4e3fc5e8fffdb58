"""Tests for incremental merges, post-merge vacuum, key repair and user history."""

import shutil
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest

from tests.support import naive_loads as naive
from tests.support.tables import (
    assert_files_sorted,
    assert_same_rows,
    make_export_rows,
    select_columns,
    collect_dicts,
    collect_tuples,
)
from tillroll import Editions, Tables
from tillroll.plans import key_repair
from tillroll.plans.maintenance import (
    maintain_warehouse,
    superseded_tables,
    warehouse_vacuum,
)
from tillroll.plans.refresh import refresh_and_rank_brands
from tillroll.plans.user_history import TRACKED_COLUMNS, dim_user_history
from tillroll.schema import AMOUNT_COLUMNS, FACTS, WAREHOUSE


def nulls_first(values) -> list[tuple]:
    return [(value is not None, value) for value in values]


def compute_statistics(tables: dict[str, list[dict]]) -> list[tuple]:
    rows = []
    for fact in FACTS:
        for column in fact.layout:
            counts = Counter(row[column] for row in tables[fact.name])
            row_count = counts.total()
            null_count = counts.pop(None, 0)
            bounds = (str(min(counts)), str(max(counts))) if counts else (None, None)
            rows.append(
                (
                    fact.name,
                    column,
                    row_count,
                    null_count,
                    max(counts.values(), default=0),
                    *bounds,
                )
            )
    return sorted(rows)


def test_vacuum_reports_statistics_for_merged_facts(spark, dataset):
    assert sorted(
        collect_tuples(warehouse_vacuum(spark, dataset.folder))
    ) == compute_statistics(naive.merged_tables(dataset))


def test_incremental_refresh_writes_only_changed_keys_and_maintenance_compacts_them(
    spark, settings, messy, source, output_dir, stop_at
):
    def assert_facts_are_current() -> None:
        for fact in FACTS:
            assert_same_rows(Tables(spark, output_dir).read(fact), expected[fact.name])

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    receipt_with_item = (
        '{"_id":{"$oid":"r1"},"rewardsReceiptItemList":[{"brandId":"b"}]}'
    )
    lines = make_export_rows("r.json", receipt_with_item, '{"_id":{"$oid":"r2"}}')
    updates = {
        "fact_receipt": naive.receipts(lines),
        "fact_receipt_item": naive.items(lines),
    }
    expected = {
        fact.name: [
            row
            for row in naive.merged_tables(messy)[fact.name]
            if row["receipt_id"] not in ("r1", "r2")
        ]
        + select_columns(updates[fact.name], *fact.columns)
        for fact in FACTS
    }
    output = Editions(spark, output_dir)
    refresh_and_rank_brands(spark, messy.folder, output_dir)
    refresh_and_rank_brands(spark, source(raw_receipts=lines), output_dir)
    for fact in FACTS:
        (base_edition,) = output.holding(fact.name)
        assert_files_sorted(base_edition, fact)
        assert set(
            collect_tuples(output.read(f"{fact.name}.changes"), "receipt_id")
        ) == {("r1",), ("r2",)}
    with pytest.raises(ValueError, match="updated by key"):
        output.read("fact_receipt")
    with stop_at("fact_receipt_item"):
        maintain_warehouse(spark, output_dir)
    assert_facts_are_current()
    assert "fact_receipt" not in dict(
        collect_tuples(superseded_tables(spark, output_dir), "table_name", "path")
    )

    assert sorted(
        collect_tuples(maintain_warehouse(spark, output_dir))
    ) == compute_statistics(expected)
    assert "fact_receipt" not in dict(
        collect_tuples(
            superseded_tables(spark, output_dir, keep=2), "table_name", "path"
        )
    )
    for (path,) in collect_tuples(superseded_tables(spark, output_dir), "path"):
        assert Path(path).is_relative_to(output_dir)
        shutil.rmtree(path)
    assert_facts_are_current()
    for fact in FACTS:
        (compacted_edition,) = output.holding(fact.name)
        assert_files_sorted(compacted_edition, fact)
        assert not list(output.holding(f"{fact.name}.changes"))


def test_key_repair_keeps_most_complete_rows_and_adds_missing_parents(
    spark, dataset, output_dir
):
    def completeness_key(row: dict) -> tuple:
        return -list(row.values()).count(None), nulls_first(row.values())

    deduplicated = {}
    for table in WAREHOUSE:
        dedup_columns = table.key if len(table.key) == 1 else table.columns
        rows = sorted(
            (row for row in dataset.rows(table.name) if row[table.key[0]] is not None),
            key=completeness_key,
        )
        deduplicated[table] = list(
            {
                tuple(row[column] for column in dedup_columns): row for row in rows
            }.values()
        )
    report_df = key_repair.warehouse_key_repair(spark, dataset.folder, output_dir)
    metrics_by_table = {name: metrics for name, *metrics in collect_tuples(report_df)}
    for table in WAREHOUSE:
        references = [
            (child, name)
            for child in WAREHOUSE
            for name, parent in child.foreign_keys.items()
            if parent is table
        ]
        referenced_keys = {
            row[name] for child, name in references for row in deduplicated[child]
        }
        missing_keys = (
            referenced_keys
            - {None}
            - {row[table.key[0]] for row in deduplicated[table]}
        )
        rows = deduplicated[table] + [
            dict.fromkeys(table.columns) | {table.key[0]: value}
            for value in missing_keys
        ]
        assert_same_rows(Tables(spark, output_dir).read(table), rows)
        rows_read = len(dataset.rows(table.name))
        null_count = sum(-completeness_key(row)[0] for row in rows)
        amounts = [
            amount
            for row in rows
            if (amount := row.get(AMOUNT_COLUMNS.get(table.name))) is not None
        ]
        rows_removed = rows_read - len(deduplicated[table])
        assert metrics_by_table[table.name] == [
            rows_read,
            rows_removed,
            len(missing_keys),
            len(rows),
            null_count,
            sum(amounts) if amounts else None,
        ]
        removals = collect_dicts(
            Editions(spark, output_dir).read(f"{table.name}_removed")
        )
        assert sum(row["copies"] for row in removals) == rows_removed


def test_key_repair_shuffles_valid_rows_only_for_clustering(
    shuffled_by, wordy_warehouse
):
    source_dir, text_bytes = wordy_warehouse
    report, shuffle_bytes = shuffled_by(key_repair.warehouse_key_repair, source_dir)
    assert {row.table_name: row[1:5] for row in report}["fact_receipt_item"] == (
        1010,
        10,
        0,
        1000,
    )
    assert 0 < shuffle_bytes < 1.3 * text_bytes


def test_key_repair_scans_input_once_per_step(spark, messy):
    """Growing tables are scanned to find duplicates, compare them, collect IDs, sample range bounds and sort."""
    rows_read = {table: spark.sparkContext.accumulator(0) for table in WAREHOUSE}

    def read_with_row_counter(table):
        accumulator = rows_read[table]

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return (
            Tables(spark, messy.folder).read(table).mapInArrow(count_rows, table.schema)
        )

    key_repair.warehouse_key_repair(
        spark, {table.name: read_with_row_counter(table) for table in WAREHOUSE}
    ).collect()
    scan_counts = {
        table.name: accumulator.value / len(messy.rows(table.name))
        for table, accumulator in rows_read.items()
    }
    assert max(scan_counts.values()) <= 5
    assert (
        scan_counts["dim_cpg"]
        == scan_counts["dim_brand"]
        == scan_counts["dim_date"]
        == 1
    )


def test_key_repair_does_not_add_parents_for_removed_rows(spark, source, output_dir):
    most_complete = {
        "receipt_id": "r",
        "user_id": "kept",
        "scan_date_id": -1,
        "finish_date_id": -1,
    }
    less_complete = {"receipt_id": "r", "user_id": "beaten", "scan_date_id": 2}
    null_key_row = {"user_id": "no receipt", "scan_date_id": 3}
    orphan = {"receipt_id": "", "brand_id": "r"}
    source_dir = source(
        dim_brand=[
            {"brand_id": "b", "cpg_id": "-1", "name": ""},
            {"brand_id": "b", "cpg_id": "beaten"},
            {},
        ],
        fact_receipt=[
            *[most_complete] * 2,
            *[less_complete] * 3,
            *[null_key_row] * 2,
            {},
        ],
        fact_receipt_item=[
            orphan,
            orphan,
            {"receipt_id": "r", "brand_id": "b"},
            {"brand_id": "no receipt"},
            {},
        ],
    )
    report_df = key_repair.warehouse_key_repair(spark, source_dir, output_dir)
    assert sorted(
        collect_tuples(
            report_df, "table_name", "rows_read", "rows_removed", "rows_added"
        )
    ) == [
        ("dim_brand", 3, 2, 1),
        ("dim_cpg", 0, 0, 1),
        ("dim_date", 0, 0, 1),
        ("dim_user", 0, 0, 1),
        ("fact_receipt", 8, 7, 1),
        ("fact_receipt_item", 5, 3, 0),
    ]
    output = Editions(spark, output_dir)
    ids = [
        sorted(row[table.key[0]] for row in collect_dicts(output.read(table.name)))
        for table in WAREHOUSE
    ]
    assert ids == [["kept"], ["-1"], ["b", "r"], [-1], ["", "r"], ["", "r"]]
    assert sorted(
        collect_tuples(
            output.read("fact_receipt_removed"), "reason", "copies", "user_id"
        )
    ) == [
        ("null_key", 1, None),
        ("null_key", 2, "no receipt"),
        ("repeated_key", 3, "beaten"),
        ("repeated_row", 1, "kept"),
    ]


def test_key_repair_does_not_publish_when_orphans_remain(
    spark, source, output_dir, monkeypatch
):
    monkeypatch.setattr(key_repair, "_placeholders", lambda parent, deduplicated: [])
    with pytest.raises(key_repair.RepairError):
        key_repair.warehouse_key_repair(
            spark, source(dim_brand=[{"brand_id": "b", "cpg_id": "c"}]), output_dir
        )
    assert not list(Editions(spark, output_dir).newest_first())


def test_user_history_matches_naive_scd2_implementation(spark, dataset):
    stored = sorted(
        dataset.rows("dim_user"),
        key=lambda row: nulls_first(row[column] for column in TRACKED_COLUMNS),
    )
    lines = sorted(
        dataset.rows("raw_users"), key=lambda row: (row["file_path"], row["line_no"])
    )
    exported = [row for line in lines for row in naive.users([line])]
    snapshots = {
        (row["user_id"], row["last_login"]): row
        for row in stored + exported
        if row["user_id"] is not None
    }
    expected = []
    for user, logins in groupby(
        sorted(snapshots, key=nulls_first), key=lambda key: key[0]
    ):
        runs = groupby(
            logins,
            key=lambda key: [snapshots[key][column] for column in TRACKED_COLUMNS],
        )
        versions = [(*tracked, next(run)[1]) for tracked, run in runs]
        end_times = [*(version[-1] for version in versions[1:]), None]
        expected += [
            (user, n, *version, end, end is None)
            for n, (version, end) in enumerate(zip(versions, end_times), 1)
        ]
    assert sorted(collect_tuples(dim_user_history(spark, dataset.folder))) == expected
