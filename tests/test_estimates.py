"""Test the error bounds of approximate aggregations, and that samples are exactly sized and unbiased."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from math import ceil, sqrt

from tests.support.tables import (
    assert_same_rows,
    add_missing_columns,
    collect_dicts,
    collect_tuples,
)
from tillroll.analytics import estimates
from tillroll.quality.audits import warehouse_column_profile
from tillroll.quality.sampling import receipt_audit_sample
from tillroll.schema import FACT_RECEIPT, FACT_RECEIPT_ITEM


def test_column_profile(spark, dataset):
    profile = collect_tuples(warehouse_column_profile(spark, dataset.folder))
    assert len({(table, column) for table, column, *_ in profile}) == len(profile) == 51
    for table, column, row_count, null_count, estimate in profile:
        (exact,) = dataset.sql(
            f"SELECT count(*) n, count({column}) filled, count(DISTINCT {column}) d FROM {table}"
        )
        assert (row_count, row_count - null_count, estimate == 0) == (
            exact["n"],
            exact["filled"],
            exact["d"] == 0,
        )
        assert abs(estimate - exact["d"]) <= max(2, 0.05 * exact["d"])


def test_brand_reach(spark, dataset):
    exact = dataset.sql("""
        SELECT brand_id, scan_date_id // 100 AS scan_month, count(DISTINCT user_id) AS users
        FROM fact_receipt JOIN fact_receipt_item USING (receipt_id)
        WHERE user_id IS NOT NULL AND brand_id IS NOT NULL
          AND scan_date_id >= 10000000 AND try_strptime(scan_date_id::VARCHAR, '%Y%m%d') IS NOT NULL
        GROUP BY brand_id, ROLLUP (scan_month)
    """)
    expected = {(row["brand_id"], row["scan_month"]): row["users"] for row in exact}
    actual = {
        (brand, month): n
        for brand, month, n in collect_tuples(
            estimates.approx_brand_reach(spark, dataset.folder)
        )
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] >= 1 and abs(actual[key] - count) <= max(1, 0.05 * count)
        for key, count in expected.items()
    )


def assert_quantiles_are_close(result_df, receipts: list[dict]) -> None:
    totals = defaultdict(list)
    for row in receipts:
        if row["total_spent"] is not None:
            totals[row["receipt_status"]].append(row["total_spent"])
    rows = collect_tuples(result_df)
    assert {status: count for status, count, *_ in rows} == {
        status: len(totals[status]) for status in totals
    }
    for status, count, *quantiles in rows:
        sorted_totals = sorted(totals[status])
        assert quantiles == sorted(quantiles)
        for probability, value in zip(
            estimates.SPEND_QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = bisect_left(sorted_totals, value) + 1
            max_rank = bisect_right(sorted_totals, value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_spend_quantiles(spark, dataset):
    assert_quantiles_are_close(
        estimates.approx_spend_quantiles(spark, dataset.folder),
        dataset.rows("fact_receipt"),
    )


def test_spend_quantiles_when_input_exceeds_sketch_capacity(spark):
    receipts_df = spark.range(600_000, numPartitions=12).selectExpr(
        "'ACCEPTED' AS receipt_status",
        "cast(pmod(hash(id), 9999999) / 100 AS decimal(10,2)) AS total_spent",
    )
    result_df = estimates.approx_spend_quantiles(
        spark, {"fact_receipt": add_missing_columns(receipts_df, FACT_RECEIPT)}
    )
    assert_quantiles_are_close(result_df, collect_dicts(receipts_df))


def assert_frequent_barcodes_are_close(result_df, items: list[dict]) -> None:
    counts = Counter(row["barcode"] for row in items if row["barcode"] is not None)
    total = counts.total()
    rows = collect_tuples(result_df)
    assert {barcode for barcode, count in counts.items() if count >= 0.001 * total} <= {
        barcode for barcode, *_ in rows
    }
    for barcode, estimate, total_items in rows:
        assert total_items == total
        assert counts[barcode] >= 0.0005 * total >= abs(estimate - counts[barcode])


def test_frequent_barcodes(spark, dataset):
    result_df = estimates.approx_frequent_barcodes(spark, dataset.folder)
    assert_frequent_barcodes_are_close(result_df, dataset.rows("fact_receipt_item"))


def test_frequent_barcodes_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(500_000, numPartitions=5).selectExpr(
        "string(if(id % 1000 < 50, id % 1000, -id)) AS barcode"
    )
    result_df = estimates.approx_frequent_barcodes(
        spark, {"fact_receipt_item": add_missing_columns(items_df, FACT_RECEIPT_ITEM)}
    )
    assert_frequent_barcodes_are_close(result_df, collect_dicts(items_df))


def test_audit_sample_has_exact_sizes_and_no_bias_by_id(spark, dataset):
    strata = defaultdict(set)
    for row in dataset.rows("fact_receipt"):
        if row["receipt_id"] is not None:
            strata[row["receipt_status"]].add(row["receipt_id"])
    sampled_rows = collect_dicts(receipt_audit_sample(spark, dataset.folder))
    assert {row["receipt_status"] for row in sampled_rows} == strata.keys()
    for status, stratum_ids in strata.items():
        stratum_sample = [
            row for row in sampled_rows if row["receipt_status"] == status
        ]
        sampled_ids = {row["receipt_id"] for row in stratum_sample}
        assert sorted(row["draw_no"] for row in stratum_sample) == list(
            range(1, ceil(len(stratum_ids) / 100) + 1)
        )
        assert {row["stratum_size"] for row in stratum_sample} == {len(stratum_ids)}
        assert len(sampled_ids & stratum_ids) == len(stratum_sample)
        lower_half = sorted(stratum_ids)[: len(stratum_ids) // 2]
        assert abs(
            len(sampled_ids.intersection(lower_half)) / len(stratum_sample) - 0.5
        ) <= 2 / sqrt(len(stratum_sample))


def test_audit_sample_depends_on_seed_but_not_on_row_order(spark, sample, source):
    baseline = collect_dicts(receipt_audit_sample(spark, sample.folder, seed=5))
    reordered_folder = source(fact_receipt=sample.rows("fact_receipt")[::-1] * 2)
    assert_same_rows(receipt_audit_sample(spark, reordered_folder, seed=5), baseline)
    reseeded = collect_dicts(receipt_audit_sample(spark, sample.folder, seed=6))
    assert (
        len(
            {row["receipt_id"] for row in baseline}
            & {row["receipt_id"] for row in reseeded}
        )
        < len(baseline) / 10
    )
