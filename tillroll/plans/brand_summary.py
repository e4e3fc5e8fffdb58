"""A summary table of receipts, quantity and spend per month and brand, refreshed incrementally from new exports."""

from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, pmod, xxhash64

from tillroll.analytics.grains import receipt_brands, distinct_scan_months
from tillroll.concurrency import run_concurrently
from tillroll.exports import staging
from tillroll.functions.money import money_sum_or_zero
from tillroll.operators.joins import in_key_range, lookup
from tillroll.operators.key_filter import KeyFilter
from tillroll.operators.rows import union_all
from tillroll.plans.merges import exported_ids
from tillroll.schema import RAW_RECEIPTS
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables

# Approximate item row count above which a receipt id is treated as a hot key. Doesn't affect results.
HOT_RECEIPT_ITEMS = 10_000

# Hot keys are detected by counting items in this many hash buckets, regardless of the number of ids.
ID_BUCKETS = 4096

# Keyed by month, so an update replaces whole months.
BRAND_MONTH_SUMMARY = KeyedTable(
    "brand_month_summary",
    "scan_month int, brand_id string, receipt_count bigint, quantity bigint, total_spend decimal(38,2)",
    key=("scan_month",),
    visible="brand_id IS NOT NULL",
)

# Tracks the months each receipt is counted in, since merging a revision overwrites them in the fact tables.
COUNTED_MONTHS = KeyedTable(
    "counted_months",
    "receipt_id string, scan_month int",
    ("receipt_id",),
    ("receipt_id",),
)

# Reference definition of the summary in DuckDB SQL. Tests run it against the merged fact tables.
BRAND_MONTH_SUMMARY_SQL = """
SELECT scan_month, brand_id, count(DISTINCT receipt_id) AS receipt_count,
       coalesce(sum(quantity_purchased), 0) AS quantity,
       coalesce(sum(final_price::DECIMAL(28,2) * quantity_purchased), 0) AS total_spend
FROM (
    SELECT DISTINCT receipt_id, scan_date_id // 100 AS scan_month
    FROM fact_receipt
    WHERE scan_date_id >= 10000000 AND try_strptime(scan_date_id::VARCHAR, '%Y%m%d') IS NOT NULL
)
JOIN fact_receipt_item USING (receipt_id)
WHERE brand_id IS NOT NULL
GROUP BY ALL
"""


def brand_month_summary_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Refresh the monthly brand summary to match the fact tables as they will be after merging the exports.

    The summary is built from the warehouse on the first run, or if ``rebuild`` is set. A refresh then rewrites
    only the previous and current scan months of the exported receipts. It recomputes those months rather than
    applying deltas, so it is idempotent and can run before or after the exports are merged.
    """
    tables = Tables(spark, source)
    output = Editions(spark, output_dir)
    is_hot = None
    if rebuild or not BRAND_MONTH_SUMMARY.exists(output):
        is_hot = _is_hot_receipt(tables.items)
        with output.publish("build") as edition:
            COUNTED_MONTHS.replace(
                edition, distinct_scan_months(tables.receipts, "receipt_id")
            )
            BRAND_MONTH_SUMMARY.replace(
                edition,
                _summarize(is_hot, (edition.read(COUNTED_MONTHS.name), tables.items)),
            )
    with output.publish("refresh") as edition:
        _refresh(tables, output, edition, is_hot)
    return BRAND_MONTH_SUMMARY.read(output)


def _is_hot_receipt(items: DataFrame) -> Column:
    """Build a predicate for receipt ids that are hot keys in ``items`` or share a hash bucket with one."""
    bucket = pmod(xxhash64("receipt_id"), ID_BUCKETS)
    sizes = dict(
        items.filter("receipt_id IS NOT NULL").groupBy(bucket).count().collect()
    )
    median_size = median(sizes.get(bucket_id, 0) for bucket_id in range(ID_BUCKETS))
    return bucket.isin(
        [
            bucket_id
            for bucket_id, size in sizes.items()
            if size > median_size + HOT_RECEIPT_ITEMS
        ]
    )


def _summarize(
    is_hot: Column, *months_and_items: tuple[DataFrame, DataFrame]
) -> DataFrame:
    """Aggregate disjoint sets of receipts by month and brand. Each set is a (scan months, items) pair."""
    return (
        union_all(
            _aggregate_monthly_brands(months, items, is_hot)
            for months, items in months_and_items
        )
        .groupBy("scan_month", "brand_id")
        .agg(
            count("*").alias("receipt_count"),
            expr("coalesce(sum(quantity), 0) AS quantity"),
            money_sum_or_zero("spend").alias("total_spend"),
        )
    )


def _aggregate_monthly_brands(
    months: DataFrame, items: DataFrame, is_hot: Column
) -> DataFrame:
    """Aggregate items with ``receipt_brands`` and join the result to each scan month of the receipt.

    The aggregation and the join share one shuffle by receipt id. Only items with hot keys are pre-aggregated.
    """
    items = items.filter("receipt_id IS NOT NULL")
    hot_totals = lookup(
        receipt_brands(items.filter(is_hot)), months.filter(is_hot), "receipt_id"
    )
    other_totals = lookup(
        receipt_brands(items.filter(~is_hot), by_receipt=True), months, "receipt_id"
    )
    return union_all([hot_totals, other_totals])


def _refresh(
    tables: Tables, output: Editions, edition: Edition, is_hot: Column | None
) -> None:
    """Recompute the months affected by the exported receipts.

    ``is_hot`` identifies hot keys in the stored items, if already known. An exported receipt is a single line,
    so it fits in one task.
    """
    item_columns = ("brand_id", "final_price", "quantity_purchased")
    staged = materialize(
        staging.stage_receipts(tables.export_lines(RAW_RECEIPTS), item_columns)
    )
    staged_ids = exported_ids(staged)
    staged_months = distinct_scan_months(staged, "receipt_id")
    counted_months = COUNTED_MONTHS.read(output, in_key_range(staged_ids, "receipt_id"))
    previous_months = counted_months.join(staged_ids, "receipt_id", "left_semi")
    affected_months = materialize(
        previous_months.unionByName(staged_months).select("scan_month").distinct()
    )

    receipts = tables.receipts.join(
        affected_months, expr("scan_date_id DIV 100 = scan_month"), "left_semi"
    )
    retained_months = materialize(
        distinct_scan_months(receipts, "receipt_id").join(
            staged_ids, "receipt_id", "left_anti"
        )
    )
    # The range filter enables file skipping, but one late-arriving receipt widens it to most of the history.
    items_in_range = tables.items.filter(in_key_range(retained_months, "receipt_id"))
    retained_items = KeyFilter(retained_months, "receipt_id").passing(items_in_range)
    if is_hot is None:
        is_hot = _is_hot_receipt(retained_items)
    summary = _summarize(
        is_hot,
        (retained_months, retained_items),
        (staged_months, staging.explode_receipt_items(staged)),
    )
    run_concurrently(
        tables.spark,
        lambda: BRAND_MONTH_SUMMARY.add_changes(
            edition, summary, removed=affected_months
        ),
        lambda: COUNTED_MONTHS.add_changes(edition, staged_months, removed=staged_ids),
    )
