"""Archive old receipts to keep the live fact tables small."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillroll.clock import month_start_id, subtract_months, now
from tillroll.functions.money import money_sum_or_zero
from tillroll.operators.joins import lookup
from tillroll.operators.key_filter import KeyFilter
from tillroll.operators.rows import union_all
from tillroll.schema import AMOUNT_COLUMNS, FACTS, Table
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import Source, Tables


def archive_old_receipts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    retention_months: int = 12,
) -> DataFrame:
    """Archive receipts last scanned before the retention cutoff, along with their items.

    Publishes the retained rows as the two fact tables and the archived rows as ``NAME_archive``, and returns
    control totals for all four. Rows that can't be dated (null ids, no scan date, orphan items) stay live.
    When the job runs periodically on its own output, each edition archives the rows that expired since the
    previous one, and ``Editions.read_appended`` returns the full archive.

    A Bloom filter of the old ids routes nearly all rows without a shuffle. Its false positives are computed up
    front, and a second Bloom filter sends their rows, plus a few others, through an exact join.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    cutoff = month_start_id(subtract_months(as_of, retention_months))
    old_receipts = materialize(
        tables.receipts.groupBy("receipt_id")
        .agg((F.max("scan_date_id") < cutoff).alias("is_old"))
        .filter("is_old AND receipt_id IS NOT NULL")
    )
    old_id_filter = KeyFilter(old_receipts, "receipt_id")
    false_positive_filter = KeyFilter(
        _find_false_positive_ids(tables, old_receipts, old_id_filter), "receipt_id"
    )
    totals = []
    with Editions(spark, output_dir).publish() as edition:
        for fact in FACTS:
            live, archive = fact.name, f"{fact.name}_archive"
            bloom_flagged = old_id_filter.mark(
                false_positive_filter.failing(tables.read(fact)), "is_old"
            )
            join_flagged = lookup(
                false_positive_filter.passing(tables.read(fact)),
                old_receipts,
                "receipt_id",
                "left",
            )
            routed = union_all([bloom_flagged, join_flagged]).selectExpr(
                *fact.columns, f"if(is_old, '{archive}', '{live}') AS table"
            )
            written = edition.write_split(routed, [live, archive])
            totals += [
                _compute_tier_totals(written[live], fact, "live"),
                _compute_tier_totals(written[archive], fact, "archive"),
            ]
    return union_all(totals)


def _find_false_positive_ids(
    tables: Tables, old_receipts: DataFrame, old_id_filter: KeyFilter
) -> DataFrame:
    """Return the receipt ids in either fact table that pass the Bloom filter but aren't in ``old_receipts``."""
    candidates = old_id_filter.passing(
        union_all(tables.read(fact).select("receipt_id") for fact in FACTS)
    )
    ids = (
        union_all([candidates, old_receipts])
        .groupBy("receipt_id")
        .agg(F.max("is_old").alias("is_old"))
    )
    return materialize(ids.filter("is_old IS NULL").select("receipt_id"))


def _compute_tier_totals(df: DataFrame, fact: Table, tier: str) -> DataFrame:
    return df.select(
        lit(fact.name).alias("table_name"),
        lit(tier).alias("tier"),
        count("*").alias("row_count"),
        count_distinct("receipt_id").alias("receipt_count"),
        money_sum_or_zero(AMOUNT_COLUMNS[fact.name]).alias("amount"),
    )
