"""Incremental sessionization of each user's receipt scans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillroll.exports.typed import parse_receipts
from tillroll.functions.dates import epoch_days
from tillroll.operators.joins import key_ranges, lookup, overlaps
from tillroll.operators.rows import union_all
from tillroll.schema import RAW_RECEIPTS
from tillroll.sources.editions import Edition, Editions
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.tables import Tables
from tillroll.streaming.runner import (
    DEFAULT_TRIGGER_CONFIG,
    TriggerConfig,
    read_raw_stream,
    run_stream,
)
from tillroll.streaming.state import deduplicate_stream

# ``first_day`` and ``last_day`` are epoch days that let a batch skip files outside its time range.
SCAN_SESSIONS = KeyedTable(
    "scan_sessions",
    "user_id string, first_scan timestamp_ntz, last_scan timestamp_ntz, scan_count bigint, first_day int, last_day int",
    key=("user_id", "first_scan"),
    layout=("first_scan",),
    visible="scan_count > 0",
)


def stream_scan_sessions(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    schedule: TriggerConfig = DEFAULT_TRIGGER_CONFIG,
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of user sessions in which consecutive scans are at most ``gap_minutes`` apart.

    A late scan may extend a session or merge two. Spark's session windows would need a watermark that drops
    such scans, and would send all scans for a hot key, such as a kiosk account, to one task. Instead, scans are
    pre-aggregated into time buckets, so the per-user sort grows with the time range rather than the scan count.
    """
    output = Editions(spark, output_dir)
    gap = f"INTERVAL {int(gap_minutes)} MINUTES"

    def upsert_sessions(new_scans: DataFrame, edition: Edition) -> None:
        buckets = edition.write("scan_slots", _bucket_scans(new_scans, gap))
        # A session's end never decreases, so this predicate never matches an old row without its later versions.
        day_ranges = key_ranges(
            buckets, epoch_days(f"first_scan - {gap}"), epoch_days(f"last_scan + {gap}")
        )
        existing = SCAN_SESSIONS.read(
            output, overlaps(day_ranges, "first_day", "last_day")
        )
        affected = _find_affected_sessions(existing, buckets, gap).withColumn(
            "is_stored", lit(True)
        )
        SCAN_SESSIONS.upsert(
            output,
            edition,
            _merge_session_intervals(union_all([affected, buckets]), gap),
        )

    lines = read_raw_stream(Tables(spark, source), schedule, RAW_RECEIPTS)
    scans = (
        parse_receipts(lines, item_columns=())
        .select("receipt_id", "user_id", "scanned_at")
        .dropna()
    )
    run_stream(
        "scan_sessions", deduplicate_stream(scans), output, schedule, upsert_sessions
    )
    return SCAN_SESSIONS.read(output).drop("first_day", "last_day")


def _bucket_scans(scans: DataFrame, gap: str) -> DataFrame:
    """Aggregate scans by user and time bucket. A bucket is ``gap`` wide, so its scans always share a session."""
    bucket_expr = f"(scanned_at - TIMESTAMP_NTZ '0001-01-01') DIV {gap} AS slot"
    return (
        scans.groupBy("user_id", expr(bucket_expr))
        .agg(
            F.min("scanned_at").alias("first_scan"),
            F.max("scanned_at").alias("last_scan"),
            count("*").alias("scan_count"),
        )
        .drop("slot")
    )


def _find_affected_sessions(
    sessions: DataFrame, buckets: DataFrame, gap: str
) -> DataFrame:
    """Return the existing sessions within ``gap`` of the time range of their user's new scans."""
    user_bounds = buckets.groupBy("user_id").agg(
        expr(f"min(first_scan) - {gap} AS reach_from"),
        expr(f"max(last_scan) + {gap} AS reach_to"),
    )
    return (
        lookup(sessions, user_bounds, "user_id")
        .filter("last_scan >= reach_from AND first_scan <= reach_to")
        .select(sessions.columns)
    )


def _merge_session_intervals(intervals: DataFrame, gap: str) -> DataFrame:
    """Merge intervals into sessions, emitting a zero-count tombstone for each stored session merged into another."""
    user_window = Window.partitionBy("user_id").orderBy("first_scan", "last_scan")
    previous_end = F.max("last_scan").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = expr(
        f"if(first_scan <= previous_end + {gap}, NULL, first_scan)"
    )
    contributions = """array(
        struct(session_start AS first_scan, last_scan, scan_count),
        if(is_stored, struct(first_scan, last_scan, 0L AS scan_count), NULL)
    )"""
    return (
        intervals.withColumn("previous_end", previous_end)
        .withColumn("session_start", F.max(new_session_start).over(user_window))
        .selectExpr("user_id", f"inline(array_compact({contributions}))")
        .groupBy("user_id", "first_scan")
        .agg(
            F.max("last_scan").alias("last_scan"),
            F.sum("scan_count").alias("scan_count"),
        )
        .selectExpr(
            "*",
            f"{epoch_days('first_scan')} AS first_day",
            f"{epoch_days('last_scan')} AS last_day",
        )
    )
