"""Readiness checks for receipt exports: referential integrity and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillroll.exports.typed import parse_brands, parse_receipts, parse_users
from tillroll.operators.joins import lookup
from tillroll.operators.quantiles import histogram, percentile
from tillroll.operators.rows import union_all
from tillroll.schema import RAW_BRANDS, RAW_RECEIPTS, RAW_USERS
from tillroll.sources.tables import Source, Tables


def export_unknown_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return user and brand ids referenced by exported receipts but missing from both the warehouse and the exports.

    Loading those receipts would create orphan rows. ``line_count`` is the number of loadable lines that
    reference the id, and ``first_file`` is the first file containing such a line.
    """
    tables = Tables(spark, source)
    ids_by_kind_sql = (
        "map('user', array(user_id), 'brand', array_distinct(items.brand_id))"
    )
    referenced_ids = (
        parse_receipts(tables.export_lines(RAW_RECEIPTS), item_columns=["brand_id"])
        .filter("receipt_id IS NOT NULL")
        .selectExpr("file_path", f"explode({ids_by_kind_sql}) AS (kind, ids)")
        .selectExpr("file_path", "kind", "explode(ids) AS id")
        .filter("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(count("*").alias("line_count"), F.min("file_path").alias("first_file"))
    )
    id_sources = {
        "user": (tables.users, parse_users(tables.export_lines(RAW_USERS))),
        "brand": (tables.brands, parse_brands(tables.export_lines(RAW_BRANDS))),
    }
    known_ids = union_all(
        df.selectExpr(f"'{kind}' AS kind", f"{kind}_id AS id")
        for kind in id_sources
        for df in id_sources[kind]
    )
    return referenced_ids.join(known_ids.distinct(), ["kind", "id"], "left_anti")


def export_scan_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lag in days from scan date to landing date for each receipt export file.

    Shows how long late-arriving data can change a day's metrics. Lines without a valid id or scan time are excluded.
    """
    tables = Tables(spark, source)
    scan_dates = (
        parse_receipts(tables.export_lines(RAW_RECEIPTS), item_columns=())
        .filter("receipt_id IS NOT NULL")
        .selectExpr("file_path", "date(scanned_at) AS scan_date")
    )
    scan_lags = lookup(scan_dates, tables.export_files, "file_path").selectExpr(
        "file_path", "datediff(date(landed_at), scan_date) AS days"
    )
    return (
        histogram(scan_lags.dropna(), ["file_path"], "days")
        .groupBy("file_path")
        .agg(
            F.sum("frequency").alias("scan_count"),
            percentile("days", 50).alias("p50_days"),
            percentile("days", 99).alias("p99_days"),
            F.max("days").alias("max_days"),
        )
    )
