"""Line-level checks that validate each export line independently. Each runs in a single pass without a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.exports import rules
from tillroll.exports.parsing import entity_from_path, parse_lines
from tillroll.functions.dates import EPOCH
from tillroll.sources.editions import Editions
from tillroll.sources.tables import Source, Tables


def json_unreadable_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Find the lines that are not exactly one JSON object and publish them as the table ``unreadable_quarantine``."""
    lines = parse_lines(Tables(spark, source).export_lines())
    unreadable = lines.filter("problem IS NOT NULL").select(
        "file_path", "line_no", "problem", "line"
    )
    with Editions(spark, output_dir).publish() as edition:
        return edition.write("unreadable_quarantine", unreadable)


def json_negative_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find negative numbers at any depth, including numeric strings, with paths like ``a.b[0].c``.

    Only object members are reported, not scalar array elements.
    """
    return _select_from_records(spark, source, f"inline({rules.NEGATIVE_VALUES})").drop(
        "text"
    )


def json_null_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Find top-level fields that are explicitly null."""
    return _select_from_records(spark, source, f"explode({rules.NULL_FIELDS}) AS field")


def json_negative_measures(spark: SparkSession, source: Source) -> DataFrame:
    """Find top-level counts, amounts, prices and quantities that are negative JSON numbers."""
    return _select_from_records(spark, source, f"inline({rules.NEGATIVE_MEASURES})")


def json_empty_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Find top-level fields whose value is an empty list."""
    return _select_from_records(spark, source, f"explode({rules.EMPTY_LISTS}) AS field")


def json_id_type_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find records whose ``_id`` has no ``$oid`` (``invalid_id``) or a non-string ``$oid`` (``invalid_oid``)."""
    return _select_from_records(spark, source, f"{rules.ID_PROBLEM} AS problem").filter(
        "problem IS NOT NULL"
    )


def json_date_check(
    spark: SparkSession, source: Source, always_check_dates: bool = False
) -> DataFrame:
    """Validate each known date field that is present or required, and decode the valid ones in UTC.

    ``occurrences`` is the number of top-level strings in the record. Records with none are skipped unless
    ``always_check_dates`` is set.
    """
    records = _select_from_records(
        spark,
        source,
        "record",
        "entity",
        f"bigint({rules.STRING_COUNT}) AS occurrences",
    )
    outcomes = f"if({always_check_dates} OR occurrences > 0, {rules.DATE_CHECK_RESULTS}, array())"
    date_value = f"timestampadd(MICROSECOND, {rules.date_micros('field')}, {EPOCH})"
    return records.selectExpr("*", f"inline({outcomes})").selectExpr(
        "file_path",
        "line_no",
        "field",
        "outcome",
        f"if(outcome = 'valid', {date_value}, NULL) AS date_value",
        "occurrences",
    )


def _select_from_records(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    return (
        parse_lines(Tables(spark, source).export_lines())
        .filter("record IS NOT NULL")
        .withColumn("entity", entity_from_path())
        .selectExpr("file_path", "line_no", *columns)
    )
