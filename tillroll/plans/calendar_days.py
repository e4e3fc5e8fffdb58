"""Build and extend the calendar dimension."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, year

from tillroll.clock import now
from tillroll.functions.dates import (
    calendar_columns,
    date_id_column,
    date_sequence,
    real_date,
)
from tillroll.operators.joins import anti_join
from tillroll.quality.checks import EARLIEST_PLAUSIBLE_YEAR
from tillroll.quality.dates import used_date_ids
from tillroll.schema import DIM_DATE
from tillroll.sources.editions import Editions
from tillroll.sources.tables import Source, Tables


def extend_dim_date(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Add missing calendar days between the earliest and latest plausible receipt dates.

    Publishes the extended calendar and ``added_days``, and returns the latter. Existing rows are unchanged.
    """
    as_of = as_of or now()
    tables = Tables(spark, source)
    date_range = (
        used_date_ids(tables.receipts)
        .select(real_date("date_id").alias("day"))
        .filter(year("day").between(EARLIEST_PLAUSIBLE_YEAR, as_of.year + 1))
        .selectExpr("min(day) AS first_day", "max(day) AS last_day")
    )
    with Editions(spark, output_dir).publish() as edition:
        added_days = edition.write(
            "added_days",
            anti_join(calendar_rows(date_range), tables.calendar, "date_id"),
        )
        edition.write(DIM_DATE.name, tables.calendar.unionByName(added_days))
    return added_days


def calendar_for_years_of(receipts: DataFrame) -> DataFrame:
    """Generate calendar rows for every day of each year that contains a receipt date."""
    years = (
        used_date_ids(receipts).selectExpr("int(date_id DIV 10000) AS year").distinct()
    )
    return calendar_rows(
        years.selectExpr(
            "make_date(year, 1, 1) AS first_day", "make_date(year, 12, 31) AS last_day"
        )
    )


def calendar_rows(date_ranges: DataFrame) -> DataFrame:
    """Generate a calendar row for each day from ``first_day`` to ``last_day``."""
    days = date_ranges.select(
        explode(date_sequence("first_day", "last_day")).alias("new_day")
    )
    columns = (
        F.expr(expr).alias(name) for name, expr in calendar_columns("new_day").items()
    )
    return days.select(date_id_column("new_day").alias("date_id"), *columns)
