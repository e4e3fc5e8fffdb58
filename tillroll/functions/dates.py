"""Helpers for dates and date ids (YYYYMMDD integers), all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def real_date(date_id: str) -> Column:
    """Convert an eight-digit date id to a date; null for invalid ids such as 0 or 20240230."""
    year = f"{date_id} DIV 10000"
    month = f"{date_id} DIV 100 % 100"
    day = f"{date_id} % 100"
    leap_day = f"int({year} % 4 = 0 AND {year} % 100 <> 0 OR {year} % 400 = 0)"
    last_day = f"CASE WHEN {month} = 2 THEN 28 + {leap_day} WHEN {month} IN (4, 6, 9, 11) THEN 30 ELSE 31 END"
    # Validate arithmetically, because the ``try_`` functions throw and catch an exception for every invalid id.
    return expr(f"""CASE WHEN {date_id} BETWEEN 10000101 AND 99991231
                  AND {month} BETWEEN 1 AND 12 AND {day} BETWEEN 1 AND {last_day}
                 THEN make_date(int({year}), int({month}), int({day}))
            END""")


def valid_year_month(date_id: str) -> Column:
    """Convert a date id to YYYYMM; null if it is not a valid date."""
    return when(real_date(date_id).isNotNull(), expr(f"int({date_id} DIV 100)"))


def date_id_column(column: str) -> Column:
    """Convert a date or timestamp column to a YYYYMMDD date id."""
    return expr(
        f"bigint(year({column}) * 10000 + month({column}) * 100 + day({column}))"
    )


def to_year_month(column: str) -> Column:
    """Convert a date or timestamp column to YYYYMM."""
    return expr(f"year({column}) * 100 + month({column})")


def year_month_diff(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, both YYYYMM columns."""
    return expr(
        f"int(({end} DIV 100 - {start} DIV 100) * 12 + {end} % 100 - {start} % 100)"
    )


def calendar_columns(column: str) -> dict[str, str]:
    """Return SQL for the calendar dimension attributes of a date column. Weeks start on Sunday (day 1)."""
    parts = {part: f"{part}({column})" for part in ("year", "month", "day", "quarter")}
    weekday = f"dayofweek({column})"
    return {
        "full_date": column,
        **parts,
        "day_of_week": weekday,
        "is_weekend": f"{weekday} IN (1, 7)",
    }


def date_sequence(start: str, end: str) -> Column:
    """Return the array of dates between two date columns, inclusive."""
    return expr(
        f"transform(sequence(0, datediff({end}, {start})), n -> date_add({start}, n))"
    )


def epoch_days(column: str) -> str:
    """Return SQL that converts a ``timestamp_ntz`` to days since the Unix epoch."""
    return f"unix_date(date({column}))"


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return expr(
        f"timestampadd(HOUR, hour({column}), cast(date({column}) AS timestamp_ntz))"
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC datetime as a ``timestamp_ntz`` literal. Plain ``lit`` would use the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
