"""Reporting time helpers. Jobs take "now" as a parameter so that any report can be reproduced later."""

import calendar
from datetime import UTC, date, datetime

_pinned_times: dict[str, datetime] = {}


def now(purpose: str = "report") -> datetime:
    """Return the default as-of time for a job: the pinned time if set, otherwise the current UTC time."""
    return _pinned_times.get(purpose) or datetime.now(UTC).replace(tzinfo=None)


def pin(report: datetime | None, refresh: datetime | None = None) -> None:
    """Pin this process's clock to replay a whole schedule over historical data. Pass None to unpin it.

    A refresh ingests exports dated after the warehouse's last day, so it can be pinned to a separate, later time.
    """
    _pinned_times.update(report=report, refresh=refresh or report)


def subtract_months(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months from a timestamp, clamping the day to the end of the target month."""
    year, month_index = divmod(timestamp.year * 12 + timestamp.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return timestamp.replace(
        year=year, month=month_index + 1, day=min(timestamp.day, last_day)
    )


def to_date_id(day: date) -> int:
    """Convert a date to a YYYYMMDD integer."""
    return day.year * 10000 + day.month * 100 + day.day


def month_start_id(day: date) -> int:
    """Return the first day of the date's month as a YYYYMM01 integer."""
    return to_date_id(day.replace(day=1))
