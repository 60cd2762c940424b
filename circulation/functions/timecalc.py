"""Exact time arithmetic on UTC instants.

A loan is due exactly ``7 x 24`` hours after it is borrowed, and lateness is
counted in whole 24-hour periods. Both are computed on microseconds since the
epoch: interval arithmetic and ``datediff`` follow calendar days of the
session zone, and ``unix_timestamp`` drops fractions of a second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000
LOAN_DAYS = 7
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def instant(text: str) -> Column:
    """A literal UTC instant from ``'YYYY-MM-DD HH:MM:SS'`` text."""
    return F.to_timestamp(F.lit(text))


def due_date(borrowed, loan_days: int = LOAN_DAYS) -> Column:
    """Borrow time plus exactly ``loan_days`` x 24 hours, time of day kept."""
    return F.timestamp_micros(F.unix_micros(_col(borrowed)) + F.lit(loan_days * DAY_US))


def whole_periods(start, end, period_us: int = DAY_US) -> Column:
    """Whole periods from ``start`` to ``end``, rounded down (BIGINT).

    The remainder is removed in integer arithmetic first, so the quotient is an
    exact integer and rounding the division cannot move it across a boundary.
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    exact = diff - F.pmod(diff, F.lit(period_us))
    return F.round(exact / F.lit(period_us)).cast("long")


def effective_end(returned, as_of: Column) -> Column:
    """The return time if there is one, otherwise the report instant."""
    return F.coalesce(_col(returned), as_of)


def overdue_days(due, end) -> Column:
    """Whole 24-hour periods from ``due`` to ``end``; NULL unless ``end > due``."""
    due, end = _col(due), _col(end)
    return F.when(end > due, whole_periods(due, end))


def overdue_label(days) -> Column:
    """The day count as text when it is at least 1, else ``'N/A'``."""
    days = _col(days)
    return F.when(days >= 1, days.cast("string")).otherwise(F.lit("N/A"))


def format_time(ts) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in the session zone (UTC); fractions are cut."""
    return F.date_format(_col(ts), TIME_FORMAT)


def return_status(returned) -> Column:
    """The formatted return time, or ``'Not Returned'``."""
    return F.coalesce(format_time(returned), F.lit("Not Returned"))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_col(ts))


def month_start(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(_col(ts), "month")
