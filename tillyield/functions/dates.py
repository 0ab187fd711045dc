"""Date helpers for month-to-date and prior-period comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def to_date(ts) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def month_start(day) -> Column:
    return F.trunc(_col(day), "month")


def prev_month_same_day(day) -> Column:
    """The same day-of-month one month earlier, clamped to that month's end.

    2026-03-31 gives 2026-02-28 and 2026-02-28 gives 2026-01-28.
    """
    return F.add_months(_col(day), -1)


def period_bounds(day) -> Column:
    """Struct of month_start, month_end, prev_day and prev_month_same_day."""
    day = _col(day)
    return F.struct(
        month_start(day).alias("month_start"),
        F.last_day(day).alias("month_end"),
        F.date_sub(day, 1).alias("prev_day"),
        prev_month_same_day(day).alias("prev_month_same_day"),
    )


def shift_month_clamped(day, months: int = -1):
    """A Python date moved by whole months, clamped to the target month's end."""
    import calendar
    import datetime as dt

    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))
