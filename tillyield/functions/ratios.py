"""Ratios of aggregated values.

Rates are always a ratio of sums, never a mean of line rates, and are NULL
when the denominator is zero or NULL (Spark's ANSI mode would otherwise
raise on division by zero).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def growth(current, prior) -> Column:
    """(current - prior) / |prior|; NULL when prior is 0 or NULL."""
    current, prior = _col(current), _col(prior)
    return F.try_divide((current - prior).cast("double"), F.abs(prior).cast("double"))
