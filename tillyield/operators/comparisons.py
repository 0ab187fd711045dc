"""Comparing the same measures over two date ranges in one scan.

Both ranges are tagged in a single pass over the sales lines and
aggregated together; the two result rows per group are then pivoted side
by side, so neither range is scanned twice and no self-join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillyield.operators.measures import BASE_COLUMNS, base_measures, with_rates


def prior_range(start: dt.date, end: dt.date) -> tuple[dt.date, dt.date]:
    """The equally long range that ends the day before ``start``."""
    length = (end - start).days + 1
    return start - dt.timedelta(days=length), start - dt.timedelta(days=1)


def compare_ranges(
    sales: DataFrame,
    current: tuple[dt.date, dt.date],
    prior: tuple[dt.date, dt.date],
    by: Sequence[str] = (),
    prefixes: tuple[str, str] = ("cur", "prior"),
) -> DataFrame:
    """Base measures and rates per group for two ranges, as ``cur_*`` and ``prior_*``.

    A group with no line in a range gets NULL values for that range.
    """
    cur_name, prior_name = prefixes
    in_cur = F.col("order_date").between(F.lit(current[0]), F.lit(current[1]))
    in_prior = F.col("order_date").between(F.lit(prior[0]), F.lit(prior[1]))
    tagged = sales.where(in_cur | in_prior).withColumn(
        "_period", F.when(in_cur, F.lit(cur_name)).otherwise(F.lit(prior_name))
    )
    # A line inside both ranges (overlapping ranges) belongs to both.
    both = sales.where(in_cur & in_prior).withColumn("_period", F.lit(prior_name))
    tagged = tagged.unionByName(both) if current[0] <= prior[1] and prior[0] <= current[1] else tagged
    measures = base_measures(tagged, [*by, "_period"])
    wide = measures.groupBy(*by).pivot("_period", [cur_name, prior_name]).agg(
        *[F.first(c).alias(c) for c in BASE_COLUMNS]
    )
    return with_rates(with_rates(wide, f"{cur_name}_"), f"{prior_name}_")
