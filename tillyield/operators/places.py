"""The same figures for stores, their regions and the company.

A receipt belongs to one store, so sums and order counts of stores add up to
those of regions and the company.  Analyses therefore fold the receipts once, to
store level, and derive the other levels from that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillyield.operators.measures import AMOUNTS, MONEY_SUM, UNITS_SUM

PLACE = ("level", "region_name", "store_id")


def levels(region: str | Column = "region_name", store: str | Column = "store_id") -> Column:
    """An array of the three places a store's figures count for, as structs of ``PLACE``."""
    region, store = (F.col(c) if isinstance(c, str) else c for c in (region, store))
    no_region, no_store = F.lit(None).cast("string"), F.lit(None).cast("bigint")

    def place(level: str, region_name: Column, store_id: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), region_name.alias("region_name"), store_id.alias("store_id"))

    return F.array(
        place("store", region, store), place("region", region, no_store), place("company", no_region, no_store)
    )


def sum_type(column: str) -> str:
    """The type in which sums of a base measure are reported."""
    return MONEY_SUM if column in AMOUNTS else UNITS_SUM if column == "units" else "bigint"


def add_up(cells: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sums of additive base measures per group."""
    return cells.groupBy(*by).agg(*[F.sum(c).cast(sum_type(c)).alias(c) for c in columns])


def at_every_place(cells: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Store-level ``cells`` (``store_id``, ``region_name``, ``keys``) added up per ``place`` and ``keys``.

    ``place`` is a struct of ``PLACE``.  Structs compare equal where the same
    fields are NULL, so it also serves as a join key.
    """
    placed = cells.select(F.explode(levels()).alias("place"), *keys, *columns)
    return add_up(placed, ["place", *keys], columns)
