"""The thirteen revenue, discount and basket measures at any grain.

Seven base values are aggregated (list amount, the two discounts and their
total, net revenue, units and three order counts); every rate is a ratio
of those sums, so each formula is written once and time comparisons can
move base values before dividing.

Order counts do not add across products or categories, so they are built
bottom-up: lines are folded per (group, order, product), then per
(group, order), then per group.  On a fact partitioned by ``order_id`` the
first two steps run without a shuffle; only the small per-order rows are
shuffled to the report grain, after map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillyield.functions.ratios import safe_ratio

MONEY_SUM = "decimal(38,2)"
UNITS_SUM = "decimal(38,3)"

AMOUNTS = ("list_amount", "promo_discount", "member_discount", "total_discount", "net_revenue")
COUNTS = ("order_count", "member_order_count", "order_sku_count")
BASE_COLUMNS = AMOUNTS + ("units",) + COUNTS
RATE_COLUMNS = (
    "promo_rate",
    "member_rate",
    "discount_rate",
    "realization_rate",
    "avg_order_value",
    "units_per_order",
    "skus_per_order",
    "member_penetration",
)
KPI_COLUMNS = BASE_COLUMNS + RATE_COLUMNS


def _unique(cols):
    return list(dict.fromkeys(cols))


def base_measures(sales: DataFrame, by: Sequence[str] = (), amounts: Sequence[str] = AMOUNTS) -> DataFrame:
    """Aggregate base values per group; an empty ``by`` gives one total row."""
    by = list(by)
    per_sku = sales.groupBy(*_unique(by + ["order_id", "product_id"])).agg(
        *[F.sum(a).alias(a) for a in amounts],
        F.sum("quantity").alias("units"),
        F.max(F.col("is_member").cast("int")).alias("_member"),
    )
    per_order = per_sku.groupBy(*_unique(by + ["order_id"])).agg(
        *[F.sum(a).alias(a) for a in amounts],
        F.sum("units").alias("units"),
        F.max("_member").alias("_member"),
        F.count(F.lit(1)).alias("skus"),
    )
    return per_order.groupBy(*by).agg(
        *[F.sum(a).cast(MONEY_SUM).alias(a) for a in amounts],
        F.sum("units").cast(UNITS_SUM).alias("units"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("_member"), F.lit(0)).cast("bigint").alias("member_order_count"),
        F.coalesce(F.sum("skus"), F.lit(0)).cast("bigint").alias("order_sku_count"),
    )


def rate_columns(prefix: str = "") -> dict:
    """The eight ratio measures over base columns named ``prefix + name``."""
    def c(name):
        return F.col(prefix + name)

    return {
        prefix + "promo_rate": safe_ratio(c("promo_discount"), c("list_amount")),
        prefix + "member_rate": safe_ratio(c("member_discount"), c("list_amount")),
        prefix + "discount_rate": safe_ratio(c("total_discount"), c("list_amount")),
        prefix + "realization_rate": safe_ratio(c("net_revenue"), c("list_amount")),
        prefix + "avg_order_value": safe_ratio(c("net_revenue"), c("order_count")),
        prefix + "units_per_order": safe_ratio(c("units"), c("order_count")),
        prefix + "skus_per_order": safe_ratio(c("order_sku_count"), c("order_count")),
        prefix + "member_penetration": safe_ratio(c("member_order_count"), c("order_count")),
    }


def with_rates(df: DataFrame, prefix: str = "") -> DataFrame:
    return df.withColumns(rate_columns(prefix))


def summarize(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """All thirteen measures (17 columns) per group of ``by``."""
    return with_rates(base_measures(sales, by)).select(*by, *KPI_COLUMNS)
