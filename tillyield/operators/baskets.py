"""Which categories sell together: pair affinity and frequent category sets.

Orders are first folded into their basket signature (the sorted set of
categories), on the order-partitioned fact without a shuffle; identical
signatures are then counted with map-side combining.  Pairs and subsets
are enumerated once per distinct signature and weighted by its count, so
the work grows with the variety of baskets, not with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def basket_signatures(sales: DataFrame, item: str = "category_id") -> DataFrame:
    """Distinct baskets (sorted item sets) with the number of orders holding each."""
    per_order = (
        sales.where(F.col(item).isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
    )
    return per_order.groupBy("items").agg(F.count(F.lit(1)).alias("baskets"))


def _subsets(items: Column, size: int) -> Column:
    """All subsets of ``size`` (1 to 3) of a sorted array, each as a sorted array."""
    idx = F.sequence(F.lit(0), F.size(items) - 1)
    if size == 1:
        return F.transform(items, lambda a: F.array(a))
    if size == 2:
        return F.flatten(
            F.transform(
                idx, lambda i: F.transform(F.filter(idx, lambda j: j > i), lambda j: F.array(items[i], items[j]))
            )
        )
    if size == 3:
        return F.flatten(
            F.transform(
                idx,
                lambda i: F.flatten(
                    F.transform(
                        F.filter(idx, lambda j: j > i),
                        lambda j: F.transform(
                            F.filter(idx, lambda k: k > j), lambda k: F.array(items[i], items[j], items[k])
                        ),
                    )
                ),
            )
        )
    raise ValueError("subset size must be 1, 2 or 3")


def frequent_sets(signatures: DataFrame, min_support: float, max_size: int = 3) -> DataFrame:
    """Item sets of 1 to ``max_size`` items held by at least ``min_support`` of the baskets."""
    n = signatures.agg(F.sum("baskets")).scalar()
    subsets = None
    for size in range(1, max_size + 1):
        part = signatures.select(F.explode(_subsets(F.col("items"), size)).alias("categories"), "baskets")
        subsets = part if subsets is None else subsets.unionByName(part)
    counted = subsets.groupBy("categories").agg(F.sum("baskets").alias("baskets"))
    return counted.where(F.col("baskets") >= F.lit(min_support) * n).select(
        "categories",
        F.size("categories").alias("size"),
        F.col("baskets").cast("bigint").alias("baskets"),
        (F.col("baskets") / n).alias("support"),
    )


def pair_affinity(signatures: DataFrame) -> DataFrame:
    """Ordered pairs (a, b), a != b, with co-occurrence, support, confidence and lift."""
    singles = signatures.select(F.explode("items").alias("item"), "baskets").groupBy("item").agg(
        F.sum("baskets").alias("holding")
    )
    pairs = (
        signatures.select(F.explode(_subsets(F.col("items"), 2)).alias("pair"), "baskets")
        .groupBy("pair")
        .agg(F.sum("baskets").alias("together"))
    )
    both_ways = pairs.select(
        F.col("pair")[0].alias("category_a"), F.col("pair")[1].alias("category_b"), "together"
    ).unionByName(
        pairs.select(F.col("pair")[1].alias("category_a"), F.col("pair")[0].alias("category_b"), "together")
    )
    n = signatures.agg(F.sum("baskets")).scalar()
    a = singles.select(F.col("item").alias("category_a"), F.col("holding").alias("holding_a"))
    b = singles.select(F.col("item").alias("category_b"), F.col("holding").alias("holding_b"))
    joined = both_ways.join(a, "category_a").join(b, "category_b")
    confidence = F.col("together") / F.col("holding_a")
    return joined.select(
        "category_a",
        "category_b",
        F.col("together").cast("bigint").alias("together"),
        (F.col("together") / n).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("holding_b") / n)).alias("lift"),
    )
