"""Shares, Pareto curves, ABC classes and top-k lists.

These windows run over aggregates (one row per SKU, category, store or
region), never over raw lines.  Windows without a partition put their rows
in one task, so they are used only where the row count is bounded by a
master table (SKUs, categories, stores); member-level orderings use
``ordered_positions``, which ranks across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillyield.functions.ratios import safe_ratio
from tillyield.sources.storage import ensure_checkpoint_dir

# Cumulative-share cuts of the ABC classes: below 80% before the item is
# A, below 95% is B, the rest C.
ABC_CUTS = (0.80, 0.95)


def _order(value: str, keys: Sequence[str], keys_nulls_last: bool = True) -> list[Column]:
    order = [F.col(value).desc()]
    for k in keys:
        order.append(F.col(k).asc_nulls_last() if keys_nulls_last else F.col(k).asc())
    return order


def share_of_total(value: str, within: Sequence[str] = ()) -> Column:
    """value / sum(value) over the partition; NULL when that sum is 0."""
    return safe_ratio(F.col(value), F.sum(value).over(Window.partitionBy(*within)))


def rank_within(value: str, within: Sequence[str] = (), dense: bool = False) -> Column:
    """Rank by ``value`` descending; equal values share a rank."""
    w = Window.partitionBy(*within).orderBy(F.col(value).desc_nulls_last())
    return (F.dense_rank() if dense else F.rank()).over(w)


def abc_classes(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    within: Sequence[str] = (),
    cuts: Sequence[float] = ABC_CUTS,
    labels: Sequence[str] = ("A", "B", "C"),
    null_share_for_non_positive: bool = True,
) -> DataFrame:
    """Add ``share_before`` and ``abc_class`` by cumulative share of ``value``.

    Items with positive value are ordered by value descending, then by
    ``keys`` ascending (NULL last); ``share_before`` is the running sum of
    earlier items over the positive total of the group.  The item that
    crosses a cut stays in the better class.  Non-positive items are the
    last class, with NULL ``share_before`` unless
    ``null_share_for_non_positive`` is False (then the share of all earlier
    positive items).
    """
    positive = F.when(F.col(value) > 0, F.col(value))
    total = F.sum(positive).over(Window.partitionBy(*within))
    ordered = (
        Window.partitionBy(*within).orderBy(*_order(value, keys)).rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum(positive).over(ordered), F.lit(0))
    share_before = safe_ratio(before, total)
    if null_share_for_non_positive:
        share_before = F.when(F.col(value) > 0, share_before)
    cls = F.when(~(F.col(value) > 0) | F.col(value).isNull(), F.lit(labels[-1]))
    for cut, label in zip(cuts, labels):
        cls = cls.when(F.col("share_before") < F.lit(cut), F.lit(label))
    cls = cls.otherwise(F.lit(labels[-1]))
    return df.withColumn("share_before", share_before).withColumn("abc_class", cls)


def cumulative_share(value: str, keys: Sequence[str], within: Sequence[str] = ()) -> Column:
    """Running sum of ``value`` (descending, ties by keys) over the group total."""
    running = (
        Window.partitionBy(*within)
        .orderBy(*_order(value, keys))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return safe_ratio(F.sum(value).over(running), F.sum(value).over(Window.partitionBy(*within)))


def top_n(df: DataFrame, value: str, keys: Sequence[str], n: int, within: Sequence[str] = ()) -> DataFrame:
    """The ``n`` leading rows per group by ``value``, with ``position`` from 1.

    Spark turns the row_number filter into a per-partition group limit, so
    only the leaders of each task are shuffled.
    """
    w = Window.partitionBy(*within).orderBy(*_order(value, keys, keys_nulls_last=False))
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)


def bottom_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by an ascending ordering, with ``position`` from 1."""
    limited = df.orderBy(*order).limit(n)
    return limited.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def ordered_positions(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None, with_total: bool = False
) -> DataFrame:
    """Add ``position`` (1..n) by a total ordering, computed across many tasks.

    Rows are range-partitioned by the ordering and sorted within each
    partition; a row's position is its index in the partition plus the row
    count of all earlier partitions.  Only one count per partition is
    gathered into a broadcast table, whose size is bounded by the number of
    partitions, so no task ever holds more than its own range.  ``order``
    must be a total order (end with a unique key) for positions to be
    deterministic.  ``with_total`` also adds ``total_rows``.

    Range bounds come from a sample whose rows depend on upstream task
    order, so the ranged rows are checkpointed to the shared checkpoint
    folder: the counts and the positions then read the same partitions,
    and a lost executor cannot re-draw the bounds.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("total_rows"),
    )
    out = (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn("position", F.col("_offset") + local + 1)
        .drop("_part", "_mono", "_offset")
    )
    return out if with_total else out.drop("total_rows")
