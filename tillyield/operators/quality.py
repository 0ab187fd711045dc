"""Data checks on the uploaded receipts and the master data.

Every check is an aggregate or an anti-join; none collects rows.  Joins on
the member key drop NULL card numbers first: about two receipts in five
have none, and they would all hash to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, TimestampNTZType

from tillyield.operators.facts import by_receipt, current_headers, distinct_lines, receipt_partitions
from tillyield.span import DEFAULT_SPAN, TradingSpan

HEADER_REASONS = ("date_out_of_span", "unknown_store", "unknown_member")
LINE_REASONS = ("missing_header", "unknown_product")
VALUES_PER_TASK = 200_000  # different values that one task tells apart, about
FOLDED_FIRST = 1_000_000  # different values up to which every task folds its own rows before they are shuffled


def rejected_headers(
    headers: DataFrame, stores: DataFrame, members: DataFrame, span: TradingSpan = DEFAULT_SPAN
) -> DataFrame:
    """``order_id``, ``order_date`` and ``reason`` of current headers that fail validation, one row per reason."""

    def because(rows: DataFrame, reason: str) -> DataFrame:
        return rows.select("order_id", "order_date", F.lit(reason).alias("reason"))

    late_or_early = headers.where(~F.col("order_date").between(F.lit(span.start), F.lit(span.end)))
    unknown_store = headers.join(stores.select("store_id"), "store_id", "left_anti")
    cards = headers.where(F.col("member_id").isNotNull())
    unknown_member = cards.join(members.select("member_id"), "member_id", "left_anti")
    return (
        because(late_or_early, "date_out_of_span")
        .unionByName(because(unknown_store, "unknown_store"))
        .unionByName(because(unknown_member, "unknown_member"))
    )


def quarantine(
    orders: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    members: DataFrame,
    products: DataFrame,
    span: TradingSpan = DEFAULT_SPAN,
) -> DataFrame:
    """Header and line records that fail validation, one row per record and reason."""
    header_rows = rejected_headers(current_headers(orders), stores, members, span).select(
        F.lit("fct_order").alias("source"), "order_id", F.lit(None).cast("int").alias("line_no"), "reason"
    )
    uniq = distinct_lines(lines).select("order_id", "line_no", "product_id")
    missing_header = uniq.join(orders.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", "line_no", F.lit("missing_header").alias("reason")
    )
    unknown_product = uniq.join(products.select("product_id"), "product_id", "left_anti").select(
        "order_id", "line_no", F.lit("unknown_product").alias("reason")
    )
    line_rows = missing_header.unionByName(unknown_product).select(
        F.lit("fct_order_line").alias("source"), "order_id", "line_no", "reason"
    )
    return header_rows.unionByName(line_rows)


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Number of key values that appear on more than one row."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("duplicate_parents"))
    )


def relationship(name: str, duplicates: DataFrame, parent_keys: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """One row: duplicate parent keys and orphan, NULL-keyed child rows of one relationship."""
    parents = parent_keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    orphans = child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")
    orphan_stats = orphans.agg(
        F.count_distinct(key).alias("orphan_keys"), F.count(F.lit(1)).alias("orphan_rows")
    )
    nulls = child.agg(F.count_if(F.col(key).isNull()).alias("null_keys"))
    parts = duplicates.unionByName(orphan_stats, allowMissingColumns=True).unionByName(
        nulls, allowMissingColumns=True
    )
    return parts.agg(
        F.lit(name).alias("relationship"),
        F.max("duplicate_parents").cast("bigint").alias("duplicate_parents"),
        F.max("orphan_keys").cast("bigint").alias("orphan_keys"),
        F.max("orphan_rows").cast("bigint").alias("orphan_rows"),
        F.max("null_keys").cast("bigint").alias("null_keys"),
    )


def relationship_report(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    stores: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Duplicate parents and orphan children of the six one-to-many relationships."""
    partitions = receipt_partitions(lines)
    if partitions:
        orders = by_receipt(orders, partitions)
    versions = (
        orders.groupBy("order_id")
        .agg(F.count_distinct("uploaded_at").alias("v"))
        .agg(F.count_if(F.col("v") > 1).alias("duplicate_parents"))
    )
    uniq_lines = distinct_lines(lines, partitions)
    headers = current_headers(orders, partitions=partitions)
    checks = [
        relationship("line->order", versions, orders, uniq_lines, "order_id"),
        relationship("line->product", _repeated_keys(products, "product_id"), products, uniq_lines, "product_id"),
        relationship("order->store", _repeated_keys(stores, "store_id"), stores, headers, "store_id"),
        relationship("order->member", _repeated_keys(members, "member_id"), members, headers, "member_id"),
        relationship(
            "product->category", _repeated_keys(categories, "category_id"), categories, products, "category_id"
        ),
        relationship(
            "member->store",
            _repeated_keys(stores, "store_id"),
            stores,
            members.withColumnRenamed("home_store_id", "store_id"),
            "store_id",
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def late_uploads(orders: DataFrame, span: TradingSpan = DEFAULT_SPAN, late_after_hours: float = 24.0) -> DataFrame:
    """How late receipts reach head office, per store and sale date.

    The delay runs from the sale (current header) to the first upload.
    """
    per_order = orders.groupBy("order_id").agg(
        F.min("uploaded_at").alias("first_upload"),
        F.max_by("order_ts", "uploaded_at").alias("order_ts"),
        F.max_by("store_id", "uploaded_at").alias("store_id"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("first_upload")) / F.lit(3.6e9)
    dated = per_order.select(
        "store_id", F.to_date("order_ts").alias("sale_date"), hours.alias("delay_hours")
    ).where(F.col("sale_date").between(F.lit(span.start), F.lit(span.end)))
    return dated.groupBy("store_id", "sale_date").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(F.col("delay_hours") > late_after_hours).alias("late_receipts"),
        F.max("delay_hours").cast("double").alias("max_delay_hours"),
    ).withColumn("late_share", F.col("late_receipts") / F.col("receipts"))


def duplicate_uploads(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact copies, re-uploads and member-card changes per store and month of sale."""
    cols = orders.columns
    copies = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_order = copies.groupBy("order_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("uploaded_at").alias("versions"),
        F.max_by("store_id", "uploaded_at").alias("store_id"),
        F.max_by("order_ts", "uploaded_at").alias("order_ts"),
        F.max_by("member_id", "uploaded_at").alias("member_now"),
        F.min_by("member_id", "uploaded_at").alias("member_first"),
    )
    line_stats = lines.groupBy("order_id").agg(
        (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("duplicate_lines")
    )
    joined = per_order.join(line_stats, "order_id", "left")
    return joined.groupBy("store_id", F.trunc(F.to_date("order_ts"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum(F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        F.count_if(F.col("versions") > 1).alias("reuploaded"),
        F.count_if((F.col("versions") > 1) & ~F.col("member_now").eqNullSafe(F.col("member_first"))).alias(
            "member_changed"
        ),
        F.coalesce(F.sum("duplicate_lines"), F.lit(0)).cast("bigint").alias("duplicate_lines"),
    )


def different_values(table: DataFrame, column: str, about: int) -> DataFrame:
    """Each value of ``column`` once, without NULL; ``about`` is an estimate of their number.

    Many values are dealt to as many tasks as keep a task's share, and its memory, the same.
    """
    values = table.select(F.col(column).alias("value")).where("value is not null")
    if about > FOLDED_FIRST:
        usual = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        values = values.repartition(max(usual, -(-about // VALUES_PER_TASK)), "value")
    return values.distinct()


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table`` with the figures that show whether it arrived whole.

    ``total`` is the sum of a decimal column, ``text_length`` the number of
    characters in a text column and ``latest`` the greatest value of a date or
    timestamp column; each is NULL for other types.  Different values are counted
    column by column, since a common aggregate would keep all columns' values at once.
    """

    def figures(field: StructField) -> Column:
        c, kind = F.col(field.name), field.dataType
        total, length, latest = F.lit(None), F.lit(None), F.lit(None)
        if isinstance(kind, DecimalType):
            total = F.coalesce(F.sum(c), F.lit(0))
        elif isinstance(kind, StringType):
            length = F.coalesce(F.sum(F.char_length(c)), F.lit(0))
        elif isinstance(kind, (DateType, TimestampNTZType)):
            latest = F.max(c)
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(c.isNull()).alias("null_count"),
            total.cast("decimal(38,3)").alias("total"),
            length.cast("bigint").alias("text_length"),
            latest.cast("timestamp_ntz").alias("latest"),
        )

    about = table.agg(*(F.approx_count_distinct(c).alias(c) for c in table.columns)).first()
    counts = reduce(
        DataFrame.unionByName,
        (
            different_values(table, c, about[c]).agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_count"))
            for c in table.columns
        ),
    )
    profile = table.agg(F.array(*map(figures, table.schema)).alias("columns")).select(F.inline("columns"))
    return profile.join(F.broadcast(counts), "column_name").select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count", "total", "text_length", "latest"
    )
