"""From uploaded receipts to the clean line-level sales fact.

Tills upload receipt headers and lines separately; headers may be
re-uploaded (the latest upload is the valid version) and lines of a
re-uploaded receipt arrive again.  The sales fact keeps one row per real
merchandise line of a receipt that has a header and a sale date inside the
trading span, with the header's store, member and date attached.

Partitioning: lines are hash-partitioned on ``order_id`` once; the line
de-duplication, the header join and every later per-order aggregation reuse
that partitioning, so the fact costs one shuffle of the lines and one of
the headers.  Large exports get more partitions, so that a task's share of
the receipts, and its memory, stays the same.  Product and store masters are small fixed tables that Spark
broadcasts when its size estimate allows; the hot SKU therefore never
meets a skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillyield.functions.dates import to_date
from tillyield.functions.text import name_matches, trim_edges
from tillyield.sources.schemas import MONEY
from tillyield.span import DEFAULT_SPAN, Selection, TradingSpan

HEADER_COLUMNS = ("store_id", "member_id", "order_ts", "uploaded_at", "channel")
LINES_PER_TASK = 200_000  # rows of receipts whose lines are folded in one task, about


def receipt_partitions(lines: DataFrame) -> int | None:
    """How many partitions the receipts of ``lines`` need; None where the session's number is enough."""
    needed = -(-lines.count() // LINES_PER_TASK)
    return needed if needed > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def by_receipt(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` partitioned by ``order_id``."""
    return df.repartition(partitions, "order_id") if partitions else df.repartition("order_id")


def current_headers(
    orders: DataFrame,
    columns=("store_id", "member_id", "order_ts"),
    with_upload_count: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """One row per ``order_id``: the header version with the latest ``uploaded_at``.

    Rows equal in (order_id, uploaded_at) are identical copies, so the
    choice among them does not matter.  Each column is taken with its own
    ``max_by``, which keeps fixed-width columns in a hash aggregate that
    folds re-uploads map-side, before the shuffle.  Adds ``order_date`` and
    ``is_member``; with ``with_upload_count`` also the number of distinct
    upload times of the receipt.  ``partitions`` is the number from
    ``receipt_partitions`` if lines that are joined later have it.
    """
    columns = [c for c in columns if c != "uploaded_at"]
    aggs = [F.max_by(c, "uploaded_at").alias(c) for c in columns]
    aggs.append(F.max("uploaded_at").alias("uploaded_at"))
    if with_upload_count:
        aggs.append(F.count_distinct("uploaded_at").alias("upload_count"))
    return (
        (by_receipt(orders, partitions) if partitions else orders)
        .groupBy("order_id")
        .agg(*aggs)
        .withColumn("order_date", to_date("order_ts"))
        .withColumn("is_member", F.col("member_id").isNotNull())
    )


def distinct_lines(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (order_id, line_no); re-upload copies are identical.

    Lines identical apart from ``line_no`` (an item scanned twice) are
    separate sales and stay.  The explicit repartition on ``order_id``
    serves the de-duplication and the later header join with one shuffle.
    """
    return by_receipt(lines, partitions).dropDuplicates(["order_id", "line_no"])


def product_flags(products: DataFrame, keywords=None) -> DataFrame:
    """product_id, category_id and ``is_non_sale`` for every SKU."""
    flag = name_matches("product_name") if keywords is None else name_matches("product_name", keywords)
    return products.select("product_id", "category_id", flag.alias("is_non_sale"))


def store_regions(stores: DataFrame) -> DataFrame:
    """store_id with its region name trimmed to one spelling."""
    return stores.select("store_id", trim_edges("region_name").alias("region_name"))


def dated_lines(orders: DataFrame, lines: DataFrame, span: TradingSpan = DEFAULT_SPAN) -> DataFrame:
    """Distinct lines joined to their current header, dated inside the span."""
    partitions = receipt_partitions(lines)
    headers = current_headers(orders, partitions=partitions).where(
        F.col("order_date").between(F.lit(span.start), F.lit(span.end))
    )
    return distinct_lines(lines, partitions).join(headers, "order_id", "inner")


def sales_lines(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    span: TradingSpan = DEFAULT_SPAN,
    non_sale_keywords=None,
) -> DataFrame:
    """The clean sales fact: one row per real merchandise sale line.

    Lines without a header and lines dated outside the span are dropped;
    lines of non-sale SKUs (coupons the tills book as merchandise) are
    dropped; SKUs missing from the product master stay with a NULL
    category.  NULL discounts count as 0.00, returns keep their negative
    amounts, and ``net_revenue = list_amount - promo - member discount``.
    """
    partitions = receipt_partitions(lines)
    headers = current_headers(orders, partitions=partitions)
    return sales_from_current(headers, distinct_lines(lines, partitions), products, stores, span, non_sale_keywords)


def sales_from_current(
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    span: TradingSpan = DEFAULT_SPAN,
    non_sale_keywords=None,
    header_columns=(),
) -> DataFrame:
    """The sales fact from headers already reduced to their current version and distinct lines.

    ``header_columns`` names further header columns (the channel, say) to
    carry onto every line, after the standard columns.
    """
    zero = F.lit(0).cast(MONEY)
    promo = F.coalesce(F.col("promo_discount"), zero)
    member = F.coalesce(F.col("member_discount"), zero)
    extras = list(header_columns)
    dated = headers.select("order_id", "store_id", "member_id", "order_date", "is_member", *extras).where(
        F.col("order_date").between(F.lit(span.start), F.lit(span.end))
    )
    fact = (
        lines.join(dated, "order_id", "inner")
        .join(product_flags(products, non_sale_keywords), "product_id", "left")
        .where(~F.coalesce(F.col("is_non_sale"), F.lit(False)))
        .join(store_regions(stores), "store_id", "left")
    )
    return fact.select(
        "order_id",
        "line_no",
        "order_date",
        "store_id",
        "region_name",
        "member_id",
        "is_member",
        "product_id",
        "category_id",
        "quantity",
        "list_amount",
        promo.alias("promo_discount"),
        member.alias("member_discount"),
        (promo + member).alias("total_discount"),
        (F.col("list_amount") - (promo + member)).alias("net_revenue"),
        *extras,
    )


def selected_sales(sales: DataFrame, selection: Selection) -> DataFrame:
    """The sales lines of the selected dates and regions."""
    if selection.start is not None:
        sales = sales.where(F.col("order_date") >= F.lit(selection.start))
    if selection.end is not None:
        sales = sales.where(F.col("order_date") <= F.lit(selection.end))
    return sales if selection.regions is None else sales.where(F.col("region_name").isin(*selection.regions))


# The same sales fact in plain SQL over the raw tables, as a common table
# expression named ``sales``; tests check the DataFrame plan against it.
SALES_LINES_SQL = """
cur_order AS (
  SELECT order_id, store_id, member_id, order_ts, uploaded_at, channel,
         CAST(order_ts AS DATE) AS order_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY uploaded_at DESC) AS rn
        FROM fct_order) t
  WHERE rn = 1
),
uniq_line AS (
  SELECT order_id, line_no, product_id, quantity, list_amount, promo_discount, member_discount
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY product_id) AS rn
        FROM fct_order_line) t
  WHERE rn = 1
),
sales AS (
  SELECT l.order_id, l.line_no, h.order_date, h.store_id,
         trim(s.region_name, ' ' || chr(9) || chr(12288)) AS region_name,
         h.member_id, h.member_id IS NOT NULL AS is_member,
         l.product_id, p.category_id, l.quantity, l.list_amount,
         CAST(coalesce(l.promo_discount, 0) AS DECIMAL(18,2)) AS promo_discount,
         CAST(coalesce(l.member_discount, 0) AS DECIMAL(18,2)) AS member_discount,
         CAST(coalesce(l.promo_discount, 0) + coalesce(l.member_discount, 0) AS DECIMAL(19,2)) AS total_discount,
         CAST(l.list_amount - coalesce(l.promo_discount, 0) - coalesce(l.member_discount, 0) AS DECIMAL(20,2)) AS net_revenue
  FROM uniq_line l
  JOIN cur_order h ON h.order_id = l.order_id
  LEFT JOIN dim_product p ON p.product_id = l.product_id
  LEFT JOIN dim_store s ON s.store_id = h.store_id
  WHERE h.order_date BETWEEN DATE '2025-11-01' AND DATE '2026-05-31'
    AND NOT coalesce(strpos(p.product_name, '优惠券') > 0, false)
)"""
