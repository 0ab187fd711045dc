"""Controls on the books: what changed after a month closed, and where every uploaded line went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.dates import month_start, to_date
from tillyield.operators.facts import SALES_LINES_SQL, current_headers, distinct_lines, product_flags
from tillyield.operators.measures import MONEY_SUM
from tillyield.sources.raw import RetailTables

CLOSING_DAYS = 1  # a month's books close this many days after its last day, at midnight


def header_versions(orders: DataFrame) -> DataFrame:
    """Every uploaded header with ``replaced_at``, the upload time of the receipt's next one (NULL for the last).

    A version was current at time ``t`` if ``uploaded_at < t <= replaced_at``.  Of
    exact copies, only the last is ever current.
    """
    uploads = Window.partitionBy("order_id").orderBy("uploaded_at")
    return orders.withColumn("replaced_at", F.lead("uploaded_at").over(uploads))


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each store-month as its books showed it at closing time and as it stands after later uploads.

    A header version is reported if it was current when the month it is dated in
    closed, and restated if nothing replaced it.  So one pass over the uploads
    gives both views, and the lines are folded to one amount per receipt once.
    """
    t = RetailTables(spark, folder)
    versions = header_versions(t.orders).withColumn("order_date", to_date("order_ts"))
    versions = versions.where(F.col("order_date").between(F.lit(t.span.start), F.lit(t.span.end)))
    close = F.date_add(F.last_day("order_date"), 1 + CLOSING_DAYS).cast("timestamp_ntz")
    last = F.col("replaced_at").isNull()
    reported = (F.col("uploaded_at") < close) & (last | (F.col("replaced_at") >= close))
    views = versions.select(
        "order_id", "store_id", month_start("order_date").alias("month_start"), "member_id",
        reported.alias("reported"), last.alias("restated"),
    ).where("reported or restated")

    def card(view: str) -> Column:
        return F.max(F.when(F.col(view), F.col("member_id"))).alias(f"{view}_card")

    # A receipt may have been reported for one store or month and belong to another now.
    orders = views.groupBy("order_id", "store_id", "month_start").agg(
        F.max("reported").alias("reported"), F.max("restated").alias("restated"), card("reported"), card("restated")
    )
    amounts = (
        distinct_lines(t.lines)
        .join(product_flags(t.products), "product_id", "left")
        .where(~F.coalesce("is_non_sale", F.lit(False)))
        .groupBy("order_id")
        .agg(F.sum(_net()).alias("net"))
    )
    both = F.col("reported") & F.col("restated")

    def total(view: str, chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col(view) & chosen, F.col("net"))), F.lit(0)).cast(MONEY_SUM)

    sums = {}
    for view in ("reported", "restated"):
        sums[f"{view}_net_revenue"] = total(view, F.lit(True))
        sums[f"{view}_member_net_revenue"] = total(view, F.col(f"{view}_card").isNotNull())
        sums[f"{view}_order_count"] = F.count_if(view)
    rows = orders.join(amounts, "order_id").groupBy("store_id", "month_start").agg(
        *[c.alias(name) for name, c in sums.items()],
        F.count_if(F.col("restated") & ~F.col("reported")).alias("late_orders"),
        F.count_if(both & ~F.col("reported_card").eqNullSafe(F.col("restated_card"))).alias("card_changes"),
    )
    return rows.select(
        "store_id",
        "month_start",
        "reported_net_revenue",
        "restated_net_revenue",
        (F.col("restated_net_revenue") - F.col("reported_net_revenue")).cast(MONEY_SUM).alias("net_change"),
        "reported_member_net_revenue",
        "restated_member_net_revenue",
        "reported_order_count",
        "restated_order_count",
        "late_orders",
        "card_changes",
    )


def _net() -> Column:
    return F.col("list_amount") - F.coalesce("promo_discount", F.lit(0)) - F.coalesce("member_discount", F.lit(0))


def sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every uploaded receipt line under the one outcome that kept it in the reports or out of them.

    Copies of a line are identical, so they are counted, not kept: the first one
    takes its outcome from header, date and product, the others are repeated
    uploads.  Rows and amounts add up to the uploaded table.
    """
    t = RetailTables(spark, folder)
    amounts = ("list_amount", "promo_discount", "member_discount")
    lines = t.lines.groupBy("order_id", "line_no").agg(
        *[F.any_value(c).alias(c) for c in ("product_id", *amounts)], F.count("*").alias("copies")
    )
    headers = current_headers(t.orders).select("order_id", "store_id", "order_date", F.lit(True).alias("has_header"))
    dated = F.col("order_date").between(F.lit(t.span.start), F.lit(t.span.end))
    outcome = (
        F.when(F.col("has_header").isNull(), "missing_header")
        .when(~dated, "date_out_of_span")
        .when(F.col("is_non_sale"), "non_sale")
        .otherwise("sale")
    )
    first = F.struct(outcome.alias("outcome"), F.lit(1).cast("bigint").alias("line_rows"))
    others = F.struct(F.lit("repeated_upload").alias("outcome"), (F.col("copies") - 1).alias("line_rows"))
    joined = lines.join(headers, "order_id", "left").join(product_flags(t.products), "product_id", "left")
    parts = joined.withColumn("part", F.explode(F.array(first, others))).select("*", "part.*").where("line_rows > 0")
    place = ["store_id", month_start("order_date").alias("month_start"), "outcome"]
    per_order = parts.groupBy("order_id", *place).agg(
        F.sum("line_rows").alias("line_rows"),
        *[F.coalesce(F.sum(F.col(a) * F.col("line_rows")), F.lit(0)).cast(MONEY_SUM).alias(a) for a in amounts],
    )
    sums = per_order.groupBy("store_id", "month_start", "outcome").agg(
        F.sum("line_rows").alias("line_rows"),
        F.count("*").alias("order_count"),
        *[F.sum(a).cast(MONEY_SUM).alias(a) for a in amounts],
    )
    return sums.withColumn("net_revenue", _net().cast(MONEY_SUM))


MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH {SALES_LINES_SQL},
receipt AS (
  SELECT l.order_id, sum(l.list_amount - coalesce(l.promo_discount, 0) - coalesce(l.member_discount, 0)) AS net
  FROM uniq_line l LEFT JOIN dim_product p ON p.product_id = l.product_id
  WHERE NOT coalesce(strpos(p.product_name, '优惠券') > 0, false) GROUP BY ALL),
months AS (SELECT CAST(d AS DATE) AS m FROM generate_series(DATE '2025-11-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(d)),
known AS (
  SELECT m, o.*, row_number() OVER (PARTITION BY m, order_id ORDER BY uploaded_at DESC) AS rn
  FROM months JOIN fct_order o ON o.uploaded_at < m + INTERVAL 1 MONTH + INTERVAL 1 DAY),
old AS (SELECT k.m AS month_start, k.store_id, k.order_id, k.member_id, r.net FROM known k JOIN receipt r USING (order_id)
        WHERE rn = 1 AND date_trunc('month', order_ts) = m),
new AS (SELECT date_trunc('month', order_date)::DATE AS month_start, store_id, order_id, member_id, r.net
        FROM cur_order JOIN receipt r USING (order_id) WHERE order_date BETWEEN DATE '2025-11-01' AND DATE '2026-05-31'),
j AS (SELECT coalesce(n.store_id, o.store_id) AS store_id, coalesce(n.month_start, o.month_start) AS month_start,
             o.order_id AS oid, n.order_id AS nid, o.member_id AS om, n.member_id AS nm, o.net AS onet, n.net AS nnet
      FROM old o FULL JOIN new n ON n.order_id = o.order_id AND n.store_id = o.store_id AND n.month_start = o.month_start)
SELECT store_id, month_start, CAST(coalesce(sum(onet), 0) AS DECIMAL(38,2)) AS reported_net_revenue,
       CAST(coalesce(sum(nnet), 0) AS DECIMAL(38,2)) AS restated_net_revenue,
       CAST(coalesce(sum(nnet), 0) - coalesce(sum(onet), 0) AS DECIMAL(38,2)) AS net_change,
       CAST(coalesce(sum(onet) FILTER (WHERE om IS NOT NULL), 0) AS DECIMAL(38,2)) AS reported_member_net_revenue,
       CAST(coalesce(sum(nnet) FILTER (WHERE nm IS NOT NULL), 0) AS DECIMAL(38,2)) AS restated_member_net_revenue,
       count(oid) AS reported_order_count, count(nid) AS restated_order_count,
       count(*) FILTER (WHERE oid IS NULL) AS late_orders,
       count(*) FILTER (WHERE oid IS NOT NULL AND nid IS NOT NULL AND om IS DISTINCT FROM nm) AS card_changes
FROM j GROUP BY store_id, month_start"""

SALES_RECONCILIATION_SQL = f"""WITH {SALES_LINES_SQL},
numbered AS (SELECT *, row_number() OVER (PARTITION BY order_id, line_no) AS copy FROM fct_order_line),
judged AS (
  SELECT l.*, h.store_id, date_trunc('month', h.order_date)::DATE AS month_start,
         CASE WHEN copy > 1 THEN 'repeated_upload' WHEN h.order_id IS NULL THEN 'missing_header'
              WHEN h.order_date NOT BETWEEN DATE '2025-11-01' AND DATE '2026-05-31' THEN 'date_out_of_span'
              WHEN strpos(p.product_name, '优惠券') > 0 THEN 'non_sale' ELSE 'sale' END AS outcome
  FROM numbered l LEFT JOIN cur_order h ON h.order_id = l.order_id LEFT JOIN dim_product p ON p.product_id = l.product_id)
SELECT store_id, month_start, outcome, count(*) AS line_rows, count(DISTINCT order_id) AS order_count,
       CAST(sum(list_amount) AS DECIMAL(38,2)) AS list_amount,
       CAST(sum(coalesce(promo_discount, 0)) AS DECIMAL(38,2)) AS promo_discount,
       CAST(sum(coalesce(member_discount, 0)) AS DECIMAL(38,2)) AS member_discount,
       CAST(sum(list_amount - coalesce(promo_discount, 0) - coalesce(member_discount, 0)) AS DECIMAL(38,2)) AS net_revenue
FROM judged GROUP BY store_id, month_start, outcome"""
