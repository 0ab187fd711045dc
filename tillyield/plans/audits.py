"""Audits of what tills granted: discounts, refunds and member cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.text import trim_edges
from tillyield.operators.facts import (
    SALES_LINES_SQL,
    current_headers,
    distinct_lines,
    receipt_partitions,
    sales_from_current,
)
from tillyield.operators.measures import MONEY_SUM, UNITS_SUM
from tillyield.sources.raw import RetailTables

SAME_RUN_MINUTES = 60
MANY_RECEIPTS = 3


def discount_control_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every discount that a till should not have granted, one row per sales line and reason.

    Member discounts need a registered card, no discount may exceed the list
    amount, and both have the same sign.  Only lines with a card are looked up
    in the member register.
    """
    t = RetailTables(spark, folder)
    line, promo, member = (F.signum(c) for c in ("list_amount", "promo_discount", "member_discount"))
    member_price = F.col("member_discount") != 0
    reasons = {
        "no_card": member_price & F.col("member_id").isNull(),
        "unknown_card": member_price & F.col("member_id").isNotNull(),  # until the card is found
        "over_list": F.abs("total_discount") > F.abs("list_amount"),
        "wrong_sign": (line * promo < 0) | (line * member < 0),
    }
    raised = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in reasons.items()]))
    suspects = t.sales.withColumn("reason", F.explode(raised)).select(
        "order_id", "line_no", "reason", "store_id", "order_date", "member_id", "product_id",
        "list_amount", "promo_discount", "member_discount",
    )
    on_card = F.col("reason") == "unknown_card"
    unknown = suspects.where(on_card).join(t.members.select("member_id"), "member_id", "left_anti")
    return suspects.where(~on_card).unionByName(unknown)


def _timed_sales(t: RetailTables) -> DataFrame:
    """The sales lines with their receipt's time."""
    partitions = receipt_partitions(t.lines)
    headers, lines = current_headers(t.orders, partitions=partitions), distinct_lines(t.lines, partitions)
    return sales_from_current(headers, lines, t.products, t.stores, t.span, header_columns=("order_ts",))


def refund_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned line against what the same card had bought of the product before, with the first finding.

    Only purchases of products that the same card returned are compared.
    Purchases at the moment of the return don't count; returns do.
    """
    sales = _timed_sales(RetailTables(spark, folder)).withColumn("returned", F.col("list_amount") < 0)
    returns = sales.where("returned")
    pair = ["member_id", "product_id"]
    history = sales.where("member_id is not null").join(returns.select(*pair).distinct(), pair, "left_semi")
    until_now = Window.partitionBy(*pair).orderBy("order_ts")  # lines of the same time included
    now = Window.partitionBy(*pair, "order_ts")

    def before(c: str):
        bought = F.when(~F.col("returned"), F.col(c))
        return F.coalesce(F.sum(bought).over(until_now), F.lit(0)) - F.coalesce(F.sum(bought).over(now), F.lit(0))

    compared = history.withColumns(
        {
            "bought_units": before("quantity").cast(UNITS_SUM),
            "paid": before("net_revenue").cast(MONEY_SUM),
            "returned_units": F.sum(F.when(F.col("returned"), -F.col("quantity"))).over(until_now).cast(UNITS_SUM),
            "purchases": F.count_if(~F.col("returned")).over(until_now) - F.count_if(~F.col("returned")).over(now),
        }
    ).where("returned")
    rows = compared.unionByName(returns.where("member_id is null"), allowMissingColumns=True)
    units, refund = (-F.col("quantity")).cast("decimal(18,3)"), (-F.col("net_revenue")).cast("decimal(20,2)")
    above = refund * F.col("bought_units").cast("decimal(17,3)") > F.col("paid").cast("decimal(19,2)") * units
    finding = (
        F.when(F.col("member_id").isNull(), "no_card")
        .when(F.col("purchases") == 0, "no_purchase")
        .when(F.col("returned_units") > F.col("bought_units"), "more_than_bought")
        .when(above, "above_price_paid")
        .otherwise("ok")
    )
    return rows.select(
        "order_id", "line_no", "store_id", "member_id", "product_id", units.alias("units"), refund.alias("refund"),
        "bought_units", "paid", "returned_units", finding.alias("finding"),
    )


def shared_card_audit(
    spark: SparkSession, folder: str, minutes: int = SAME_RUN_MINUTES, many: int = MANY_RECEIPTS
) -> DataFrame:
    """Runs of receipts on one card that look like several people: ``many`` in quick succession, or in two cities.

    Each receipt of a run follows the one before within ``minutes``, in whatever store.
    """
    t = RetailTables(spark, folder)
    receipts = (
        _timed_sales(t)
        .where("member_id is not null")
        .groupBy("order_id", "member_id", "order_ts", "store_id")
        .agg(F.sum("member_discount").alias("discount"))
        .join(t.stores.select("store_id", trim_edges("city").alias("city")), "store_id", "left")
    )
    card = Window.partitionBy("member_id").orderBy("order_ts", "order_id")
    waited = F.timestamp_diff("MICROSECOND", F.lag("order_ts").over(card), F.col("order_ts"))
    starts = F.coalesce(waited > minutes * 60_000_000, F.lit(True)).cast("int")
    runs = receipts.withColumn("starts", starts).withColumn("run", F.sum("starts").over(card))
    found = runs.groupBy("member_id", "run").agg(
        F.min("order_ts").alias("start_ts"),
        F.max("order_ts").alias("end_ts"),
        F.count("*").alias("receipts"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("city").alias("cities"),
        F.sum("discount").cast(MONEY_SUM).alias("member_discount"),
    )
    return found.where((F.col("receipts") >= many) | (F.col("cities") > 1)).drop("run")


DISCOUNT_CONTROL_AUDIT_SQL = f"""WITH {SALES_LINES_SQL},
c AS (SELECT order_id, line_no, store_id, order_date, member_id, product_id, list_amount, promo_discount, member_discount FROM sales),
r AS (SELECT *, 'no_card' AS reason FROM c WHERE member_discount <> 0 AND member_id IS NULL
      UNION ALL SELECT *, 'unknown_card' FROM c WHERE member_discount <> 0 AND member_id NOT IN (SELECT member_id FROM dim_member)
      UNION ALL SELECT *, 'over_list' FROM c WHERE abs(promo_discount + member_discount) > abs(list_amount)
      UNION ALL SELECT *, 'wrong_sign' FROM c WHERE sign(list_amount) * sign(promo_discount) = -1
                                                 OR sign(list_amount) * sign(member_discount) = -1)
SELECT order_id, line_no, reason, store_id, order_date, member_id, product_id, list_amount, promo_discount, member_discount FROM r"""

REFUND_AUDIT_SQL = f"""WITH {SALES_LINES_SQL},
s AS (SELECT sales.*, order_ts FROM sales JOIN cur_order USING (order_id)),
r AS (SELECT * FROM s WHERE list_amount < 0),
b AS (SELECT r.order_id, r.line_no, count(p.order_id) AS n, coalesce(sum(p.quantity), 0) AS bought, coalesce(sum(p.net_revenue), 0) AS paid
      FROM r LEFT JOIN s p ON p.member_id = r.member_id AND p.product_id = r.product_id AND p.order_ts < r.order_ts AND p.list_amount >= 0
      GROUP BY r.order_id, r.line_no),
k AS (SELECT r.order_id, r.line_no, -sum(p.quantity) AS back
      FROM r JOIN r p ON p.member_id = r.member_id AND p.product_id = r.product_id AND p.order_ts <= r.order_ts GROUP BY ALL)
SELECT order_id, line_no, store_id, member_id, product_id, CAST(-quantity AS DECIMAL(18,3)) AS units, CAST(-net_revenue AS DECIMAL(20,2)) AS refund,
       CASE WHEN member_id IS NOT NULL THEN CAST(bought AS DECIMAL(38,3)) END AS bought_units,
       CASE WHEN member_id IS NOT NULL THEN CAST(b.paid AS DECIMAL(38,2)) END AS paid, CAST(back AS DECIMAL(38,3)) AS returned_units,
       CASE WHEN member_id IS NULL THEN 'no_card' WHEN n = 0 THEN 'no_purchase' WHEN back > bought THEN 'more_than_bought'
            WHEN CAST(-net_revenue * 100 AS HUGEINT) * CAST(bought * 1000 AS HUGEINT)
               > CAST(b.paid * 100 AS HUGEINT) * CAST(-quantity * 1000 AS HUGEINT) THEN 'above_price_paid' ELSE 'ok' END AS finding
FROM r JOIN b USING (order_id, line_no) LEFT JOIN k USING (order_id, line_no)"""

SHARED_CARD_AUDIT_SQL = f"""WITH {SALES_LINES_SQL},
o AS (SELECT s.order_id, s.member_id, s.store_id, c.order_ts, trim(d.city, ' ' || chr(9) || chr(12288)) AS city, sum(s.member_discount) AS md
      FROM sales s JOIN cur_order c ON c.order_id = s.order_id LEFT JOIN dim_store d ON d.store_id = s.store_id
      WHERE s.member_id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(order_ts) OVER (PARTITION BY member_id ORDER BY order_ts, order_id) AS before FROM o),
r AS (SELECT *, sum(CASE WHEN before >= order_ts - INTERVAL 60 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY member_id ORDER BY order_ts, order_id ROWS UNBOUNDED PRECEDING) AS run FROM l)
SELECT member_id, min(order_ts) AS start_ts, max(order_ts) AS end_ts, count(*) AS receipts, count(DISTINCT store_id) AS stores,
       count(DISTINCT city) AS cities, CAST(sum(md) AS DECIMAL(38,2)) AS member_discount
FROM r GROUP BY member_id, run HAVING count(*) >= 3 OR count(DISTINCT city) > 1"""
