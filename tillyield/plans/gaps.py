"""Where a store's range or a category's promotions could earn more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.ratios import safe_ratio
from tillyield.operators.facts import SALES_LINES_SQL, store_regions
from tillyield.plans.sqltext import ratio
from tillyield.sources.raw import RetailTables

PEER_SHARE = 0.5


def store_assortment_gaps(spark: SparkSession, folder: str, peer_share: float = PEER_SHARE) -> DataFrame:
    """Products that a store never sold though at least ``peer_share`` of its region's other trading stores did.

    Only products sold by enough stores of a region are held against its
    stores, so at most ``1 / peer_share`` times as many pairs are looked at as
    were sold, never every store with every product.
    """
    t = RetailTables(spark, folder)
    regions = store_regions(t.stores)
    sold = t.sales.groupBy("store_id", "product_id").agg(F.sum("net_revenue").alias("net"))
    sold = sold.join(regions, "store_id")
    traders = sold.select("region_name", "store_id").distinct()
    peers = F.count(F.lit(1)).over(Window.partitionBy("region_name")) - 1
    traders = traders.withColumn("peers", peers).where("peers > 0")
    # A store that lacks the product is none of its sellers, so all of them are its peers.
    sellers = sold.groupBy("region_name", "product_id").agg(F.count("*").alias("selling_peers"), F.sum("net").alias("net"))
    wide = sellers.join(traders.select("region_name", "peers").distinct(), "region_name").where(
        (F.col("selling_peers") >= F.col("peers") * F.lit(peer_share)) & (F.col("selling_peers") <= F.col("peers"))
    )
    missing = wide.join(traders.select("region_name", "store_id"), "region_name").join(
        sold.select("store_id", "product_id"), ["store_id", "product_id"], "left_anti"
    )
    return missing.select(
        "store_id", "product_id", "peers", "selling_peers", safe_ratio("net", "selling_peers").alias("avg_peer_net_revenue")
    )


# The span's whole weeks, Monday to Sunday.
FIRST_MONDAY = dt.date(2025, 11, 3)
LAST_SUNDAY = dt.date(2026, 5, 31)


def promo_response(
    spark: SparkSession, folder: str, start: dt.date = FIRST_MONDAY, end: dt.date = LAST_SUNDAY
) -> DataFrame:
    """Per category, the relative change in units for each unit of promotion rate.

    A product's weeks are compared with its own average only, so large and small
    products weigh alike: the slope of log units on promotion rate is taken over
    deviations from each product's means.  The receipts are folded to product
    weeks first; weeks without positive units and list amount are left out.
    """
    sales = RetailTables(spark, folder).sales.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    weeks = sales.groupBy("category_id", "product_id", F.trunc("order_date", "week").alias("week")).agg(
        *[F.sum(c).alias(c) for c in ("quantity", "list_amount", "promo_discount")]
    )
    points = weeks.where("quantity > 0 and list_amount > 0").withColumns(
        {"x": safe_ratio("promo_discount", "list_amount"), "y": F.ln(F.col("quantity").cast("double"))}
    )
    product = Window.partitionBy("product_id")
    centred = points.withColumns({f"d{c}": F.col(c) - F.avg(c).over(product) for c in ("x", "y")})
    spread = F.sum(F.col("dx") * F.col("dx"))
    return centred.groupBy("category_id").agg(
        F.count_distinct("product_id").alias("products"),
        F.count("*").alias("points"),
        safe_ratio(F.sum("promo_discount"), F.sum("list_amount")).alias("promo_rate"),
        F.when(spread >= 1e-12, F.sum(F.col("dx") * F.col("dy")) / spread).alias("response"),
    )


STORE_ASSORTMENT_GAPS_SQL = f"""WITH {SALES_LINES_SQL},
st AS (SELECT DISTINCT s.store_id, s.region_name FROM sales s JOIN dim_store d ON d.store_id = s.store_id),
sp AS (SELECT s.store_id, s.region_name, product_id, sum(net_revenue) AS net FROM sales s JOIN st ON st.store_id = s.store_id GROUP BY ALL),
pairs AS (SELECT st.store_id, st.region_name, p.product_id FROM st CROSS JOIN (SELECT DISTINCT product_id FROM sp) p
          WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.store_id = st.store_id AND sp.product_id = p.product_id)),
g AS (SELECT pairs.store_id, pairs.product_id,
             (SELECT count(*) FROM st o WHERE o.region_name = pairs.region_name AND o.store_id <> pairs.store_id) AS peers,
             count(sp.store_id) AS selling_peers, sum(sp.net) AS net
      FROM pairs JOIN sp ON sp.region_name = pairs.region_name AND sp.product_id = pairs.product_id
      GROUP BY pairs.store_id, pairs.product_id, pairs.region_name)
SELECT store_id, product_id, peers, selling_peers, {ratio('net', 'selling_peers')} AS avg_peer_net_revenue
FROM g WHERE peers > 0 AND selling_peers >= 0.5 * peers"""

PROMO_RESPONSE_SQL = f"""WITH {SALES_LINES_SQL},
w AS (SELECT category_id, product_id, date_trunc('week', order_date) AS week, sum(quantity) AS q, sum(list_amount) AS la,
             sum(promo_discount) AS pd FROM sales WHERE order_date >= DATE '2025-11-03' GROUP BY ALL HAVING q > 0 AND la > 0),
p AS (SELECT *, CAST(pd AS DOUBLE) / CAST(la AS DOUBLE) AS x, ln(CAST(q AS DOUBLE)) AS y FROM w),
m AS (SELECT product_id, avg(x) AS mx, avg(y) AS my FROM p GROUP BY product_id),
d AS (SELECT p.*, x - mx AS dx, y - my AS dy FROM p JOIN m USING (product_id))
SELECT category_id, count(DISTINCT product_id) AS products, count(*) AS points, {ratio('sum(pd)', 'sum(la)')} AS promo_rate,
       CASE WHEN sum(dx * dx) >= 1e-12 THEN sum(dx * dy) / sum(dx * dx) END AS response FROM d GROUP BY category_id"""
