"""Product and category analyses: contribution, Pareto, ABC, unsold and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.ratios import safe_ratio
from tillyield.functions.text import trim_edges
from tillyield.operators import assortment as ops
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import MONEY_SUM, UNITS_SUM, base_measures
from tillyield.operators.ranking import abc_classes, rank_within, share_of_total, top_n
from tillyield.sources.raw import RetailTables


def zero_sales_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Merchandise SKUs with no sales line in the span, coupons excluded."""
    t = RetailTables(spark, folder)
    return ops.zero_sales_skus(t.products, t.sales)


def zero_sales_share(spark: SparkSession, folder: str) -> DataFrame:
    """Unsold merchandise SKUs, pool size and their ratio per category and in total."""
    t = RetailTables(spark, folder)
    return ops.zero_sales_share(t.products, t.sales)


def slow_movers(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The 200 weakest merchandise SKUs by net revenue, unsold ones first."""
    t = RetailTables(spark, folder)
    return ops.slow_movers(t.products, t.sales, n)


def non_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Coupon lines the tills booked as sales, per product."""
    t = RetailTables(spark, folder)
    return ops.non_sales_audit(t.orders, t.lines, t.products, t.span)


def coupon_products(spark: SparkSession, folder: str) -> DataFrame:
    """Non-sale SKUs with the number of merchandise SKUs their names resemble."""
    return ops.coupon_lookalikes(RetailTables(spark, folder).products)


def _sku_measures(t: RetailTables) -> DataFrame:
    """Per SKU of the sales lines: sums and order count."""
    return base_measures(t.sales, ["product_id"]).select(
        "product_id", "units", "list_amount", "total_discount", "net_revenue", "order_count"
    )


def _sku_universe(t: RetailTables) -> DataFrame:
    """Merchandise SKUs of the master plus SKUs sold but missing from it."""
    merch = ops.merchandise(t.products).select("product_id", "category_id")
    return merch.join(_sku_measures(t), "product_id", "full")


def product_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Subject analysis: units, revenue, discount rate, share, cumulative share, rank, unsold flag.

    The windows run over one row per SKU (bounded by the product master).
    """
    t = RetailTables(spark, folder)
    zero = F.lit(0).cast(MONEY_SUM)
    rows = _sku_universe(t).select(
        "product_id",
        "category_id",
        F.coalesce("units", F.lit(0).cast(UNITS_SUM)).alias("units"),
        F.coalesce("list_amount", zero).alias("list_amount"),
        F.coalesce("net_revenue", zero).alias("net_revenue"),
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        F.col("order_count").isNull().alias("is_unsold"),
    )
    total = F.sum("net_revenue").over(Window.partitionBy())
    running = Window.orderBy(F.desc("net_revenue"), F.asc("product_id")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return rows.select(
        "product_id",
        "category_id",
        "units",
        "list_amount",
        "net_revenue",
        "discount_rate",
        "order_count",
        safe_ratio(F.col("net_revenue"), total).alias("revenue_share"),
        safe_ratio(F.sum("net_revenue").over(running), total).alias("cumulative_share"),
        rank_within("net_revenue").alias("revenue_rank"),
        "is_unsold",
    )


def product_pareto_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Pareto curve of SKUs with positive net revenue."""
    t = RetailTables(spark, folder)
    positive = ops.sku_sales(t.sales).where(F.col("net_revenue") > 0)
    order = Window.orderBy(F.desc("net_revenue"), F.asc("product_id"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    total = F.sum("net_revenue").over(everything)
    cum = F.sum("net_revenue").over(running)
    return positive.select(
        F.row_number().over(order).cast("bigint").alias("position"),
        "product_id",
        "net_revenue",
        safe_ratio(cum, total).alias("cumulative_share"),
        safe_ratio(F.row_number().over(order), F.count(F.lit(1)).over(everything)).alias("sku_share"),
        (safe_ratio(cum - F.col("net_revenue"), total) < 0.80).alias("within_80"),
    )


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """ABC class of each merchandise SKU by cumulative share of revenue."""
    t = RetailTables(spark, folder)
    rows = _sku_universe(t).select(
        "product_id", F.coalesce("net_revenue", F.lit(0).cast(MONEY_SUM)).alias("net_revenue")
    )
    return abc_classes(rows, "net_revenue", ["product_id"]).select(
        "product_id", "net_revenue", "share_before", "abc_class"
    )


def category_structure(spark: SparkSession, folder: str) -> DataFrame:
    """Subject analysis: per category revenue, discount rate, shares, ABC class and SKU counts."""
    t = RetailTables(spark, folder)
    zero = F.lit(0).cast(MONEY_SUM)
    merch = ops.merchandise(t.products)
    sold = ops.sold_skus(t.sales).withColumn("sold", F.lit(1))
    pool = (
        merch.join(sold, "product_id", "left")
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("sku_pool"), F.count("sold").alias("sold_skus"))
    )
    revenue = t.sales.groupBy("category_id").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
        F.sum("list_amount").cast(MONEY_SUM).alias("list_amount"),
        F.sum("total_discount").alias("total_discount"),
    )
    names = t.categories.select("category_id", trim_edges("category_name").alias("category_name"))
    keys = (
        names.select("category_id")
        .union(merch.select("category_id"))
        .union(revenue.select("category_id"))
        .distinct()
    )
    k, n, r, p = keys.alias("k"), names.alias("n"), revenue.alias("r"), pool.alias("p")
    key = F.col("k.category_id")
    rows = (
        k.join(n, key.eqNullSafe(F.col("n.category_id")), "left")
        .join(r, key.eqNullSafe(F.col("r.category_id")), "left")
        .join(p, key.eqNullSafe(F.col("p.category_id")), "left")
        .select(
            key.alias("category_id"),
            "n.category_name",
            "r.net_revenue",
            "r.list_amount",
            "r.total_discount",
            "p.sku_pool",
            "p.sold_skus",
        )
    )
    rows = rows.select(
        "category_id",
        "category_name",
        F.coalesce("net_revenue", zero).alias("net_revenue"),
        F.coalesce("list_amount", zero).alias("list_amount"),
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        F.coalesce("sku_pool", F.lit(0)).alias("sku_pool"),
        F.coalesce("sold_skus", F.lit(0)).alias("sold_skus"),
    )
    positive_total = F.sum(F.when(F.col("net_revenue") > 0, F.col("net_revenue"))).over(Window.partitionBy())
    classed = abc_classes(rows, "net_revenue", ["category_id"], null_share_for_non_positive=False)
    return classed.select(
        "category_id",
        "category_name",
        "net_revenue",
        "list_amount",
        "discount_rate",
        F.when(F.col("net_revenue") > 0, safe_ratio(F.col("net_revenue"), positive_total)).alias("revenue_share"),
        "share_before",
        "abc_class",
        "sku_pool",
        "sold_skus",
        (F.col("sku_pool") - F.col("sold_skus")).alias("unsold_skus"),
    )


def category_contribution_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of company revenue and each SKU's share of its category."""
    t = RetailTables(spark, folder)
    per_sku = t.sales.groupBy("category_id", "product_id").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("product_net")
    )
    category_net = F.sum("product_net").over(Window.partitionBy("category_id"))
    with_cat = per_sku.withColumn("category_net", category_net.cast(MONEY_SUM))
    company = F.sum("product_net").over(Window.partitionBy())
    return with_cat.select(
        "category_id",
        "product_id",
        "product_net",
        "category_net",
        safe_ratio("product_net", "category_net").alias("share_of_category"),
        safe_ratio(F.col("category_net"), company).alias("category_share_of_company"),
    )


def store_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's revenue split across categories against the company mix."""
    t = RetailTables(spark, folder)
    cells = t.sales.groupBy("store_id", "category_id").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue")
    )
    company_share = safe_ratio(
        F.sum("net_revenue").over(Window.partitionBy("category_id")), F.sum("net_revenue").over(Window.partitionBy())
    )
    return (
        cells.select(
            "store_id",
            "category_id",
            "net_revenue",
            share_of_total("net_revenue", ["store_id"]).alias("store_share"),
            company_share.alias("company_share"),
        )
        .withColumn("mix_gap", F.col("store_share") - F.col("company_share"))
    )


def category_abc_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of categories computed within each region."""
    t = RetailTables(spark, folder)
    cells = t.sales.groupBy("region_name", "category_id").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue")
    )
    return abc_classes(cells, "net_revenue", ["category_id"], within=["region_name"]).select(
        "region_name", "category_id", "net_revenue", "share_before", "abc_class"
    )


def top_products_per_category(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ten leading SKUs of each category by net revenue."""
    t = RetailTables(spark, folder)
    per_sku = t.sales.groupBy("category_id", "product_id").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue")
    )
    shared = per_sku.withColumn("share_of_category", share_of_total("net_revenue", ["category_id"]))
    return top_n(shared, "net_revenue", ["product_id"], n, within=["category_id"]).select(
        "category_id", "position", "product_id", "net_revenue", "share_of_category"
    )


def top_stores(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The twenty leading stores by net revenue, with their share of the company."""
    t = RetailTables(spark, folder)
    stores = base_measures(t.sales, ["store_id"], amounts=("net_revenue",)).select(
        "store_id", "net_revenue", "order_count"
    )
    shared = stores.withColumn("revenue_share", share_of_total("net_revenue"))
    return top_n(shared, "net_revenue", ["store_id"], n).select(
        "position", "store_id", "net_revenue", "order_count", "revenue_share"
    )


def contribution_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Per sold SKU: revenue share (x), discount rate (y) and units (size)."""
    t = RetailTables(spark, folder)
    return ops.sku_sales(t.sales).select(
        "product_id",
        share_of_total("net_revenue").alias("revenue_share"),
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        "units",
    )


_W = f"WITH {SALES_LINES_SQL}"
_MERCH = "merch AS (SELECT * FROM dim_product WHERE strpos(product_name, '优惠券') = 0)"
_TRIM = "' ' || chr(9) || chr(12288)"

ZERO_SALES_SKUS_SQL = f"""{_W}, {_MERCH}
SELECT product_id, trim(product_name, {_TRIM}) AS product_name, category_id, list_price
FROM merch WHERE product_id NOT IN (SELECT product_id FROM sales)"""

ZERO_SALES_SHARE_SQL = f"""{_W}, {_MERCH},
p AS (SELECT m.category_id, m.product_id IN (SELECT product_id FROM sales) AS sold FROM merch m)
SELECT category_id, false AS is_total, count(*) AS sku_pool, count(*) FILTER (WHERE NOT sold) AS unsold_skus,
       CAST(count(*) FILTER (WHERE NOT sold) AS DOUBLE) / count(*) AS unsold_share
FROM p GROUP BY category_id
UNION ALL
SELECT NULL, true, count(*), count(*) FILTER (WHERE NOT sold),
       CAST(count(*) FILTER (WHERE NOT sold) AS DOUBLE) / count(*) FROM p"""

SLOW_MOVERS_SQL = f"""{_W}, {_MERCH},
s AS (SELECT product_id, sum(net_revenue) AS net, sum(quantity) AS units FROM sales GROUP BY product_id),
r AS (SELECT m.product_id, CAST(coalesce(s.net, 0) AS DECIMAL(38,2)) AS net_revenue,
             CAST(coalesce(s.units, 0) AS DECIMAL(38,3)) AS units
      FROM merch m LEFT JOIN s USING (product_id))
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY net_revenue, units, product_id) AS INTEGER) AS position,
         product_id, net_revenue, units FROM r) q
WHERE position <= 200"""

PRODUCT_CONTRIBUTION_SQL = f"""{_W}, {_MERCH},
s AS (SELECT product_id, sum(quantity) AS units, sum(list_amount) AS list_amount, sum(total_discount) AS disc,
             sum(net_revenue) AS net, count(DISTINCT order_id) AS orders FROM sales GROUP BY product_id),
u AS (SELECT coalesce(m.product_id, s.product_id) AS product_id, m.category_id,
             CAST(coalesce(s.units, 0) AS DECIMAL(38,3)) AS units,
             CAST(coalesce(s.list_amount, 0) AS DECIMAL(38,2)) AS list_amount,
             CAST(coalesce(s.net, 0) AS DECIMAL(38,2)) AS net_revenue,
             CAST(s.disc AS DOUBLE) / NULLIF(CAST(s.list_amount AS DOUBLE), 0) AS discount_rate,
             CAST(coalesce(s.orders, 0) AS BIGINT) AS order_count, s.product_id IS NULL AS is_unsold
      FROM merch m FULL JOIN s ON m.product_id = s.product_id)
SELECT product_id, category_id, units, list_amount, net_revenue, discount_rate, order_count,
       CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER () AS DOUBLE), 0) AS revenue_share,
       CAST(sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / NULLIF(CAST(sum(net_revenue) OVER () AS DOUBLE), 0) AS cumulative_share,
       CAST(rank() OVER (ORDER BY net_revenue DESC) AS INTEGER) AS revenue_rank, is_unsold
FROM u"""

PRODUCT_PARETO_CURVE_SQL = f"""{_W},
s AS (SELECT product_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue FROM sales GROUP BY product_id
      HAVING sum(net_revenue) > 0),
o AS (SELECT *, row_number() OVER (ORDER BY net_revenue DESC, product_id) AS position,
             sum(net_revenue) OVER (ORDER BY net_revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(net_revenue) OVER () AS total, count(*) OVER () AS n FROM s)
SELECT CAST(position AS BIGINT) AS position, product_id, net_revenue,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CAST(position AS DOUBLE) / n AS sku_share,
       CAST(cum - net_revenue AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 AS within_80
FROM o"""

_ABC = """CASE WHEN NOT ({v} > 0) THEN 'C' WHEN {sb} < 0.8 THEN 'A' WHEN {sb} < 0.95 THEN 'B' ELSE 'C' END"""

PRODUCT_ABC_CLASSES_SQL = f"""{_W}, {_MERCH},
s AS (SELECT product_id, sum(net_revenue) AS net FROM sales GROUP BY product_id),
u AS (SELECT coalesce(m.product_id, s.product_id) AS product_id,
             CAST(coalesce(s.net, 0) AS DECIMAL(38,2)) AS net_revenue
      FROM merch m FULL JOIN s ON m.product_id = s.product_id),
o AS (SELECT *, CASE WHEN net_revenue > 0 THEN
        CAST(coalesce(sum(CASE WHEN net_revenue > 0 THEN net_revenue END)
               OVER (ORDER BY net_revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
        / CAST(sum(CASE WHEN net_revenue > 0 THEN net_revenue END) OVER () AS DOUBLE) END AS share_before FROM u)
SELECT product_id, net_revenue, share_before, {_ABC.format(v='net_revenue', sb='share_before')} AS abc_class FROM o"""

CATEGORY_STRUCTURE_SQL = f"""{_W}, {_MERCH},
rev AS (SELECT category_id, sum(net_revenue) AS net, sum(list_amount) AS la, sum(total_discount) AS disc
        FROM sales GROUP BY category_id),
pool AS (SELECT category_id, count(*) AS sku_pool,
                count(*) FILTER (WHERE product_id IN (SELECT product_id FROM sales)) AS sold_skus
         FROM merch GROUP BY category_id),
k AS (SELECT category_id FROM dim_category UNION SELECT category_id FROM merch UNION SELECT category_id FROM rev),
u AS (SELECT k.category_id, trim(c.category_name, {_TRIM}) AS category_name,
             CAST(coalesce(rev.net, 0) AS DECIMAL(38,2)) AS net_revenue,
             CAST(coalesce(rev.la, 0) AS DECIMAL(38,2)) AS list_amount,
             CAST(rev.disc AS DOUBLE) / NULLIF(CAST(rev.la AS DOUBLE), 0) AS discount_rate,
             coalesce(pool.sku_pool, 0) AS sku_pool, coalesce(pool.sold_skus, 0) AS sold_skus
      FROM k LEFT JOIN dim_category c ON c.category_id IS NOT DISTINCT FROM k.category_id
      LEFT JOIN rev ON rev.category_id IS NOT DISTINCT FROM k.category_id
      LEFT JOIN pool ON pool.category_id IS NOT DISTINCT FROM k.category_id),
o AS (SELECT *, sum(CASE WHEN net_revenue > 0 THEN net_revenue END) OVER () AS p,
             coalesce(sum(CASE WHEN net_revenue > 0 THEN net_revenue END)
               OVER (ORDER BY net_revenue DESC, category_id ASC NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM u)
SELECT category_id, category_name, net_revenue, list_amount, discount_rate,
       CASE WHEN net_revenue > 0 THEN CAST(net_revenue AS DOUBLE) / CAST(p AS DOUBLE) END AS revenue_share,
       CAST(before AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0) AS share_before,
       {_ABC.format(v='net_revenue', sb='CAST(before AS DOUBLE) / NULLIF(CAST(p AS DOUBLE), 0)')} AS abc_class,
       CAST(sku_pool AS BIGINT) AS sku_pool, CAST(sold_skus AS BIGINT) AS sold_skus,
       CAST(sku_pool - sold_skus AS BIGINT) AS unsold_skus
FROM o"""

CATEGORY_CONTRIBUTION_SHARE_SQL = f"""{_W},
s AS (SELECT category_id, product_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS product_net
      FROM sales GROUP BY category_id, product_id),
c AS (SELECT *, CAST(sum(product_net) OVER (PARTITION BY category_id) AS DECIMAL(38,2)) AS category_net,
             sum(product_net) OVER () AS company FROM s)
SELECT category_id, product_id, product_net, category_net,
       CAST(product_net AS DOUBLE) / NULLIF(CAST(category_net AS DOUBLE), 0) AS share_of_category,
       CAST(category_net AS DOUBLE) / NULLIF(CAST(company AS DOUBLE), 0) AS category_share_of_company
FROM c"""

STORE_CATEGORY_MIX_SQL = f"""{_W},
s AS (SELECT store_id, category_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
      FROM sales GROUP BY store_id, category_id),
c AS (SELECT *,
        CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER (PARTITION BY store_id) AS DOUBLE), 0) AS store_share,
        CAST(sum(net_revenue) OVER (PARTITION BY category_id) AS DOUBLE)
          / NULLIF(CAST(sum(net_revenue) OVER () AS DOUBLE), 0) AS company_share FROM s)
SELECT store_id, category_id, net_revenue, store_share, company_share, store_share - company_share AS mix_gap FROM c"""

CATEGORY_ABC_BY_REGION_SQL = f"""{_W},
s AS (SELECT region_name, category_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
      FROM sales GROUP BY region_name, category_id),
o AS (SELECT *, CASE WHEN net_revenue > 0 THEN
        CAST(coalesce(sum(CASE WHEN net_revenue > 0 THEN net_revenue END)
               OVER (PARTITION BY region_name ORDER BY net_revenue DESC, category_id ASC NULLS LAST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE)
        / CAST(sum(CASE WHEN net_revenue > 0 THEN net_revenue END) OVER (PARTITION BY region_name) AS DOUBLE)
        END AS share_before FROM s)
SELECT region_name, category_id, net_revenue, share_before,
       {_ABC.format(v='net_revenue', sb='share_before')} AS abc_class FROM o"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_W},
s AS (SELECT category_id, product_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
      FROM sales GROUP BY category_id, product_id),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY category_id ORDER BY net_revenue DESC, product_id) AS INTEGER) AS position,
        CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER (PARTITION BY category_id) AS DOUBLE), 0)
          AS share_of_category FROM s)
SELECT category_id, position, product_id, net_revenue, share_of_category FROM o WHERE position <= 10"""

TOP_STORES_SQL = f"""{_W},
s AS (SELECT store_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
             CAST(count(DISTINCT order_id) AS BIGINT) AS order_count FROM sales GROUP BY store_id),
o AS (SELECT CAST(row_number() OVER (ORDER BY net_revenue DESC, store_id) AS INTEGER) AS position, store_id,
             net_revenue, order_count,
             CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER () AS DOUBLE), 0) AS revenue_share FROM s)
SELECT * FROM o WHERE position <= 20"""

CONTRIBUTION_SCATTER_SQL = f"""{_W},
s AS (SELECT product_id, sum(net_revenue) AS net, sum(list_amount) AS la, sum(total_discount) AS disc,
             CAST(sum(quantity) AS DECIMAL(38,3)) AS units FROM sales GROUP BY product_id)
SELECT product_id, CAST(net AS DOUBLE) / NULLIF(CAST(sum(net) OVER () AS DOUBLE), 0) AS revenue_share,
       CAST(disc AS DOUBLE) / NULLIF(CAST(la AS DOUBLE), 0) AS discount_rate, units FROM s"""

NON_SALES_AUDIT_SQL = f"""WITH {SALES_LINES_SQL},
dl AS (SELECT l.*, coalesce(strpos(p.product_name, '优惠券') > 0, false) AS non_sale,
              trim(p.product_name, {_TRIM}) AS pname
       FROM uniq_line l JOIN cur_order h USING (order_id)
       LEFT JOIN dim_product p ON p.product_id = l.product_id
       WHERE h.order_date BETWEEN DATE '2025-11-01' AND DATE '2026-05-31'),
oc AS (SELECT order_id FROM dl GROUP BY order_id HAVING bool_and(non_sale))
SELECT product_id, any_value(pname) AS product_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(quantity) AS DECIMAL(38,3)) AS units, CAST(sum(list_amount) AS DECIMAL(38,2)) AS list_amount,
       count(DISTINCT order_id) FILTER (WHERE order_id IN (SELECT order_id FROM oc)) AS coupon_only_orders
FROM dl WHERE non_sale GROUP BY product_id"""

COUPON_PRODUCTS_SQL = f"""WITH p AS (SELECT product_id, category_id, trim(product_name, {_TRIM}) AS name,
                  strpos(product_name, '优惠券') > 0 AS marked FROM dim_product),
c AS (SELECT product_id, name, split_part(name, '优惠券', 1) AS base_name, category_id FROM p WHERE marked)
SELECT c.product_id, c.name, c.base_name, c.category_id,
       CAST(CASE WHEN c.base_name = '' THEN 0 ELSE
         (SELECT count(*) FROM p WHERE NOT p.marked AND starts_with(p.name, c.base_name)) END AS BIGINT) AS lookalikes
FROM c"""
