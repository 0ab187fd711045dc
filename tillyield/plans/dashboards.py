"""Tables behind the four dashboard pages, alerts, benchmarks and roll-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.dates import month_start, shift_month_clamped
from tillyield.functions.ratios import growth, safe_ratio
from tillyield.functions.status import DEFAULT_RULES, DISCOUNT_RATE_RULE, REALIZATION_RATE_RULE, alert_status, classify
from tillyield.functions.text import trim_edges
from tillyield.operators.comparisons import compare_ranges
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import KPI_COLUMNS, MONEY_SUM, base_measures, summarize, with_rates
from tillyield.operators.ranking import rank_within
from tillyield.plans.sqltext import KPI_BASE_SQL, KPI_RATES_SQL, base_select, ratio
from tillyield.sources.raw import RetailTables

# The dashboard's as-of date: mid-May 2026, so month to date differs from
# the whole month.
AS_OF = dt.date(2026, 5, 15)


def revenue_cockpit(spark: SparkSession, folder: str, as_of: dt.date = AS_OF, rules=DEFAULT_RULES) -> DataFrame:
    """Page one: each headline measure month to date against the same days of the prior month."""
    t = RetailTables(spark, folder)
    cur = (as_of.replace(day=1), as_of)
    prior_end = shift_month_clamped(as_of, -1)
    prior = (prior_end.replace(day=1), prior_end)
    wide = compare_ranges(t.sales, cur, prior, prefixes=("mtd", "prior"))
    kpis = F.array(
        *[
            F.struct(
                F.lit(k).alias("kpi"),
                F.col(f"mtd_{k}").cast("double").alias("mtd_value"),
                F.col(f"prior_{k}").cast("double").alias("prior_value"),
            )
            for k in KPI_COLUMNS
        ]
    )
    rows = wide.select(F.inline(kpis))
    status = F.lit(None).cast("string")
    for rule in rules:
        status = F.when(F.col("kpi") == rule.kpi, alert_status("mtd_value", rule)).otherwise(status)
    return rows.select(
        "kpi",
        "mtd_value",
        "prior_value",
        (F.col("mtd_value") - F.col("prior_value")).alias("change"),
        growth("mtd_value", "prior_value").alias("growth"),
        status.alias("status"),
    )


def discount_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Page two: per month and region, the four layers, four rates and the discount split."""
    sales = RetailTables(spark, folder).sales.withColumn("month_start", month_start("order_date"))
    sums = sales.groupBy("month_start", "region_name").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("list_amount", "promo_discount", "member_discount", "net_revenue")]
    )
    total = F.col("promo_discount") + F.col("member_discount")
    return sums.select(
        "month_start",
        "region_name",
        "list_amount",
        "promo_discount",
        "member_discount",
        "net_revenue",
        safe_ratio("promo_discount", "list_amount").alias("promo_rate"),
        safe_ratio("member_discount", "list_amount").alias("member_rate"),
        safe_ratio(total, F.col("list_amount")).alias("discount_rate"),
        safe_ratio("net_revenue", "list_amount").alias("realization_rate"),
        safe_ratio(F.col("promo_discount"), total).alias("promo_share"),
        safe_ratio(F.col("member_discount"), total).alias("member_share"),
    )


def store_scorecard(spark: SparkSession, folder: str, rule=DISCOUNT_RATE_RULE) -> DataFrame:
    """Page three: each store against its region and the company, idle stores included.

    Per-store measures are joined to the store master; the region and
    company figures are windows over those store rows.
    """
    t = RetailTables(spark, folder)
    per_store = base_measures(t.sales, ["store_id"])
    stores = t.stores.select("store_id", trim_edges("region_name").alias("region_name"))
    rows = stores.join(per_store, "store_id", "left").select(
        "store_id",
        "region_name",
        F.coalesce("net_revenue", F.lit(0).cast(MONEY_SUM)).alias("net_revenue"),
        F.coalesce("order_count", F.lit(0)).alias("order_count"),
        "list_amount",
        "total_discount",
    )
    trading_net = F.when(F.col("order_count") > 0, F.col("net_revenue").cast("double"))
    region = Window.partitionBy("region_name")
    rows = rows.select(
        "*",
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        safe_ratio("net_revenue", "order_count").alias("avg_order_value"),
        F.avg(trading_net).over(region).alias("region_avg_net"),
        F.avg(trading_net).over(Window.partitionBy()).alias("company_avg_net"),
        safe_ratio(F.sum("total_discount").over(region), F.sum("list_amount").over(region)).alias(
            "region_discount_rate"
        ),
        rank_within("net_revenue", ["region_name"]).alias("rank_in_region"),
    )
    return rows.select(
        "store_id",
        "region_name",
        "net_revenue",
        "order_count",
        "discount_rate",
        "avg_order_value",
        "region_avg_net",
        "company_avg_net",
        (F.col("net_revenue").cast("double") - F.col("region_avg_net")).alias("net_gap_region"),
        "region_discount_rate",
        (F.col("discount_rate") - F.col("region_discount_rate")).alias("rate_gap_region"),
        "rank_in_region",
        alert_status("discount_rate", rule).alias("status"),
    )


def product_member_value(spark: SparkSession, folder: str) -> DataFrame:
    """Page four: per category and member status, revenue, category share, discount rate, order value."""
    t = RetailTables(spark, folder)
    cells = base_measures(
        t.sales, ["category_id", "is_member"], amounts=("list_amount", "total_discount", "net_revenue")
    )
    return cells.select(
        "category_id",
        "is_member",
        "net_revenue",
        "list_amount",
        "order_count",
        safe_ratio(F.col("net_revenue"), F.sum("net_revenue").over(Window.partitionBy("category_id"))).alias(
            "category_share"
        ),
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        safe_ratio("net_revenue", "order_count").alias("avg_order_value"),
    )


def revenue_waterfall(spark: SparkSession, folder: str) -> DataFrame:
    """Four ordered bars from list amount through both discounts to net revenue."""
    sales = RetailTables(spark, folder).sales
    totals = sales.agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("list_amount", "promo_discount", "member_discount", "net_revenue")]
    )
    zero = F.lit(0).cast(MONEY_SUM)
    la, pd_, md, net = (F.col(c) for c in ("list_amount", "promo_discount", "member_discount", "net_revenue"))

    def bar(no, step, amount, start, end):
        return F.struct(
            F.lit(no).alias("step_no"),
            F.lit(step).alias("step"),
            amount.cast(MONEY_SUM).alias("amount"),
            start.cast(MONEY_SUM).alias("bar_start"),
            end.cast(MONEY_SUM).alias("bar_end"),
        )

    steps = F.array(
        bar(1, "list_amount", la, zero, la),
        bar(2, "promo_discount", -pd_, la, la - pd_),
        bar(3, "member_discount", -md, la - pd_, la - pd_ - md),
        bar(4, "net_revenue", net, zero, net),
    )
    return totals.select(F.inline(steps))


def store_kpi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Store-months whose discount rate or price realization crosses a threshold."""
    sales = RetailTables(spark, folder).sales.withColumn("month_start", month_start("order_date"))
    sums = sales.groupBy("store_id", "month_start").agg(
        *[F.sum(c).alias(c) for c in ("list_amount", "total_discount", "net_revenue")]
    )
    rated = sums.select(
        "store_id",
        "month_start",
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        safe_ratio("net_revenue", "list_amount").alias("realization_rate"),
    )
    return rated.select(
        "*",
        alert_status("discount_rate", DISCOUNT_RATE_RULE).alias("discount_status"),
        alert_status("realization_rate", REALIZATION_RATE_RULE).alias("realization_status"),
    )


# Order value bands in yuan: upper bounds and labels; negative values are
# return receipts.
BAND_BOUNDS = (0, 20, 50, 100, 200, 500)
BAND_LABELS = ("return", "0-20", "20-50", "50-100", "100-200", "200-500", "500+")


def order_value_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Orders grouped by net value: orders, revenue and member share per band.

    Order values are folded on the order-partitioned fact without a shuffle;
    only one row per order moves to the band aggregation.
    """
    sales = RetailTables(spark, folder).sales
    per_order = sales.groupBy("order_id").agg(
        F.sum("net_revenue").alias("value"), F.max(F.col("is_member").cast("int")).alias("is_member")
    )
    band = classify("value", BAND_BOUNDS, BAND_LABELS)
    order_of = F.create_map(*[x for i, b in enumerate(BAND_LABELS) for x in (F.lit(b), F.lit(i))])
    banded = per_order.withColumn("band", band)
    return banded.groupBy("band").agg(
        F.element_at(order_of, F.col("band")).alias("band_order"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("value").cast(MONEY_SUM).alias("net_revenue"),
        safe_ratio(F.sum("is_member"), F.count(F.lit(1))).alias("member_order_share"),
    ).select("band", F.col("band_order").cast("int").alias("band_order"), "order_count", "net_revenue",
             "member_order_share")


def member_vs_nonmember(spark: SparkSession, folder: str) -> DataFrame:
    """Member against non-member purchases: discount rates, their multiple, order values, gap."""
    return _member_gap(RetailTables(spark, folder).sales)


def member_gap_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Member against non-member purchases in each region."""
    return _member_gap(RetailTables(spark, folder).sales, "region_name")


def _member_gap(sales: DataFrame, *by: str) -> DataFrame:
    sides = base_measures(sales, [*by, "is_member"], amounts=("list_amount", "total_discount", "net_revenue"))

    def side(flag, col):
        return F.max(F.when(F.col("is_member") == flag, F.col(col)))

    gap = sides.groupBy(*by).agg(
        safe_ratio(side(True, "total_discount"), side(True, "list_amount")).alias("member_discount_rate"),
        safe_ratio(side(False, "total_discount"), side(False, "list_amount")).alias("nonmember_discount_rate"),
        safe_ratio(side(True, "net_revenue"), side(True, "order_count")).alias("member_aov"),
        safe_ratio(side(False, "net_revenue"), side(False, "order_count")).alias("nonmember_aov"),
        safe_ratio(side(True, "net_revenue"), F.sum("net_revenue")).alias("member_revenue_share"),
        safe_ratio(F.coalesce(side(True, "order_count"), F.lit(0)), F.sum("order_count")).alias("member_penetration"),
    )
    return gap.select(
        *by,
        "member_discount_rate",
        "nonmember_discount_rate",
        safe_ratio("member_discount_rate", "nonmember_discount_rate").alias("rate_multiple"),
        "member_aov",
        "nonmember_aov",
        (F.col("member_aov") - F.col("nonmember_aov")).alias("aov_gap"),
        "member_revenue_share",
        "member_penetration",
    )


def discount_mix_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's total discount split into promotion and member shares."""
    sales = RetailTables(spark, folder).sales
    sums = sales.groupBy("region_name").agg(
        *[F.sum(c).alias(c) for c in ("list_amount", "promo_discount", "member_discount", "total_discount")]
    )
    return sums.select(
        "region_name",
        F.col("total_discount").cast(MONEY_SUM).alias("total_discount"),
        safe_ratio("promo_discount", "total_discount").alias("promo_share"),
        safe_ratio("member_discount", "total_discount").alias("member_share"),
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
    )


def region_weighted_discount_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Store discount rates combined into region and company rates, weighted by list amount."""
    sales = RetailTables(spark, folder).sales
    stores = (
        sales.groupBy("region_name", "store_id")
        .agg(F.sum("list_amount").alias("list_amount"), F.sum("total_discount").alias("total_discount"))
        .where(F.col("list_amount") != 0)
        .withColumn("rate", safe_ratio("total_discount", "list_amount"))
    )
    weight = F.col("list_amount").cast("double")
    rolled = stores.rollup("region_name").agg(
        F.grouping("region_name").alias("_company"),
        F.count(F.lit(1)).alias("stores"),
        safe_ratio(F.sum(F.col("rate") * weight), F.sum(weight)).alias("weighted_rate"),
    )
    return rolled.select(
        F.when(F.col("_company") == 1, F.lit("company")).otherwise(F.lit("region")).alias("level"),
        "region_name",
        "stores",
        "weighted_rate",
    )


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue at store, region and company level in one table.

    Orders add across stores (an order has one store), so the per-store
    base values are rolled up exactly.
    """
    sales = RetailTables(spark, folder).sales
    stores = base_measures(
        sales, ["region_name", "store_id"], amounts=("list_amount", "total_discount", "net_revenue")
    )
    rolled = stores.rollup("region_name", "store_id").agg(
        F.grouping_id("region_name", "store_id").alias("_gid"),
        F.sum("list_amount").cast(MONEY_SUM).alias("list_amount"),
        F.sum("total_discount").alias("total_discount"),
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    )
    level = F.when(F.col("_gid") == 0, "store").when(F.col("_gid") == 1, "region").otherwise("company")
    return rolled.select(
        level.alias("level"),
        "region_name",
        "store_id",
        "list_amount",
        "net_revenue",
        "order_count",
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        safe_ratio("net_revenue", "order_count").alias("avg_order_value"),
    )


def basket_metrics_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Basket size per store: orders, member orders, SKUs and units per order."""
    return summarize(RetailTables(spark, folder).sales, ["store_id"]).select(
        "store_id",
        "order_count",
        "member_order_count",
        "order_sku_count",
        "units",
        "units_per_order",
        "skus_per_order",
        "member_penetration",
    )


def store_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked within their region per month by net revenue."""
    sales = RetailTables(spark, folder).sales.withColumn("month_start", month_start("order_date"))
    cells = sales.groupBy("store_id", "month_start", "region_name").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue")
    )
    return cells.select(
        "store_id",
        "month_start",
        "region_name",
        "net_revenue",
        rank_within("net_revenue", ["region_name", "month_start"]).alias("rank_in_region"),
        rank_within("net_revenue", ["region_name", "month_start"], dense=True).alias("dense_rank_in_region"),
    )


def store_peer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each trading store's measures against its region and the company.

    Rates of the region and the company are pooled: base values of the
    stores are summed over a window and divided once.
    """
    sales = RetailTables(spark, folder).sales
    stores = base_measures(
        sales, ["store_id", "region_name"], amounts=("list_amount", "total_discount", "net_revenue")
    )
    scopes = {"region_": Window.partitionBy("region_name"), "company_": Window.partitionBy()}
    cols = [
        "store_id",
        "region_name",
        "net_revenue",
        F.avg(F.col("net_revenue").cast("double")).over(scopes["region_"]).alias("region_avg_net"),
        F.avg(F.col("net_revenue").cast("double")).over(scopes["company_"]).alias("company_avg_net"),
    ]
    ratios = {
        "avg_order_value": ("net_revenue", "order_count"),
        "discount_rate": ("total_discount", "list_amount"),
        "units_per_order": ("units", "order_count"),
    }
    for name, (num, den) in ratios.items():
        cols.append(safe_ratio(num, den).alias(name))
        for prefix, w in scopes.items():
            cols.append(safe_ratio(F.sum(num).over(w), F.sum(den).over(w)).alias(prefix + name))
    return stores.select(*cols)


_W = f"WITH {SALES_LINES_SQL}"

REVENUE_COCKPIT_SQL = f"""{_W},
cur AS ({base_select().replace("FROM sales", "FROM sales WHERE order_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-15'")}),
pri AS ({base_select().replace("FROM sales", "FROM sales WHERE order_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-15'")}),
c AS (SELECT {KPI_BASE_SQL}, {KPI_RATES_SQL} FROM cur),
p AS (SELECT {KPI_BASE_SQL}, {KPI_RATES_SQL} FROM pri),
cu AS (UNPIVOT (SELECT {', '.join(f'CAST({k} AS DOUBLE) AS {k}' for k in KPI_COLUMNS)} FROM c)
       ON {', '.join(KPI_COLUMNS)} INTO NAME kpi VALUE mtd_value),
pu AS (UNPIVOT (SELECT {', '.join(f'CAST({k} AS DOUBLE) AS {k}' for k in KPI_COLUMNS)} FROM p)
       ON {', '.join(KPI_COLUMNS)} INTO NAME kpi VALUE prior_value)
SELECT cu.kpi, mtd_value, prior_value, mtd_value - prior_value AS change,
       (mtd_value - prior_value) / NULLIF(abs(prior_value), 0) AS growth,
       CASE WHEN mtd_value IS NULL THEN NULL
            WHEN cu.kpi = 'discount_rate' THEN CASE WHEN mtd_value >= 0.08 THEN 'critical'
                 WHEN mtd_value >= 0.075 THEN 'warning' ELSE 'ok' END
            WHEN cu.kpi = 'realization_rate' THEN CASE WHEN mtd_value <= 0.92 THEN 'critical'
                 WHEN mtd_value <= 0.925 THEN 'warning' ELSE 'ok' END END AS status
FROM cu JOIN pu ON cu.kpi = pu.kpi"""

DISCOUNT_BREAKDOWN_SQL = f"""{_W},
g AS (SELECT date_trunc('month', order_date)::DATE AS month_start, region_name,
             CAST(sum(list_amount) AS DECIMAL(38,2)) AS list_amount,
             CAST(sum(promo_discount) AS DECIMAL(38,2)) AS promo_discount,
             CAST(sum(member_discount) AS DECIMAL(38,2)) AS member_discount,
             CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue
      FROM sales GROUP BY ALL)
SELECT *, {ratio('promo_discount', 'list_amount')} AS promo_rate, {ratio('member_discount', 'list_amount')} AS member_rate,
       {ratio('promo_discount + member_discount', 'list_amount')} AS discount_rate,
       {ratio('net_revenue', 'list_amount')} AS realization_rate,
       {ratio('promo_discount', 'promo_discount + member_discount')} AS promo_share,
       {ratio('member_discount', 'promo_discount + member_discount')} AS member_share
FROM g"""

STORE_SCORECARD_SQL = f"""{_W},
s AS (SELECT store_id, sum(net_revenue) AS net, count(DISTINCT order_id) AS orders, sum(list_amount) AS la,
             sum(total_discount) AS disc FROM sales GROUP BY store_id),
r AS (SELECT d.store_id, trim(d.region_name, ' ' || chr(9) || chr(12288)) AS region_name,
             CAST(coalesce(s.net, 0) AS DECIMAL(38,2)) AS net_revenue, CAST(coalesce(s.orders, 0) AS BIGINT) AS order_count,
             {ratio('s.disc', 's.la')} AS discount_rate, {ratio('s.net', 's.orders')} AS avg_order_value, s.la, s.disc
      FROM dim_store d LEFT JOIN s USING (store_id)),
w AS (SELECT *, avg(CASE WHEN order_count > 0 THEN CAST(net_revenue AS DOUBLE) END) OVER (PARTITION BY region_name) AS region_avg_net,
             avg(CASE WHEN order_count > 0 THEN CAST(net_revenue AS DOUBLE) END) OVER () AS company_avg_net,
             CAST(sum(disc) OVER (PARTITION BY region_name) AS DOUBLE)
               / NULLIF(CAST(sum(la) OVER (PARTITION BY region_name) AS DOUBLE), 0) AS region_discount_rate,
             CAST(rank() OVER (PARTITION BY region_name ORDER BY net_revenue DESC) AS INTEGER) AS rank_in_region FROM r)
SELECT store_id, region_name, net_revenue, order_count, discount_rate, avg_order_value, region_avg_net, company_avg_net,
       CAST(net_revenue AS DOUBLE) - region_avg_net AS net_gap_region, region_discount_rate,
       discount_rate - region_discount_rate AS rate_gap_region, rank_in_region,
       CASE WHEN discount_rate IS NULL THEN NULL WHEN discount_rate >= 0.08 THEN 'critical'
            WHEN discount_rate >= 0.075 THEN 'warning' ELSE 'ok' END AS status
FROM w"""

PRODUCT_MEMBER_VALUE_SQL = f"""{_W},
g AS (SELECT category_id, is_member, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
             CAST(sum(list_amount) AS DECIMAL(38,2)) AS list_amount, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
             sum(total_discount) AS disc FROM sales GROUP BY ALL)
SELECT category_id, is_member, net_revenue, list_amount, order_count,
       CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER (PARTITION BY category_id) AS DOUBLE), 0) AS category_share,
       {ratio('disc', 'list_amount')} AS discount_rate, {ratio('net_revenue', 'order_count')} AS avg_order_value
FROM g"""

REVENUE_WATERFALL_SQL = f"""{_W},
t AS (SELECT CAST(sum(list_amount) AS DECIMAL(38,2)) AS la, CAST(sum(promo_discount) AS DECIMAL(38,2)) AS pd,
             CAST(sum(member_discount) AS DECIMAL(38,2)) AS md, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net FROM sales)
SELECT 1 AS step_no, 'list_amount' AS step, la AS amount, CAST(0 AS DECIMAL(38,2)) AS bar_start, la AS bar_end FROM t
UNION ALL SELECT 2, 'promo_discount', -pd, la, la - pd FROM t
UNION ALL SELECT 3, 'member_discount', -md, la - pd, la - pd - md FROM t
UNION ALL SELECT 4, 'net_revenue', net, 0, net FROM t"""

STORE_KPI_ALERTS_SQL = f"""{_W},
g AS (SELECT store_id, date_trunc('month', order_date)::DATE AS month_start,
             {ratio('sum(total_discount)', 'sum(list_amount)')} AS discount_rate,
             {ratio('sum(net_revenue)', 'sum(list_amount)')} AS realization_rate FROM sales GROUP BY ALL)
SELECT *, CASE WHEN discount_rate IS NULL THEN NULL WHEN discount_rate >= 0.08 THEN 'critical'
               WHEN discount_rate >= 0.075 THEN 'warning' ELSE 'ok' END AS discount_status,
          CASE WHEN realization_rate IS NULL THEN NULL WHEN realization_rate <= 0.92 THEN 'critical'
               WHEN realization_rate <= 0.925 THEN 'warning' ELSE 'ok' END AS realization_status
FROM g"""

ORDER_VALUE_BANDS_SQL = f"""{_W},
o AS (SELECT order_id, sum(net_revenue) AS v, bool_or(is_member) AS m FROM sales GROUP BY order_id),
b AS (SELECT *, CASE WHEN v < 0 THEN 'return' WHEN v < 20 THEN '0-20' WHEN v < 50 THEN '20-50'
                     WHEN v < 100 THEN '50-100' WHEN v < 200 THEN '100-200' WHEN v < 500 THEN '200-500'
                     ELSE '500+' END AS band FROM o)
SELECT band, CAST(CASE band WHEN 'return' THEN 0 WHEN '0-20' THEN 1 WHEN '20-50' THEN 2 WHEN '50-100' THEN 3
                  WHEN '100-200' THEN 4 WHEN '200-500' THEN 5 ELSE 6 END AS INTEGER) AS band_order,
       count(*) AS order_count, CAST(sum(v) AS DECIMAL(38,2)) AS net_revenue,
       CAST(count(*) FILTER (WHERE m) AS DOUBLE) / count(*) AS member_order_share
FROM b GROUP BY band"""

MEMBER_VS_NONMEMBER_SQL = f"""{_W},
g AS (SELECT
  {ratio('sum(total_discount) FILTER (WHERE is_member)', 'sum(list_amount) FILTER (WHERE is_member)')} AS member_discount_rate,
  {ratio('sum(total_discount) FILTER (WHERE NOT is_member)', 'sum(list_amount) FILTER (WHERE NOT is_member)')} AS nonmember_discount_rate,
  {ratio('sum(net_revenue) FILTER (WHERE is_member)', 'count(DISTINCT order_id) FILTER (WHERE is_member)')} AS member_aov,
  {ratio('sum(net_revenue) FILTER (WHERE NOT is_member)', 'count(DISTINCT order_id) FILTER (WHERE NOT is_member)')} AS nonmember_aov,
  {ratio('sum(net_revenue) FILTER (WHERE is_member)', 'sum(net_revenue)')} AS member_revenue_share,
  {ratio('count(DISTINCT order_id) FILTER (WHERE is_member)', 'count(DISTINCT order_id)')} AS member_penetration
FROM sales)
SELECT member_discount_rate, nonmember_discount_rate, member_discount_rate / NULLIF(nonmember_discount_rate, 0) AS rate_multiple,
       member_aov, nonmember_aov, member_aov - nonmember_aov AS aov_gap, member_revenue_share, member_penetration FROM g"""

MEMBER_GAP_BY_REGION_SQL = f"""{_W},
g AS (SELECT region_name,
  {ratio('sum(total_discount) FILTER (WHERE is_member)', 'sum(list_amount) FILTER (WHERE is_member)')} AS member_discount_rate,
  {ratio('sum(total_discount) FILTER (WHERE NOT is_member)', 'sum(list_amount) FILTER (WHERE NOT is_member)')} AS nonmember_discount_rate,
  {ratio('sum(net_revenue) FILTER (WHERE is_member)', 'count(DISTINCT order_id) FILTER (WHERE is_member)')} AS member_aov,
  {ratio('sum(net_revenue) FILTER (WHERE NOT is_member)', 'count(DISTINCT order_id) FILTER (WHERE NOT is_member)')} AS nonmember_aov,
  {ratio('sum(net_revenue) FILTER (WHERE is_member)', 'sum(net_revenue)')} AS member_revenue_share,
  {ratio('count(DISTINCT order_id) FILTER (WHERE is_member)', 'count(DISTINCT order_id)')} AS member_penetration
FROM sales GROUP BY region_name)
SELECT region_name, member_discount_rate, nonmember_discount_rate, member_discount_rate / NULLIF(nonmember_discount_rate, 0) AS rate_multiple,
       member_aov, nonmember_aov, member_aov - nonmember_aov AS aov_gap, member_revenue_share, member_penetration FROM g"""

DISCOUNT_MIX_BY_REGION_SQL = f"""{_W}
SELECT region_name, CAST(sum(total_discount) AS DECIMAL(38,2)) AS total_discount,
       {ratio('sum(promo_discount)', 'sum(total_discount)')} AS promo_share,
       {ratio('sum(member_discount)', 'sum(total_discount)')} AS member_share,
       {ratio('sum(total_discount)', 'sum(list_amount)')} AS discount_rate
FROM sales GROUP BY region_name"""

REGION_WEIGHTED_DISCOUNT_RATE_SQL = f"""{_W},
s AS (SELECT region_name, store_id, sum(list_amount) AS la, sum(total_discount) AS disc FROM sales GROUP BY ALL
      HAVING sum(list_amount) <> 0),
r AS (SELECT *, CAST(disc AS DOUBLE) / CAST(la AS DOUBLE) AS rate FROM s)
SELECT 'region' AS level, region_name, count(*) AS stores,
       sum(rate * CAST(la AS DOUBLE)) / NULLIF(sum(CAST(la AS DOUBLE)), 0) AS weighted_rate FROM r GROUP BY region_name
UNION ALL
SELECT 'company', NULL, count(*), sum(rate * CAST(la AS DOUBLE)) / NULLIF(sum(CAST(la AS DOUBLE)), 0) FROM r"""

_ROLL = f"""CAST(sum(list_amount) AS DECIMAL(38,2)) AS list_amount, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, {ratio('sum(total_discount)', 'sum(list_amount)')} AS discount_rate,
       {ratio('sum(net_revenue)', 'count(DISTINCT order_id)')} AS avg_order_value"""

REVENUE_ROLLUP_SQL = f"""{_W}
SELECT 'store' AS level, region_name, store_id, {_ROLL} FROM sales GROUP BY region_name, store_id
UNION ALL SELECT 'region', region_name, NULL, {_ROLL} FROM sales GROUP BY region_name
UNION ALL SELECT 'company', NULL, NULL, {_ROLL} FROM sales"""

BASKET_METRICS_BY_STORE_SQL = f"""{_W}, g AS ({base_select('store_id')})
SELECT store_id, order_count, member_order_count, order_sku_count, units,
       {ratio('units', 'order_count')} AS units_per_order, {ratio('order_sku_count', 'order_count')} AS skus_per_order,
       {ratio('member_order_count', 'order_count')} AS member_penetration FROM g"""

STORE_RANK_IN_REGION_SQL = f"""{_W},
g AS (SELECT store_id, date_trunc('month', order_date)::DATE AS month_start, region_name,
             CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue FROM sales GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY region_name, month_start ORDER BY net_revenue DESC) AS INTEGER) AS rank_in_region,
       CAST(dense_rank() OVER (PARTITION BY region_name, month_start ORDER BY net_revenue DESC) AS INTEGER) AS dense_rank_in_region
FROM g"""

STORE_PEER_BENCHMARK_SQL = f"""{_W},
s AS (SELECT store_id, region_name, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue, sum(list_amount) AS la,
             sum(total_discount) AS disc, sum(quantity) AS units, count(DISTINCT order_id) AS orders FROM sales GROUP BY ALL)
SELECT store_id, region_name, net_revenue,
  avg(CAST(net_revenue AS DOUBLE)) OVER (PARTITION BY region_name) AS region_avg_net,
  avg(CAST(net_revenue AS DOUBLE)) OVER () AS company_avg_net,
  {ratio('net_revenue', 'orders')} AS avg_order_value,
  {ratio('sum(net_revenue) OVER (PARTITION BY region_name)', 'sum(orders) OVER (PARTITION BY region_name)')} AS region_avg_order_value,
  {ratio('sum(net_revenue) OVER ()', 'sum(orders) OVER ()')} AS company_avg_order_value,
  {ratio('disc', 'la')} AS discount_rate,
  {ratio('sum(disc) OVER (PARTITION BY region_name)', 'sum(la) OVER (PARTITION BY region_name)')} AS region_discount_rate,
  {ratio('sum(disc) OVER ()', 'sum(la) OVER ()')} AS company_discount_rate,
  {ratio('units', 'orders')} AS units_per_order,
  {ratio('sum(units) OVER (PARTITION BY region_name)', 'sum(orders) OVER (PARTITION BY region_name)')} AS region_units_per_order,
  {ratio('sum(units) OVER ()', 'sum(orders) OVER ()')} AS company_units_per_order
FROM s"""
