"""What keeps members coming back, and why their discounts are deeper."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.dates import month_start
from tillyield.functions.ratios import safe_ratio
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import MONEY_SUM, base_measures
from tillyield.plans.sqltext import ratio
from tillyield.sources.raw import RetailTables


def member_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Members by the month of their first purchase: how many come back, what they spend and at what discount.

    Every month from a cohort's first to the span's last has a row, idle months
    too.  Receipts are folded to member months, which are then counted by cohort.
    """
    t = RetailTables(spark, folder)
    sales = t.sales.where("member_id is not null").withColumn("month_start", month_start("order_date"))
    amounts = ("list_amount", "total_discount", "net_revenue")
    months = base_measures(sales, ["member_id", "month_start"], amounts)
    first = F.min("month_start").over(Window.partitionBy("member_id"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "month_start").agg(
        F.count("*").alias("active_members"),
        F.sum("order_count").alias("order_count"),
        *[F.sum(a).alias(a) for a in amounts],
    )
    cohorts = active.where("cohort_month = month_start").select("cohort_month", F.col("active_members").alias("cohort_size"))
    later = F.sequence("cohort_month", month_start(F.lit(t.span.end)), F.expr("INTERVAL 1 MONTH"))
    triangle = cohorts.withColumn("month_start", F.explode(later)).join(active, ["cohort_month", "month_start"], "left")
    net = F.coalesce("net_revenue", F.lit(0)).cast(MONEY_SUM)
    so_far = Window.partitionBy("cohort_month").orderBy("month_start")
    return triangle.select(
        "cohort_month",
        "month_start",
        F.months_between("month_start", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members"),
        safe_ratio(F.coalesce("active_members", F.lit(0)), "cohort_size").alias("retention"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        net.alias("net_revenue"),
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        safe_ratio(F.sum(net).over(so_far), "cohort_size").alias("revenue_to_date"),
    )


def member_gap_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Members against others per region and category, with their discount gap split into depth and mix.

    ``depth_effect`` is what a segment adds because members get other rates in
    it, ``mix_effect`` because they buy more or less of it.  Over a dimension the
    effects add up to the gap between the two sides' rates.  A side that bought
    nothing in a segment takes the other side's rate there, so that the segment
    only counts as mix.
    """
    sales = RetailTables(spark, folder).sales
    amounts = ("list_amount", "total_discount", "net_revenue")

    def segments(dimension: str, column: str) -> DataFrame:
        sides = base_measures(sales, [column, "is_member"], amounts)

        def of(side: bool, c: str) -> Column:
            return F.sum(F.when(F.col("is_member") == F.lit(side), F.col(c))).alias(("m_" if side else "n_") + c)

        values = [of(side, c) for side in (True, False) for c in (*amounts, "order_count")]
        other = {"region_name": F.lit(None).cast("bigint").alias("category_id"), "category_id": F.lit(None).cast("string").alias("region_name")}
        return sides.groupBy(column).agg(*values).select(F.lit(dimension).alias("dimension"), "*", other[column])

    rows = segments("region", "region_name").unionByName(segments("category", "category_id"))
    all_segments = Window.partitionBy("dimension")

    def weight(side: str) -> Column:
        return F.coalesce(safe_ratio(f"{side}_list_amount", F.sum(f"{side}_list_amount").over(all_segments)), F.lit(0.0))

    member, other = (safe_ratio(f"{s}_total_discount", f"{s}_list_amount") for s in "mn")
    spent, others_spent = (safe_ratio(f"{s}_net_revenue", f"{s}_order_count") for s in "mn")
    rows = rows.withColumns({"wm": weight("m"), "wn": weight("n"), "member_rate": member, "nonmember_rate": other})
    rm, rn = F.coalesce("member_rate", "nonmember_rate"), F.coalesce("nonmember_rate", "member_rate")
    net = F.coalesce("m_net_revenue", F.lit(0))
    return rows.select(
        "dimension",
        "region_name",
        "category_id",
        "member_rate",
        "nonmember_rate",
        safe_ratio("member_rate", "nonmember_rate").alias("rate_multiple"),
        spent.alias("member_aov"),
        others_spent.alias("nonmember_aov"),
        (spent - others_spent).alias("aov_gap"),
        safe_ratio(net, net + F.coalesce("n_net_revenue", F.lit(0))).alias("member_revenue_share"),
        F.coalesce((F.col("wm") + F.col("wn")) / 2 * (rm - rn), F.lit(0.0)).alias("depth_effect"),
        F.coalesce((F.col("wm") - F.col("wn")) * (rm + rn) / 2, F.lit(0.0)).alias("mix_effect"),
    )


MEMBER_COHORT_RETENTION_SQL = f"""WITH {SALES_LINES_SQL},
b AS (SELECT *, date_trunc('month', order_date)::DATE AS m FROM sales WHERE member_id IS NOT NULL),
c AS (SELECT member_id, min(m) AS cohort_month FROM b GROUP BY member_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
grid AS (SELECT cohort_month, cohort_size, CAST(d AS DATE) AS month_start
         FROM size, generate_series(DATE '2025-11-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(d) WHERE d >= cohort_month)
SELECT grid.cohort_month, month_start, CAST(date_diff('month', grid.cohort_month, month_start) AS INT) AS months_since, cohort_size,
       count(DISTINCT b.member_id) AS active_members, {ratio('count(DISTINCT b.member_id)', 'cohort_size')} AS retention,
       count(DISTINCT order_id) AS order_count, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(38,2)) AS net_revenue,
       {ratio('sum(total_discount)', 'sum(list_amount)')} AS discount_rate,
       (SELECT CAST(sum(x.net_revenue) AS DOUBLE) FROM b x JOIN c y USING (member_id)
        WHERE y.cohort_month = grid.cohort_month AND x.m <= grid.month_start) / cohort_size AS revenue_to_date
FROM grid LEFT JOIN (b JOIN c USING (member_id)) ON c.cohort_month = grid.cohort_month AND b.m = month_start
GROUP BY grid.cohort_month, month_start, cohort_size"""

MEMBER_GAP_DRIVERS_SQL = f"""WITH {SALES_LINES_SQL},
x AS (SELECT 'region' AS dimension, region_name, CAST(NULL AS BIGINT) AS category_id, is_member, order_id, list_amount, total_discount, net_revenue
      FROM sales UNION ALL SELECT 'category', NULL, category_id, is_member, order_id, list_amount, total_discount, net_revenue FROM sales),
g AS (SELECT dimension, region_name, category_id, sum(list_amount) FILTER (WHERE is_member) AS ml,
             sum(list_amount) FILTER (WHERE NOT is_member) AS nl, sum(total_discount) FILTER (WHERE is_member) AS md,
             sum(total_discount) FILTER (WHERE NOT is_member) AS nd, sum(net_revenue) FILTER (WHERE is_member) AS mn,
             sum(net_revenue) FILTER (WHERE NOT is_member) AS nn, count(DISTINCT order_id) FILTER (WHERE is_member) AS mo,
             count(DISTINCT order_id) FILTER (WHERE NOT is_member) AS no, sum(net_revenue) AS net FROM x GROUP BY ALL),
r AS (SELECT *, {ratio('md', 'ml')} AS rm, {ratio('nd', 'nl')} AS rn, {ratio('mn', 'mo')} AS am, {ratio('nn', 'no')} AS an,
             coalesce({ratio('ml', 'sum(ml) OVER d')}, 0) AS wm, coalesce({ratio('nl', 'sum(nl) OVER d')}, 0) AS wn
      FROM g WINDOW d AS (PARTITION BY dimension))
SELECT dimension, region_name, category_id, rm AS member_rate, rn AS nonmember_rate, rm / nullif(rn, 0) AS rate_multiple, am AS member_aov,
       an AS nonmember_aov, am - an AS aov_gap, {ratio('coalesce(mn, 0)', 'net')} AS member_revenue_share,
       coalesce((wm + wn) / 2 * (coalesce(rm, rn) - coalesce(rn, rm)), 0) AS depth_effect,
       coalesce((wm - wn) * (coalesce(rm, rn) + coalesce(rn, rm)) / 2, 0) AS mix_effect FROM r"""
