"""Changes over time per store, region and company: every measure, what drives revenue, and like-for-like growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.functions.dates import month_start
from tillyield.functions.ratios import growth, safe_ratio
from tillyield.operators.calendar import fill_days
from tillyield.operators.facts import SALES_LINES_SQL, store_regions
from tillyield.operators.measures import AMOUNTS, BASE_COLUMNS, MONEY_SUM, RATE_COLUMNS, base_measures, with_rates
from tillyield.operators.places import PLACE, add_up, at_every_place, levels, sum_type
from tillyield.operators.timeseries import like_for_like, month_to_date, previous_day, trailing_days
from tillyield.plans.sqltext import KPI_BASE_SQL, KPI_RATES_SQL, ratio
from tillyield.sources.raw import RetailTables
from tillyield.span import TradingSpan

MEASURES = AMOUNTS + RATE_COLUMNS
RANGES = ("day", "prior_day", "mtd", "prior_mtd", "week", "prior_week")


def kpi_time_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """All thirteen measures per place and day against the previous day, the prior month to date and the prior week.

    The receipts are folded to one row per store and day.  All ranges are sums
    over that table, filled with idle days, and every rate divides the sums of
    its range.  A range that reaches before the trading span gives NULL.
    """
    t = RetailTables(spark, folder)
    days = base_measures(t.sales, ["store_id", "region_name", "order_date"]).withColumnRenamed("order_date", "cal_date")
    places = store_regions(t.stores).select(F.explode(levels()).alias("place")).distinct()
    zeros = {c: F.lit(0).cast(sum_type(c)) for c in BASE_COLUMNS}
    grid = fill_days(at_every_place(days, ["cal_date"], BASE_COLUMNS), places, ["place"], t.span, zeros)
    key = ["place"]
    wide = previous_day(grid, key, BASE_COLUMNS, prefix="prior_day_")
    wide = trailing_days(wide, key, BASE_COLUMNS, 7, prefix="week_")
    wide = trailing_days(wide, key, BASE_COLUMNS, 7, prefix="prior_week_", ago=7)
    wide = like_for_like(month_to_date(wide, key, BASE_COLUMNS), key, BASE_COLUMNS, prior_prefix="prior_mtd_")
    wide = wide.withColumnsRenamed({c: f"day_{c}" for c in BASE_COLUMNS})
    for name in RANGES:
        wide = with_rates(wide, f"{name}_")

    def kpi(name: str) -> Column:
        return F.struct(F.lit(name).alias("kpi"), *[F.col(f"{r}_{name}").cast("double").alias(f"{r}_value") for r in RANGES])

    rows = wide.select("place.*", "cal_date", F.explode(F.array(*map(kpi, MEASURES))).alias("k")).select("*", "k.*")
    compared = [
        c for r in ("day", "mtd", "week")
        for c in (f"{r}_value", f"prior_{r}_value", growth(f"{r}_value", f"prior_{r}_value").alias(f"{r}_growth"))
    ]
    return rows.select(*PLACE, "cal_date", "kpi", *compared)


def _with_prior_month(cells: DataFrame, by: Sequence[str], columns: Sequence[str], span: TradingSpan) -> DataFrame:
    """Monthly ``cells`` summed per group and month, beside the previous month's sums as ``prior_*``.

    Each cell counts for its own month and as the prior one of the next, so no
    join is needed.  Months run from the span's second to its last; those with
    sales in neither month have no row.
    """
    uses = F.array(
        F.struct(F.col("month_start").alias("month"), F.lit(True).alias("own")),
        F.struct(F.add_months("month_start", 1).alias("month"), F.lit(False).alias("own")),
    )
    used = cells.withColumn("use", F.explode(uses)).drop("month_start").select("*", "use.*")
    inside = F.col("month").between(F.add_months(month_start(F.lit(span.start)), 1), F.lit(span.end))

    def total(c: str, own: bool) -> Column:
        picked = F.sum(F.when(F.col("own") == own, F.col(c)))
        return F.coalesce(picked, F.lit(0)).cast(sum_type(c)).alias(c if own else f"prior_{c}")

    sums = [total(c, own) for c in columns for own in (True, False)]
    return used.where(inside).groupBy(*by, F.col("month").alias("month_start")).agg(*sums)


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each month-on-month change of net revenue, split into orders, basket size, price level and discount depth.

    Net revenue is orders x units per order x list amount per unit x share of
    list amount that is left.  The factors change one after the other, so the
    four effects add up to the change.  Without positive orders, units and list
    amounts in both months there is nothing to split.
    """
    t = RetailTables(spark, folder)
    columns = ("order_count", "units", "list_amount", "net_revenue")
    months = base_measures(t.sales.withColumn("month_start", month_start("order_date")), ["store_id", "region_name", "month_start"])
    rows = _with_prior_month(at_every_place(months, ["month_start"], columns), ["place"], columns, t.span)
    positive = F.lit(True)
    for c in columns[:3]:
        positive = positive & (F.col(c) > 0) & (F.col(f"prior_{c}") > 0)

    def factors(prefix: str) -> list[Column]:
        steps = [F.lit(1), *(F.col(prefix + c) for c in columns)]
        return [safe_ratio(after, before) for before, after in zip(steps, steps[1:])]

    old, new = factors("prior_"), factors("")

    def effect(k: int) -> Column:
        product = new[k] - old[k]
        for factor in new[:k] + old[k + 1 :]:
            product = product * factor
        return F.when(positive, product)

    names = ("orders_effect", "basket_effect", "price_effect", "discount_effect")
    return rows.select(
        "place.*",
        "month_start",
        "net_revenue",
        "prior_net_revenue",
        (F.col("net_revenue") - F.col("prior_net_revenue")).cast(MONEY_SUM).alias("change"),
        *[effect(k).alias(name) for k, name in enumerate(names)],
    )


def same_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of all stores against that of established ones, per region and month.

    A store is established for a month if it was open for the whole previous
    month, so the set changes from month to month.  Idle stores belong to it;
    stores missing from the store master never do and count for the company only.
    """
    t = RetailTables(spark, folder)
    sales = t.sales.select("store_id", month_start("order_date").alias("month_start"), "net_revenue")
    moved = _with_prior_month(add_up(sales, ["store_id", "month_start"], ["net_revenue"]), ["store_id"], ["net_revenue"], t.span)
    first = F.add_months(month_start(F.lit(t.span.start)), 1)
    months = F.sequence(first, month_start(F.lit(t.span.end)), F.expr("INTERVAL 1 MONTH"))
    stores = store_regions(t.stores).join(t.stores.select("store_id", "open_date"), "store_id")
    grid = stores.withColumn("month_start", F.explode(months)).withColumn(
        "established", F.col("open_date") <= F.add_months("month_start", -1)
    )
    rows = grid.join(moved, ["store_id", "month_start"], "full").withColumn("established", F.coalesce("established", F.lit(False)))
    region = F.struct(F.lit("region").alias("level"), "region_name")
    company = F.struct(F.lit("company").alias("level"), F.lit(None).cast("string").alias("region_name"))
    known = F.when(F.col("open_date").isNotNull(), F.array(region, company)).otherwise(F.array(company))
    placed = rows.withColumn("place", F.explode(known)).drop("region_name").select("*", "place.*")

    def total(c: str, chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col(c))), F.lit(0)).cast(MONEY_SUM)

    old = F.col("established")
    sums = placed.groupBy("level", "region_name", "month_start").agg(
        total("net_revenue", F.lit(True)).alias("net_revenue"),
        total("prior_net_revenue", F.lit(True)).alias("prior_net_revenue"),
        F.count_if(old).alias("same_stores"),
        total("net_revenue", old).alias("same_store_net_revenue"),
        total("prior_net_revenue", old).alias("same_store_prior_net_revenue"),
    )
    return sums.select(
        "level",
        "region_name",
        "month_start",
        "net_revenue",
        "prior_net_revenue",
        growth("net_revenue", "prior_net_revenue").alias("growth"),
        "same_stores",
        "same_store_net_revenue",
        "same_store_prior_net_revenue",
        growth("same_store_net_revenue", "same_store_prior_net_revenue").alias("same_store_growth"),
    )


_REGION = "trim(region_name, ' ' || chr(9) || chr(12288))"
_RECEIPTS = """receipts AS (
  SELECT order_id, store_id, region_name, order_date, sum(list_amount) AS list_amount, sum(promo_discount) AS promo_discount,
         sum(member_discount) AS member_discount, sum(total_discount) AS total_discount, sum(net_revenue) AS net_revenue,
         sum(quantity) AS units, 1 AS order_count, CAST(bool_or(is_member) AS INT) AS member_order_count,
         count(DISTINCT product_id) AS order_sku_count FROM sales GROUP BY order_id, store_id, region_name, order_date)"""
_BASE_SUMS = ", ".join(f"coalesce(sum(d.{c}), 0) AS {c}" for c in BASE_COLUMNS)
_GROWTHS = ", ".join(
    f"{r}_value, prior_{r}_value, {ratio(f'{r}_value - prior_{r}_value', f'abs(prior_{r}_value)')} AS {r}_growth"
    for r in ("day", "mtd", "week")
)

KPI_TIME_COMPARISONS_SQL = f"""WITH {SALES_LINES_SQL}, {_RECEIPTS},
place AS (SELECT 'store' AS level, {_REGION} AS region_name, store_id FROM dim_store
          UNION ALL SELECT DISTINCT 'region', {_REGION}, NULL FROM dim_store UNION ALL SELECT 'company', NULL, NULL),
daily AS (SELECT p.level, p.region_name, p.store_id, r.order_date, {_BASE_SUMS.replace('d.', 'r.')}
          FROM place p JOIN receipts r ON p.level = 'company' OR (p.level = 'region' AND r.region_name = p.region_name)
                                       OR (p.level = 'store' AND r.store_id = p.store_id) GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS cal_date FROM generate_series(DATE '2025-11-01', DATE '2026-05-31', INTERVAL 1 DAY) g(d)),
bounds AS (
  SELECT cal_date, 'day' AS span, cal_date AS lo, cal_date AS hi FROM days
  UNION ALL SELECT cal_date, 'prior_day', cal_date - 1, cal_date - 1 FROM days
  UNION ALL SELECT cal_date, 'mtd', date_trunc('month', cal_date)::DATE, cal_date FROM days
  UNION ALL SELECT cal_date, 'prior_mtd', (date_trunc('month', cal_date) - INTERVAL 1 MONTH)::DATE, (cal_date - INTERVAL 1 MONTH)::DATE FROM days
  UNION ALL SELECT cal_date, 'week', cal_date - 6, cal_date FROM days
  UNION ALL SELECT cal_date, 'prior_week', cal_date - 13, cal_date - 7 FROM days),
summed AS (SELECT p.level, p.region_name, p.store_id, b.cal_date, b.span, {_BASE_SUMS}
           FROM place p CROSS JOIN bounds b
           LEFT JOIN daily d ON d.level = p.level AND d.region_name IS NOT DISTINCT FROM p.region_name
                            AND d.store_id IS NOT DISTINCT FROM p.store_id AND d.order_date BETWEEN b.lo AND b.hi
           WHERE b.lo >= DATE '2025-11-01' GROUP BY ALL),
rated AS (SELECT level, region_name, store_id, cal_date, span, {KPI_BASE_SQL}, {KPI_RATES_SQL} FROM summed),
typed AS (SELECT level, region_name, store_id, cal_date, span, {', '.join(f'CAST({m} AS DOUBLE) AS {m}' for m in MEASURES)} FROM rated),
long AS (SELECT * FROM typed UNPIVOT INCLUDE NULLS (val FOR kpi IN ({', '.join(MEASURES)}))),
wide AS (SELECT level, region_name, store_id, cal_date, kpi, {', '.join(f"max(val) FILTER (WHERE span = '{r}') AS {r}_value" for r in RANGES)}
         FROM long GROUP BY ALL)
SELECT level, region_name, store_id, cal_date, kpi, {_GROWTHS} FROM wide"""

REVENUE_CHANGE_DRIVERS_SQL = f"""WITH {SALES_LINES_SQL},
opened AS (SELECT level, CASE WHEN level <> 'company' THEN region_name END AS region_name,
                  CASE WHEN level = 'store' THEN store_id END AS store_id, date_trunc('month', order_date)::DATE AS m,
                  order_id, quantity, list_amount, net_revenue
           FROM sales, (VALUES ('store'), ('region'), ('company')) p(level)),
g AS (SELECT level, region_name, store_id, m, count(DISTINCT order_id) AS o, sum(quantity) AS u, sum(list_amount) AS l,
             sum(net_revenue) AS net FROM opened GROUP BY ALL),
j AS (SELECT coalesce(a.level, b.level) AS level, coalesce(a.region_name, b.region_name) AS region_name,
             coalesce(a.store_id, b.store_id) AS store_id, coalesce(a.m, (b.m + INTERVAL 1 MONTH)::DATE) AS month_start,
             coalesce(a.net, 0) AS n1, coalesce(b.net, 0) AS n0, a.o > 0 AND a.u > 0 AND a.l > 0 AND b.o > 0 AND b.u > 0 AND b.l > 0 AS ok,
             CAST(a.o AS DOUBLE) AS o1, CAST(b.o AS DOUBLE) AS o0, CAST(a.u AS DOUBLE) / a.o AS u1, CAST(b.u AS DOUBLE) / b.o AS u0,
             CAST(a.l AS DOUBLE) / nullif(CAST(a.u AS DOUBLE), 0) AS p1, CAST(b.l AS DOUBLE) / nullif(CAST(b.u AS DOUBLE), 0) AS p0,
             CAST(a.net AS DOUBLE) / nullif(CAST(a.l AS DOUBLE), 0) AS r1, CAST(b.net AS DOUBLE) / nullif(CAST(b.l AS DOUBLE), 0) AS r0
      FROM g a FULL JOIN g b ON b.level = a.level AND b.region_name IS NOT DISTINCT FROM a.region_name
                            AND b.store_id IS NOT DISTINCT FROM a.store_id AND (b.m + INTERVAL 1 MONTH)::DATE = a.m)
SELECT level, region_name, store_id, month_start, CAST(n1 AS DECIMAL(38,2)) AS net_revenue, CAST(n0 AS DECIMAL(38,2)) AS prior_net_revenue,
       CAST(n1 - n0 AS DECIMAL(38,2)) AS change, CASE WHEN ok THEN (o1 - o0) * u0 * p0 * r0 END AS orders_effect,
       CASE WHEN ok THEN o1 * (u1 - u0) * p0 * r0 END AS basket_effect, CASE WHEN ok THEN o1 * u1 * (p1 - p0) * r0 END AS price_effect,
       CASE WHEN ok THEN o1 * u1 * p1 * (r1 - r0) END AS discount_effect
FROM j WHERE month_start BETWEEN DATE '2025-12-01' AND DATE '2026-05-01'"""

SAME_STORE_GROWTH_SQL = f"""WITH {SALES_LINES_SQL},
months AS (SELECT CAST(d AS DATE) AS m, CAST(d - INTERVAL 1 MONTH AS DATE) AS p
           FROM generate_series(DATE '2025-12-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(d)),
place AS (SELECT DISTINCT 'region' AS level, {_REGION} AS region_name FROM dim_store UNION ALL SELECT 'company', NULL),
s AS (SELECT sales.*, date_trunc('month', order_date)::DATE AS sold, d.open_date FROM sales LEFT JOIN dim_store d USING (store_id)),
g AS (SELECT place.level, place.region_name, m AS month_start, coalesce(sum(net_revenue) FILTER (WHERE sold = m), 0) AS n1,
             coalesce(sum(net_revenue) FILTER (WHERE sold = p), 0) AS n0,
             coalesce(sum(net_revenue) FILTER (WHERE sold = m AND open_date <= p), 0) AS s1,
             coalesce(sum(net_revenue) FILTER (WHERE sold = p AND open_date <= p), 0) AS s0, any_value(p) AS p
      FROM place CROSS JOIN months LEFT JOIN s ON sold IN (m, p) AND (place.level = 'company' OR s.region_name = place.region_name)
      GROUP BY ALL)
SELECT level, region_name, month_start, CAST(n1 AS DECIMAL(38,2)) AS net_revenue, CAST(n0 AS DECIMAL(38,2)) AS prior_net_revenue,
       {ratio('n1 - n0', 'abs(n0)')} AS growth,
       (SELECT count(*) FROM dim_store d WHERE d.open_date <= g.p
          AND (g.level = 'company' OR trim(d.region_name, ' ' || chr(9) || chr(12288)) = g.region_name)) AS same_stores,
       CAST(s1 AS DECIMAL(38,2)) AS same_store_net_revenue, CAST(s0 AS DECIMAL(38,2)) AS same_store_prior_net_revenue,
       {ratio('s1 - s0', 'abs(s0)')} AS same_store_growth FROM g"""
