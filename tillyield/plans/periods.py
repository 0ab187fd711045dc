"""Calendar, daily grids and time comparisons: MTD, like-for-like, day over day, prior period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.dates import month_start
from tillyield.functions.ratios import growth, safe_ratio
from tillyield.functions.text import trim_edges
from tillyield.operators import calendar as cal
from tillyield.operators.comparisons import compare_ranges, prior_range
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import MONEY_SUM, UNITS_SUM, base_measures
from tillyield.operators.ranking import rank_within
from tillyield.operators.timeseries import like_for_like, month_to_date, previous_day
from tillyield.plans.sqltext import ratio
from tillyield.sources.raw import RetailTables

DAY_AMOUNTS = ("list_amount", "total_discount", "net_revenue")


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free calendar over the source calendar's months, with comparison dates."""
    return cal.build_calendar(RetailTables(spark, folder).dates)


def _daily(sales: DataFrame, keys) -> DataFrame:
    """Per entity and sale date: amounts, units and order count."""
    return base_measures(sales, [*keys, "order_date"], amounts=DAY_AMOUNTS).withColumnRenamed(
        "order_date", "cal_date"
    )


def _zeros() -> dict:
    money = F.lit(0).cast(MONEY_SUM)
    return {
        "list_amount": money,
        "total_discount": money,
        "net_revenue": money,
        "units": F.lit(0).cast(UNITS_SUM),
        "order_count": F.lit(0).cast("bigint"),
    }


def store_days(t: RetailTables) -> DataFrame:
    """One row per store of the master and day of the span, zeros when idle."""
    return cal.fill_days(_daily(t.sales, ["store_id"]), t.stores.select("store_id"), ["store_id"], t.span, _zeros())


def store_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every store for every calendar day, with zero base measures on idle days."""
    grid = store_days(RetailTables(spark, folder))
    return grid.select(
        "store_id", "cal_date", *DAY_AMOUNTS, "units", "order_count", (F.col("order_count") > 0).alias("traded")
    )


def store_month_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Running month-to-date measures per store and day; ratios from running base values."""
    grid = store_days(RetailTables(spark, folder))
    mtd = month_to_date(grid, ["store_id"], ["list_amount", "total_discount", "net_revenue", "order_count"])
    return mtd.select(
        "store_id",
        "cal_date",
        F.col("mtd_list_amount").cast(MONEY_SUM).alias("mtd_list_amount"),
        F.col("mtd_total_discount").cast(MONEY_SUM).alias("mtd_total_discount"),
        F.col("mtd_net_revenue").cast(MONEY_SUM).alias("mtd_net_revenue"),
        "mtd_order_count",
        safe_ratio("mtd_total_discount", "mtd_list_amount").alias("mtd_discount_rate"),
        safe_ratio("mtd_net_revenue", "mtd_order_count").alias("mtd_avg_order_value"),
    )


def store_mtd_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Like-for-like month to date per store: days 1..d against the same days a month earlier."""
    grid = store_days(RetailTables(spark, folder))
    cols = ["net_revenue", "order_count"]
    compared = like_for_like(month_to_date(grid, ["store_id"], cols), ["store_id"], cols)
    return compared.select(
        "store_id",
        "cal_date",
        "prior_end",
        F.col("mtd_net_revenue").cast(MONEY_SUM).alias("mtd_net_revenue"),
        F.col("prior_net_revenue").cast(MONEY_SUM).alias("prior_net_revenue"),
        "mtd_order_count",
        "prior_order_count",
        (F.col("mtd_net_revenue") - F.col("prior_net_revenue")).cast(MONEY_SUM).alias("change"),
        growth("mtd_net_revenue", "prior_net_revenue").alias("growth"),
    )


def company_mtd_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Like-for-like month to date for the whole company, each day from the second month on."""
    t = RetailTables(spark, folder)
    daily = _daily(t.sales.withColumn("_all", F.lit(1)), ["_all"])
    grid = cal.fill_days(daily, t.spark.range(1).select(F.lit(1).alias("_all")), ["_all"], t.span, _zeros())
    cols = ["list_amount", "total_discount", "net_revenue", "order_count"]
    compared = like_for_like(month_to_date(grid, ["_all"], cols, prefix="cur_"), ["_all"], cols, prefix="cur_")
    first_full = month_start(F.lit(t.span.start))
    return compared.where(F.col("cal_date") >= F.add_months(first_full, 1)).select(
        "cal_date",
        F.col("cur_net_revenue").cast(MONEY_SUM).alias("cur_net_revenue"),
        F.col("prior_net_revenue").cast(MONEY_SUM).alias("prior_net_revenue"),
        "cur_order_count",
        "prior_order_count",
        safe_ratio("cur_total_discount", "cur_list_amount").alias("cur_discount_rate"),
        safe_ratio("prior_total_discount", "prior_list_amount").alias("prior_discount_rate"),
        safe_ratio("cur_net_revenue", "cur_order_count").alias("cur_avg_order_value"),
        safe_ratio("prior_net_revenue", "prior_order_count").alias("prior_avg_order_value"),
        growth("cur_net_revenue", "prior_net_revenue").alias("net_growth"),
    )


def store_day_over_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's net revenue, orders and discount rate against the previous calendar day."""
    grid = store_days(RetailTables(spark, folder)).withColumn(
        "discount_rate", safe_ratio("total_discount", "list_amount")
    )
    dod = previous_day(grid, ["store_id"], ["net_revenue", "order_count", "discount_rate"])
    return dod.select(
        "store_id",
        "cal_date",
        "net_revenue",
        "prev_net_revenue",
        "order_count",
        "prev_order_count",
        "discount_rate",
        "prev_discount_rate",
        (F.col("net_revenue") - F.col("prev_net_revenue")).cast(MONEY_SUM).alias("net_change"),
        growth("net_revenue", "prev_net_revenue").alias("net_growth"),
    )


def store_daily_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Subject analysis: each store-day against the previous day and like-for-like MTD, with rank in region."""
    t = RetailTables(spark, folder)
    regions = t.stores.select("store_id", trim_edges("region_name").alias("region_name"))
    grid = store_days(t).join(regions, "store_id")
    cols = ["net_revenue"]
    compared = like_for_like(month_to_date(previous_day(grid, ["store_id"], cols), ["store_id"], cols), ["store_id"], cols)
    return compared.select(
        "store_id",
        "cal_date",
        "net_revenue",
        "order_count",
        safe_ratio("total_discount", "list_amount").alias("discount_rate"),
        F.col("prev_net_revenue").alias("prev_day_net_revenue"),
        growth("net_revenue", "prev_net_revenue").alias("dod_growth"),
        F.col("mtd_net_revenue").cast(MONEY_SUM).alias("mtd_net_revenue"),
        F.col("prior_net_revenue").cast(MONEY_SUM).alias("prior_mtd_net_revenue"),
        growth("mtd_net_revenue", "prior_net_revenue").alias("mtd_growth"),
        rank_within("net_revenue", ["region_name", "cal_date"]).alias("region_rank"),
    )


# Ranges compared by ``region_prior_period``: April and May 2026 against
# the 61 days just before.
PERIOD_START = dt.date(2026, 4, 1)
PERIOD_END = dt.date(2026, 5, 31)


def region_prior_period(
    spark: SparkSession, folder: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """A date range against the equally long range just before it, per region."""
    t = RetailTables(spark, folder)
    wide = compare_ranges(t.sales, (start, end), prior_range(start, end), by=["region_name"])
    regions = t.stores.select(trim_edges("region_name").alias("region_name")).distinct()
    money = F.lit(0).cast(MONEY_SUM)
    rows = regions.join(wide, "region_name", "full")
    return rows.select(
        "region_name",
        F.coalesce("cur_net_revenue", money).alias("cur_net_revenue"),
        F.coalesce("prior_net_revenue", money).alias("prior_net_revenue"),
        F.coalesce("cur_order_count", F.lit(0).cast("bigint")).alias("cur_order_count"),
        F.coalesce("prior_order_count", F.lit(0).cast("bigint")).alias("prior_order_count"),
        "cur_discount_rate",
        "prior_discount_rate",
        growth(F.coalesce("cur_net_revenue", money), F.coalesce("prior_net_revenue", money)).alias("net_growth"),
    )


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The average trading day per store and weekday, counting days since the store opened."""
    t = RetailTables(spark, folder)
    stores = t.stores.select("store_id", "open_date")
    opened = F.col("cal_date") >= F.col("open_date")
    sums = {"net": "net_revenue", "orders": "order_count", "disc": "total_discount", "la": "list_amount"}
    per_weekday = store_days(t).join(stores, "store_id").groupBy("store_id", cal.iso_weekday("cal_date").alias("weekday")).agg(
        F.count_if(opened).alias("days"),
        *(F.sum(F.when(opened, F.col(c))).alias(name) for name, c in sums.items()),
        F.sum("order_count").alias("receipts"),
    )
    weekdays = stores.select("store_id", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("weekday"))
    # Stores that never traded have no profile; their days tell, so the receipts are read once.
    traded = F.sum("receipts").over(Window.partitionBy("store_id")) > 0
    rows = weekdays.join(per_weekday, ["store_id", "weekday"], "left").withColumn("traded", traded).where("traded")
    return rows.select(
        "store_id",
        "weekday",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        safe_ratio("net", "days").alias("avg_net_revenue"),
        safe_ratio("orders", "days").alias("avg_order_count"),
        safe_ratio("disc", "la").alias("discount_rate"),
    )


def holiday_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Holiday against ordinary days per store: average net revenue, its uplift and the discount rates.

    Days are calendar days since the store opened (idle days count 0), as
    in the weekday profile; the calendar says which are holidays.  Days the
    calendar lacks are in neither group.  ``uplift`` is the holiday average
    over the ordinary average, minus one.
    """
    t = RetailTables(spark, folder)
    trading = t.sales.select("store_id").distinct()
    stores = t.stores.select("store_id", "open_date").join(trading, "store_id")
    kinds = t.dates.select("cal_date", "is_holiday")
    grid = (
        store_days(t)
        .join(stores, "store_id")
        .where(F.col("cal_date") >= F.col("open_date"))
        .join(kinds, "cal_date")
    )

    def part(flag):
        pick = F.col("is_holiday") == F.lit(flag)
        return (
            F.count_if(pick).alias(("holiday" if flag else "ordinary") + "_days"),
            F.sum(F.when(pick, F.col("net_revenue"))).alias(("h" if flag else "o") + "_net"),
            F.sum(F.when(pick, F.col("total_discount"))).alias(("h" if flag else "o") + "_disc"),
            F.sum(F.when(pick, F.col("list_amount"))).alias(("h" if flag else "o") + "_la"),
        )

    per_store = grid.groupBy("store_id").agg(*part(True), *part(False))
    holiday_avg = safe_ratio("h_net", "holiday_days")
    ordinary_avg = safe_ratio("o_net", "ordinary_days")
    return stores.select("store_id").join(per_store, "store_id", "left").select(
        "store_id",
        F.coalesce("holiday_days", F.lit(0)).cast("bigint").alias("holiday_days"),
        F.coalesce("ordinary_days", F.lit(0)).cast("bigint").alias("ordinary_days"),
        holiday_avg.alias("holiday_avg_net"),
        ordinary_avg.alias("ordinary_avg_net"),
        F.try_subtract(F.try_divide(holiday_avg, F.when(ordinary_avg != 0, ordinary_avg)), F.lit(1.0)).alias("uplift"),
        safe_ratio("h_disc", "h_la").alias("holiday_discount_rate"),
        safe_ratio("o_disc", "o_la").alias("ordinary_discount_rate"),
    )


def category_month_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of a month's net revenue and its change from the previous month.

    Shows how the category structure drifts over the span.  The previous
    month's share is NULL when the category sold nothing then or the month
    is the first; the NULL category is its own group.  The self-join runs
    over one row per category and month.
    """
    sales = RetailTables(spark, folder).sales.withColumn("month_start", month_start("order_date"))
    cells = sales.groupBy("category_id", "month_start").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue")
    )
    month_net = F.sum("net_revenue").over(Window.partitionBy("month_start"))
    shares = cells.select(
        "category_id",
        "month_start",
        "net_revenue",
        month_net.cast(MONEY_SUM).alias("month_net"),
        F.try_divide(F.col("net_revenue").cast("double"), F.when(month_net != 0, month_net).cast("double")).alias(
            "revenue_share"
        ),
    )
    prior = shares.select(
        F.col("category_id").alias("_category"),
        F.add_months("month_start", 1).alias("_month"),
        F.col("revenue_share").alias("prior_share"),
    )
    joined = shares.join(
        prior,
        F.col("category_id").eqNullSafe(F.col("_category")) & (F.col("month_start") == F.col("_month")),
        "left",
    )
    return joined.select(
        "month_start",
        "category_id",
        "net_revenue",
        "month_net",
        "revenue_share",
        "prior_share",
        (F.col("revenue_share") - F.col("prior_share")).alias("share_change"),
    )


def returns_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines, units and amounts per store and month, and their share of gross sales."""
    sales = RetailTables(spark, folder).sales.withColumn("month_start", month_start("order_date"))
    is_return = F.col("list_amount") < 0
    per_order = sales.groupBy("store_id", "month_start", "order_id").agg(
        F.count_if(is_return).alias("return_lines"),
        F.sum(F.when(is_return, -F.col("quantity"))).alias("return_units"),
        F.sum(F.when(is_return, -F.col("net_revenue"))).alias("return_net"),
        F.sum(F.when(~is_return, F.col("net_revenue"))).alias("gross_net"),
    )
    sums = per_order.groupBy("store_id", "month_start").agg(
        F.sum("return_lines").cast("bigint").alias("return_lines"),
        F.count_if(F.col("return_lines") > 0).alias("return_orders"),
        F.coalesce(F.sum("return_units"), F.lit(0)).cast(UNITS_SUM).alias("return_units"),
        F.coalesce(F.sum("return_net"), F.lit(0)).cast(MONEY_SUM).alias("return_net"),
        F.coalesce(F.sum("gross_net"), F.lit(0)).cast(MONEY_SUM).alias("gross_net"),
    )
    return sums.withColumn("return_rate", safe_ratio("return_net", "gross_net"))


def region_month_discount_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly discount rate per region with the change from the previous month."""
    t = RetailTables(spark, folder)
    sales = t.sales.withColumn("month_start", month_start("order_date"))
    rates = sales.groupBy("region_name", "month_start").agg(
        safe_ratio(F.sum("total_discount"), F.sum("list_amount")).alias("discount_rate")
    )
    months = F.sequence(
        month_start(F.lit(t.span.start)), month_start(F.lit(t.span.end)), F.expr("INTERVAL 1 MONTH")
    )
    grid = (
        t.stores.select(trim_edges("region_name").alias("region_name"))
        .distinct()
        .select("region_name", F.explode(months).alias("month_start"))
    )
    rows = grid.join(rates, ["region_name", "month_start"], "left")
    prev = F.lag("discount_rate").over(Window.partitionBy("region_name").orderBy("month_start"))
    return rows.withColumn("prev_discount_rate", prev).withColumn(
        "rate_change", F.col("discount_rate") - F.col("prev_discount_rate")
    )


_W = f"WITH {SALES_LINES_SQL}"
_DAYS = "SELECT CAST(d AS DATE) AS cal_date FROM generate_series(DATE '2025-11-01', DATE '2026-05-31', INTERVAL 1 DAY) g(d)"
_GRID = f"""days AS ({_DAYS}),
daily AS (SELECT store_id, order_date, sum(list_amount) AS la, sum(total_discount) AS disc, sum(net_revenue) AS net,
                 sum(quantity) AS units, count(DISTINCT order_id) AS orders FROM sales GROUP BY ALL),
grid AS (SELECT s.store_id, d.cal_date, CAST(coalesce(la, 0) AS DECIMAL(38,2)) AS list_amount,
                CAST(coalesce(disc, 0) AS DECIMAL(38,2)) AS total_discount, CAST(coalesce(net, 0) AS DECIMAL(38,2)) AS net_revenue,
                CAST(coalesce(units, 0) AS DECIMAL(38,3)) AS units, CAST(coalesce(orders, 0) AS BIGINT) AS order_count
         FROM dim_store s CROSS JOIN days d LEFT JOIN daily ON daily.store_id = s.store_id AND daily.order_date = d.cal_date),
mtd AS (SELECT *, sum(list_amount) OVER w AS m_la, sum(total_discount) OVER w AS m_disc, sum(net_revenue) OVER w AS m_net,
               sum(order_count) OVER w AS m_orders
        FROM grid WINDOW w AS (PARTITION BY store_id, date_trunc('month', cal_date) ORDER BY cal_date ROWS UNBOUNDED PRECEDING))"""

BUILD_CALENDAR_SQL = """WITH b AS (SELECT date_trunc('month', min(cal_date))::DATE AS lo, last_day(max(cal_date)) AS hi FROM dim_date),
days AS (SELECT CAST(d AS DATE) AS cal_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d))
SELECT days.cal_date, CAST(year(days.cal_date) AS INTEGER) AS year, CAST(month(days.cal_date) AS INTEGER) AS month,
       CAST(day(days.cal_date) AS INTEGER) AS day_of_month, CAST(isodow(days.cal_date) AS INTEGER) AS weekday,
       date_trunc('month', days.cal_date)::DATE AS month_start, last_day(days.cal_date) AS month_end,
       CAST(days.cal_date - INTERVAL 1 DAY AS DATE) AS prev_day,
       CAST(days.cal_date - INTERVAL 1 MONTH AS DATE) AS prev_month_same_day,
       d.is_holiday, d.cal_date IS NOT NULL AS in_source
FROM days LEFT JOIN dim_date d ON d.cal_date = days.cal_date"""

STORE_DAY_GRID_SQL = f"""{_W}, {_GRID}
SELECT store_id, cal_date, list_amount, total_discount, net_revenue, units, order_count, order_count > 0 AS traded FROM grid"""

STORE_MONTH_TO_DATE_SQL = f"""{_W}, {_GRID}
SELECT store_id, cal_date, CAST(m_la AS DECIMAL(38,2)) AS mtd_list_amount, CAST(m_disc AS DECIMAL(38,2)) AS mtd_total_discount,
       CAST(m_net AS DECIMAL(38,2)) AS mtd_net_revenue, CAST(m_orders AS BIGINT) AS mtd_order_count,
       {ratio('m_disc', 'm_la')} AS mtd_discount_rate, {ratio('m_net', 'm_orders')} AS mtd_avg_order_value FROM mtd"""

STORE_MTD_COMPARISON_SQL = f"""{_W}, {_GRID}
SELECT a.store_id, a.cal_date, CAST(a.cal_date - INTERVAL 1 MONTH AS DATE) AS prior_end,
       CAST(a.m_net AS DECIMAL(38,2)) AS mtd_net_revenue, CAST(b.m_net AS DECIMAL(38,2)) AS prior_net_revenue,
       CAST(a.m_orders AS BIGINT) AS mtd_order_count, CAST(b.m_orders AS BIGINT) AS prior_order_count,
       CAST(a.m_net - b.m_net AS DECIMAL(38,2)) AS change, {ratio('a.m_net - b.m_net', 'abs(b.m_net)')} AS growth
FROM mtd a LEFT JOIN mtd b ON b.store_id = a.store_id AND b.cal_date = CAST(a.cal_date - INTERVAL 1 MONTH AS DATE)"""

COMPANY_MTD_COMPARISON_SQL = f"""{_W}, days AS ({_DAYS}),
daily AS (SELECT order_date, sum(list_amount) AS la, sum(total_discount) AS disc, sum(net_revenue) AS net,
                 count(DISTINCT order_id) AS orders FROM sales GROUP BY ALL),
g AS (SELECT cal_date, coalesce(la, 0) AS la, coalesce(disc, 0) AS disc, coalesce(net, 0) AS net, coalesce(orders, 0) AS orders
      FROM days LEFT JOIN daily ON daily.order_date = days.cal_date),
m AS (SELECT cal_date, sum(la) OVER w AS la, sum(disc) OVER w AS disc, sum(net) OVER w AS net, sum(orders) OVER w AS orders
      FROM g WINDOW w AS (PARTITION BY date_trunc('month', cal_date) ORDER BY cal_date ROWS UNBOUNDED PRECEDING))
SELECT a.cal_date, CAST(a.net AS DECIMAL(38,2)) AS cur_net_revenue, CAST(b.net AS DECIMAL(38,2)) AS prior_net_revenue,
       CAST(a.orders AS BIGINT) AS cur_order_count, CAST(b.orders AS BIGINT) AS prior_order_count,
       {ratio('a.disc', 'a.la')} AS cur_discount_rate, {ratio('b.disc', 'b.la')} AS prior_discount_rate,
       {ratio('a.net', 'a.orders')} AS cur_avg_order_value, {ratio('b.net', 'b.orders')} AS prior_avg_order_value,
       {ratio('a.net - b.net', 'abs(b.net)')} AS net_growth
FROM m a LEFT JOIN m b ON b.cal_date = CAST(a.cal_date - INTERVAL 1 MONTH AS DATE)
WHERE a.cal_date >= DATE '2025-12-01'"""

STORE_DAY_OVER_DAY_SQL = f"""{_W}, {_GRID},
r AS (SELECT *, {ratio('total_discount', 'list_amount')} AS discount_rate FROM grid),
l AS (SELECT *, lag(net_revenue) OVER w AS prev_net_revenue, lag(order_count) OVER w AS prev_order_count,
             lag(discount_rate) OVER w AS prev_discount_rate FROM r WINDOW w AS (PARTITION BY store_id ORDER BY cal_date))
SELECT store_id, cal_date, net_revenue, prev_net_revenue, order_count, prev_order_count, discount_rate, prev_discount_rate,
       CAST(net_revenue - prev_net_revenue AS DECIMAL(38,2)) AS net_change,
       {ratio('net_revenue - prev_net_revenue', 'abs(prev_net_revenue)')} AS net_growth FROM l"""

STORE_DAILY_COMPARISON_SQL = f"""{_W}, {_GRID},
l AS (SELECT m.*, lag(net_revenue) OVER (PARTITION BY store_id ORDER BY cal_date) AS prev_net,
             trim(s.region_name, ' ' || chr(9) || chr(12288)) AS region FROM mtd m JOIN dim_store s USING (store_id))
SELECT a.store_id, a.cal_date, a.net_revenue, a.order_count, {ratio('a.total_discount', 'a.list_amount')} AS discount_rate,
       a.prev_net AS prev_day_net_revenue, {ratio('a.net_revenue - a.prev_net', 'abs(a.prev_net)')} AS dod_growth,
       CAST(a.m_net AS DECIMAL(38,2)) AS mtd_net_revenue, CAST(b.m_net AS DECIMAL(38,2)) AS prior_mtd_net_revenue,
       {ratio('a.m_net - b.m_net', 'abs(b.m_net)')} AS mtd_growth,
       CAST(rank() OVER (PARTITION BY a.region, a.cal_date ORDER BY a.net_revenue DESC) AS INTEGER) AS region_rank
FROM l a LEFT JOIN mtd b ON b.store_id = a.store_id AND b.cal_date = CAST(a.cal_date - INTERVAL 1 MONTH AS DATE)"""

REGION_PRIOR_PERIOD_SQL = f"""{_W},
c AS (SELECT region_name, sum(net_revenue) AS net, count(DISTINCT order_id) AS orders, sum(total_discount) AS disc,
             sum(list_amount) AS la FROM sales WHERE order_date BETWEEN DATE '2026-04-01' AND DATE '2026-05-31' GROUP BY ALL),
p AS (SELECT region_name, sum(net_revenue) AS net, count(DISTINCT order_id) AS orders, sum(total_discount) AS disc,
             sum(list_amount) AS la FROM sales WHERE order_date BETWEEN DATE '2026-01-30' AND DATE '2026-03-31' GROUP BY ALL),
r AS (SELECT DISTINCT trim(region_name, ' ' || chr(9) || chr(12288)) AS region_name FROM dim_store
      UNION SELECT region_name FROM c UNION SELECT region_name FROM p)
SELECT r.region_name, CAST(coalesce(c.net, 0) AS DECIMAL(38,2)) AS cur_net_revenue,
       CAST(coalesce(p.net, 0) AS DECIMAL(38,2)) AS prior_net_revenue,
       CAST(coalesce(c.orders, 0) AS BIGINT) AS cur_order_count, CAST(coalesce(p.orders, 0) AS BIGINT) AS prior_order_count,
       {ratio('c.disc', 'c.la')} AS cur_discount_rate, {ratio('p.disc', 'p.la')} AS prior_discount_rate,
       {ratio('coalesce(c.net, 0) - coalesce(p.net, 0)', 'abs(coalesce(p.net, 0))')} AS net_growth
FROM r LEFT JOIN c ON c.region_name IS NOT DISTINCT FROM r.region_name
LEFT JOIN p ON p.region_name IS NOT DISTINCT FROM r.region_name"""

WEEKDAY_PROFILE_SQL = f"""{_W}, {_GRID},
st AS (SELECT store_id, open_date FROM dim_store WHERE store_id IN (SELECT store_id FROM sales)),
w AS (SELECT g.store_id, isodow(g.cal_date) AS weekday, count(*) AS days, sum(net_revenue) AS net, sum(order_count) AS orders,
             sum(total_discount) AS disc, sum(list_amount) AS la
      FROM grid g JOIN st ON st.store_id = g.store_id WHERE g.cal_date >= st.open_date GROUP BY ALL),
k AS (SELECT store_id, CAST(wd AS INTEGER) AS weekday FROM st, range(1, 8) t(wd))
SELECT k.store_id, k.weekday, CAST(coalesce(w.days, 0) AS BIGINT) AS days, {ratio('w.net', 'w.days')} AS avg_net_revenue,
       {ratio('w.orders', 'w.days')} AS avg_order_count, {ratio('w.disc', 'w.la')} AS discount_rate
FROM k LEFT JOIN w ON w.store_id = k.store_id AND w.weekday = k.weekday"""

RETURNS_SUMMARY_SQL = f"""{_W},
g AS (SELECT store_id, date_trunc('month', order_date)::DATE AS month_start,
             count(*) FILTER (WHERE list_amount < 0) AS return_lines,
             count(DISTINCT order_id) FILTER (WHERE list_amount < 0) AS return_orders,
             CAST(coalesce(-sum(quantity) FILTER (WHERE list_amount < 0), 0) AS DECIMAL(38,3)) AS return_units,
             CAST(coalesce(-sum(net_revenue) FILTER (WHERE list_amount < 0), 0) AS DECIMAL(38,2)) AS return_net,
             CAST(coalesce(sum(net_revenue) FILTER (WHERE list_amount >= 0), 0) AS DECIMAL(38,2)) AS gross_net
      FROM sales GROUP BY ALL)
SELECT *, {ratio('return_net', 'gross_net')} AS return_rate FROM g"""

REGION_MONTH_DISCOUNT_TREND_SQL = f"""{_W},
m AS (SELECT CAST(d AS DATE) AS month_start FROM generate_series(DATE '2025-11-01', DATE '2026-05-01', INTERVAL 1 MONTH) g(d)),
r AS (SELECT DISTINCT trim(region_name, ' ' || chr(9) || chr(12288)) AS region_name FROM dim_store),
s AS (SELECT region_name, date_trunc('month', order_date)::DATE AS month_start,
             {ratio('sum(total_discount)', 'sum(list_amount)')} AS discount_rate FROM sales GROUP BY ALL),
j AS (SELECT r.region_name, m.month_start, s.discount_rate FROM r CROSS JOIN m
      LEFT JOIN s ON s.region_name = r.region_name AND s.month_start = m.month_start)
SELECT *, lag(discount_rate) OVER (PARTITION BY region_name ORDER BY month_start) AS prev_discount_rate,
       discount_rate - lag(discount_rate) OVER (PARTITION BY region_name ORDER BY month_start) AS rate_change FROM j"""

HOLIDAY_UPLIFT_SQL = f"""{_W}, {_GRID},
st AS (SELECT store_id, open_date FROM dim_store WHERE store_id IN (SELECT store_id FROM sales)),
h AS (SELECT g.store_id,
             count(*) FILTER (WHERE d.is_holiday) AS hd, count(*) FILTER (WHERE NOT d.is_holiday) AS od,
             sum(net_revenue) FILTER (WHERE d.is_holiday) AS hn, sum(net_revenue) FILTER (WHERE NOT d.is_holiday) AS onet,
             sum(total_discount) FILTER (WHERE d.is_holiday) AS hdisc, sum(list_amount) FILTER (WHERE d.is_holiday) AS hla,
             sum(total_discount) FILTER (WHERE NOT d.is_holiday) AS odisc,
             sum(list_amount) FILTER (WHERE NOT d.is_holiday) AS ola
      FROM grid g JOIN st ON st.store_id = g.store_id JOIN dim_date d ON d.cal_date = g.cal_date
      WHERE g.cal_date >= st.open_date GROUP BY g.store_id),
a AS (SELECT st.store_id, CAST(coalesce(hd, 0) AS BIGINT) AS holiday_days, CAST(coalesce(od, 0) AS BIGINT) AS ordinary_days,
             {ratio('hn', 'hd')} AS holiday_avg_net, {ratio('onet', 'od')} AS ordinary_avg_net,
             {ratio('hdisc', 'hla')} AS holiday_discount_rate, {ratio('odisc', 'ola')} AS ordinary_discount_rate
      FROM st LEFT JOIN h USING (store_id))
SELECT store_id, holiday_days, ordinary_days, holiday_avg_net, ordinary_avg_net,
       holiday_avg_net / NULLIF(ordinary_avg_net, 0) - 1 AS uplift, holiday_discount_rate, ordinary_discount_rate
FROM a"""

CATEGORY_MONTH_MIX_SQL = f"""{_W},
c AS (SELECT category_id, date_trunc('month', order_date)::DATE AS month_start,
             CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue FROM sales GROUP BY ALL),
s AS (SELECT *, CAST(sum(net_revenue) OVER (PARTITION BY month_start) AS DECIMAL(38,2)) AS month_net,
             CAST(net_revenue AS DOUBLE) / NULLIF(CAST(sum(net_revenue) OVER (PARTITION BY month_start) AS DOUBLE), 0)
               AS revenue_share FROM c)
SELECT s.month_start, s.category_id, s.net_revenue, s.month_net, s.revenue_share, p.revenue_share AS prior_share,
       s.revenue_share - p.revenue_share AS share_change
FROM s LEFT JOIN s p ON p.category_id IS NOT DISTINCT FROM s.category_id
                    AND p.month_start + INTERVAL 1 MONTH = s.month_start"""
