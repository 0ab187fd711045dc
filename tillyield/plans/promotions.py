"""Whether discounts pay: caps, real and paper promotions, baskets, and stores that give away more than others."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.functions.dates import month_start
from tillyield.functions.ratios import safe_ratio
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import MONEY_SUM, UNITS_SUM
from tillyield.plans.sqltext import ratio
from tillyield.sources.raw import RetailTables

CAPS = ("0.05", "0.10", "0.15", "0.20", "0.25")


def discount_cap_scenarios(spark: SparkSession, folder: str, caps: Sequence[str] = CAPS) -> DataFrame:
    """What a cap on line discounts would recover per category and buyer type, and the loss of sales it can bear.

    All caps are judged in one pass over the lines, with exact decimals.
    """
    sales = RetailTables(spark, folder).sales

    def scenario(text: str) -> Column:
        cap = F.lit(Decimal(text)).cast("decimal(3,2)")
        excess = F.col("total_discount") - cap * F.col("list_amount")
        # A return has negative amounts, so its discount exceeds the cap on the other side.
        over = F.signum("list_amount") * F.signum(excess) > 0
        return F.struct(
            cap.alias("cap"),
            F.count_if(over).alias("capped_lines"),
            F.coalesce(F.sum(F.when(over, F.col("net_revenue"))), F.lit(0)).cast(MONEY_SUM).alias("capped_net_revenue"),
            F.coalesce(F.sum(F.when(over, excess)), F.lit(0)).cast("decimal(38,4)").alias("recovered_revenue"),
        )

    cells = sales.groupBy("category_id", "is_member").agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"), F.array(*map(scenario, caps)).alias("scenarios")
    )
    rows = cells.withColumn("s", F.explode("scenarios")).select("*", "s.*")
    at_stake = F.col("capped_net_revenue").cast("double") + F.col("recovered_revenue").cast("double")
    return rows.select(
        "cap", "category_id", "is_member", "net_revenue", "capped_lines", "capped_net_revenue", "recovered_revenue",
        safe_ratio("recovered_revenue", at_stake).alias("break_even_loss"),
    )


def promotion_price_check(spark: SparkSession, folder: str, days_before: int = 7) -> DataFrame:
    """Each promotion's lowest price against the store's lowest price for the product in the week before it.

    A promotion is a run of days on each of which the store sold the product
    promoted.  Lines are folded to one row per store, product and day, so the
    windows see at most one row a day.
    """
    sales = RetailTables(spark, folder).sales.where("quantity > 0 and list_amount > 0")
    price = F.round((F.col("list_amount") - F.col("promo_discount")) / F.col("quantity"), 2).cast(MONEY_SUM)
    promoted = F.col("promo_discount") > 0
    item = ["store_id", "product_id"]
    days = sales.withColumn("price", price).groupBy(*item, "order_date").agg(
        F.min("price").alias("lowest"),
        F.min(F.when(promoted, F.col("price"))).alias("promo_price"),
        F.sum(F.when(promoted, F.col("quantity"))).alias("units"),
        F.sum(F.when(promoted, F.col("promo_discount"))).alias("promo_discount"),
    )
    day = F.unix_date("order_date")
    week_before = Window.partitionBy(*item).orderBy(day).rangeBetween(-days_before, -1)
    days = days.withColumn("reference_price", F.min("lowest").over(week_before)).where("promo_price is not null")
    # Within a run of days, the date and the row number grow alike.
    run = F.date_sub("order_date", F.row_number().over(Window.partitionBy(*item).orderBy("order_date")))
    promotions = days.withColumn("run", run).groupBy(*item, "run").agg(
        F.min("order_date").alias("start_date"),
        F.max("order_date").alias("end_date"),
        F.sum("units").cast(UNITS_SUM).alias("units"),
        F.sum("promo_discount").cast(MONEY_SUM).alias("promo_discount"),
        F.min("promo_price").alias("promo_price"),
        F.min_by("reference_price", "order_date").alias("reference_price"),
    )
    return promotions.drop("run").withColumn("is_genuine", F.col("promo_price") < F.col("reference_price"))


def promo_basket_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, what else is in the baskets that hold it on promotion and in those that hold it at the regular price.

    Receipts are folded to one row per product, where the sales lines already
    are; the rest of a basket is its total less the product's own row.
    """
    items = RetailTables(spark, folder).sales.groupBy("order_id", "product_id").agg(
        F.sum("net_revenue").alias("net"), F.max(F.col("promo_discount") != 0).alias("promoted")
    )
    basket = Window.partitionBy("order_id")
    items = items.withColumns(
        {"other": F.sum("net").over(basket) - F.col("net"), "single": F.count("*").over(basket) == 1}
    )

    def of(side: Column, name: str) -> list[Column]:
        orders = F.count_if(side)
        return [
            orders.alias(f"{name}_orders"),
            safe_ratio(F.sum(F.when(side, F.col("other"))), orders).alias(f"{name}_other_net"),
            safe_ratio(F.count_if(side & F.col("single")), orders).alias(f"{name}_single_share"),
        ]

    rows = items.groupBy("product_id").agg(*of(F.col("promoted"), "promo"), *of(~F.col("promoted"), "regular"))
    return rows.select(
        "product_id", *[f"{side}_{c}" for c in ("orders", "other_net", "single_share") for side in ("promo", "regular")]
    )


def mix_adjusted_store_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Each store-month's discount against what its mix of categories and members explains.

    The expected discount applies the company's rate for the month, category and
    buyer type to the store's list amounts, so the excess of all stores adds up
    to nothing.  All steps after the first run on one row per store and cell.
    """
    cell = ["month_start", "category_id", "is_member"]
    sales = RetailTables(spark, folder).sales.withColumn("month_start", month_start("order_date"))
    stores = sales.groupBy("store_id", *cell).agg(
        F.sum("list_amount").alias("list_amount"), F.sum("total_discount").alias("total_discount")
    )
    everywhere = Window.partitionBy(*cell)
    rate = safe_ratio(F.sum("total_discount").over(everywhere), F.sum("list_amount").over(everywhere))
    expected = F.coalesce(F.col("list_amount").cast("double") * rate, F.col("total_discount").cast("double"))
    sums = stores.withColumn("expected", expected).groupBy("store_id", "month_start").agg(
        F.sum("list_amount").cast(MONEY_SUM).alias("list_amount"),
        F.sum("total_discount").cast(MONEY_SUM).alias("total_discount"),
        F.sum("expected").alias("expected_discount"),
    )
    index = safe_ratio("total_discount", "expected_discount")
    return sums.withColumns(
        {
            "excess_discount": F.col("total_discount").cast("double") - F.col("expected_discount"),
            "discount_index": F.when(F.abs("expected_discount") >= 0.01, index),
        }
    )


DISCOUNT_CAP_SCENARIOS_SQL = f"""WITH {SALES_LINES_SQL},
caps AS (SELECT CAST(c AS DECIMAL(3,2)) AS cap FROM (VALUES (0.05), (0.10), (0.15), (0.20), (0.25)) v(c)),
x AS (SELECT cap, category_id, is_member, net_revenue, total_discount - cap * list_amount AS excess,
             CASE WHEN list_amount > 0 THEN total_discount > cap * list_amount WHEN list_amount < 0 THEN total_discount < cap * list_amount
                  ELSE false END AS is_over FROM sales CROSS JOIN caps),
g AS (SELECT cap, category_id, is_member, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS net_revenue,
             count(*) FILTER (WHERE is_over) AS capped_lines,
             CAST(coalesce(sum(net_revenue) FILTER (WHERE is_over), 0) AS DECIMAL(38,2)) AS capped_net_revenue,
             CAST(coalesce(sum(excess) FILTER (WHERE is_over), 0) AS DECIMAL(38,4)) AS recovered_revenue FROM x GROUP BY ALL)
SELECT *, {ratio('recovered_revenue', 'capped_net_revenue + recovered_revenue')} AS break_even_loss FROM g"""

PROMOTION_PRICE_CHECK_SQL = f"""WITH {SALES_LINES_SQL},
u AS (SELECT store_id, product_id, order_date, quantity, promo_discount, CAST((2000 * CAST((list_amount - promo_discount) * 100 AS HUGEINT)
        + CAST(quantity * 1000 AS HUGEINT)) // (2 * CAST(quantity * 1000 AS HUGEINT)) AS DECIMAL(38,2)) / 100 AS price
      FROM sales WHERE quantity > 0 AND list_amount > 0),
d AS (SELECT store_id, product_id, order_date, sum(quantity) AS q, sum(promo_discount) AS pd, min(price) AS p
      FROM u WHERE promo_discount > 0 GROUP BY ALL),
i AS (SELECT *, order_date - CAST(row_number() OVER (PARTITION BY store_id, product_id ORDER BY order_date) AS INT) AS run FROM d),
g AS (SELECT store_id, product_id, min(order_date) AS start_date, max(order_date) AS end_date, CAST(sum(q) AS DECIMAL(38,3)) AS units,
             CAST(sum(pd) AS DECIMAL(38,2)) AS promo_discount, CAST(min(p) AS DECIMAL(38,2)) AS promo_price FROM i GROUP BY store_id, product_id, run),
r AS (SELECT g.*, (SELECT CAST(min(price) AS DECIMAL(38,2)) FROM u WHERE u.store_id = g.store_id AND u.product_id = g.product_id
                   AND u.order_date BETWEEN g.start_date - 7 AND g.start_date - 1) AS reference_price FROM g)
SELECT *, promo_price < reference_price AS is_genuine FROM r"""

PROMO_BASKET_VALUE_SQL = f"""WITH {SALES_LINES_SQL},
i AS (SELECT order_id, product_id, sum(net_revenue) AS net, bool_or(promo_discount <> 0) AS promoted FROM sales GROUP BY ALL),
o AS (SELECT order_id, sum(net_revenue) AS total, count(DISTINCT product_id) AS products FROM sales GROUP BY ALL),
j AS (SELECT i.*, total - net AS other, products = 1 AS single FROM i JOIN o USING (order_id))
SELECT product_id, count(*) FILTER (WHERE promoted) AS promo_orders, count(*) FILTER (WHERE NOT promoted) AS regular_orders,
       {ratio('sum(other) FILTER (WHERE promoted)', 'count(*) FILTER (WHERE promoted)')} AS promo_other_net,
       {ratio('sum(other) FILTER (WHERE NOT promoted)', 'count(*) FILTER (WHERE NOT promoted)')} AS regular_other_net,
       {ratio('count(*) FILTER (WHERE promoted AND single)', 'count(*) FILTER (WHERE promoted)')} AS promo_single_share,
       {ratio('count(*) FILTER (WHERE NOT promoted AND single)', 'count(*) FILTER (WHERE NOT promoted)')} AS regular_single_share
FROM j GROUP BY product_id"""

MIX_ADJUSTED_STORE_DISCOUNT_SQL = f"""WITH {SALES_LINES_SQL},
s AS (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM sales),
c AS (SELECT month_start, category_id, is_member, {ratio('sum(total_discount)', 'sum(list_amount)')} AS rate FROM s GROUP BY ALL),
g AS (SELECT s.store_id, s.month_start, CAST(sum(list_amount) AS DECIMAL(38,2)) AS list_amount,
             CAST(sum(total_discount) AS DECIMAL(38,2)) AS total_discount,
             sum(coalesce(CAST(list_amount AS DOUBLE) * rate, CAST(total_discount AS DOUBLE))) AS expected_discount
      FROM s JOIN c ON c.month_start = s.month_start AND c.category_id IS NOT DISTINCT FROM s.category_id AND c.is_member = s.is_member
      GROUP BY s.store_id, s.month_start)
SELECT *, total_discount - expected_discount AS excess_discount,
       CASE WHEN abs(expected_discount) >= 0.01 THEN total_discount / expected_discount END AS discount_index FROM g"""
