"""All measures precomputed for every choice of a dashboard's slicers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.functions.dates import month_start
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import AMOUNTS, BASE_COLUMNS, KPI_COLUMNS, with_rates
from tillyield.operators.places import PLACE, add_up, levels
from tillyield.plans.sqltext import KPI_BASE_SQL, KPI_RATES_SQL, base_select
from tillyield.sources.raw import RetailTables

RECEIPT = ("month_start", "store_id", "region_name", "is_member")  # a receipt has one of each
CHOICES = ("month_start", *PLACE, "all_categories", "category_id", "is_member")


def _or_all(column: str, kind: str) -> Column:
    """The column's own value, and NULL for all of them."""
    return F.explode(F.array(F.col(column), F.lit(None).cast(kind)))


def category_cells(sales: DataFrame) -> DataFrame:
    """Base measures per month, store, buyer type and category, and over all categories.

    A receipt with lines in two categories counts in both but only once over
    all, so both kinds of rows are folded from its products.  These folds run
    where the sales lines already are, partitioned by receipt; only the cells
    are shuffled.
    """
    receipt = ["order_id", *RECEIPT]
    sums = [F.sum(a).alias(a) for a in AMOUNTS]
    products = sales.groupBy(*receipt, "category_id", "product_id").agg(*sums, F.sum("quantity").alias("units"))
    parts = products.groupBy(*receipt, "category_id").agg(*sums, F.sum("units").alias("units"), F.count("*").alias("skus"))
    one = F.struct(F.lit(False).alias("all_categories"), "category_id")
    every = F.struct(F.lit(True).alias("all_categories"), F.lit(None).cast("bigint").alias("category_id"))
    chosen = parts.withColumn("choice", F.explode(F.array(one, every)))
    orders = chosen.groupBy(*receipt, "choice").agg(*sums, F.sum("units").alias("units"), F.sum("skus").alias("order_sku_count"))
    counted = orders.withColumns({"order_count": F.lit(1), "member_order_count": F.col("is_member").cast("int")})
    return add_up(counted, [*RECEIPT, "choice"], BASE_COLUMNS).select(*RECEIPT, "choice.*", *BASE_COLUMNS)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """All measures for every combination of month, place, category and buyer type that has sales.

    NULL in ``month_start`` or ``is_member`` stands for all; ``level`` says what
    the place columns choose and ``all_categories`` whether ``category_id`` does.
    Months, places and buyers add up, so their open choices are summed from the
    cells, a table whose size does not depend on the number of receipts.
    """
    sales = RetailTables(spark, folder).sales.withColumn("month_start", month_start("order_date"))
    cells = category_cells(sales)
    for column, kind in (("month_start", "date"), ("is_member", "boolean")):
        cells = cells.withColumn(column, _or_all(column, kind))
    placed = cells.withColumn("place", F.explode(levels())).drop(*PLACE).select("*", "place.*")
    return with_rates(add_up(placed, CHOICES, BASE_COLUMNS)).select(*CHOICES, *KPI_COLUMNS)


_OPEN_CHOICES = """opened AS (
  SELECT order_id, product_id, quantity, list_amount, promo_discount, member_discount, total_discount, net_revenue, is_member,
         CASE WHEN months = 1 THEN date_trunc('month', order_date)::DATE END AS c_month, level,
         CASE WHEN level <> 'company' THEN region_name END AS c_region, CASE WHEN level = 'store' THEN store_id END AS c_store,
         all_categories, CASE WHEN NOT all_categories THEN category_id END AS c_category,
         CASE WHEN buyers = 1 THEN is_member END AS c_member
  FROM sales, (VALUES (0), (1)) m(months), (VALUES ('store'), ('region'), ('company')) p(level),
       (VALUES (false), (true)) c(all_categories), (VALUES (0), (1)) b(buyers))"""
_CHOICE_KEYS = "c_month, level, c_region, c_store, all_categories, c_category, c_member"

DASHBOARD_CUBE_SQL = f"""WITH {SALES_LINES_SQL}, {_OPEN_CHOICES},
g AS ({base_select(_CHOICE_KEYS).replace('FROM sales', 'FROM opened')})
SELECT c_month AS month_start, level, c_region AS region_name, c_store AS store_id, all_categories, c_category AS category_id,
       c_member AS is_member, {KPI_BASE_SQL}, {KPI_RATES_SQL} FROM g"""
