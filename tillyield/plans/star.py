"""The star model that dashboards import: sales and five dimensions in which every key has its row."""

from __future__ import annotations

import time
import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.functions.text import trim_edges
from tillyield.operators.calendar import build_calendar
from tillyield.operators.dims import clean_members, clean_products, clean_stores
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import MONEY_SUM
from tillyield.plans.loading import SALES_COLUMNS
from tillyield.sources.raw import RetailTables
from tillyield.sources.storage import fresh_path, require_unique_key
from tillyield.sources.tables import write_partitioned, write_table

#: Dimension, its key, and the tables and columns that refer to it; a dimension comes after those that refer to it.
LINKS = {
    "product": ("product_id", {"sales": "product_id"}),
    "member": ("member_id", {"sales": "member_id"}),
    "store": ("store_id", {"sales": "store_id", "member": "home_store_id"}),
    "calendar": ("cal_date", {"sales": "order_date"}),
    "category": ("category_id", {"product": "category_id"}),
}
SALES_KEYS = {"product": "product_id", "member": "member_id", "store": "store_id", "calendar": "order_date", "category": "category_id"}


def _require_parents(tables: dict[str, DataFrame]) -> None:
    """Fail unless every non-NULL key of the model has exactly one parent row."""
    for name, (key, uses) in LINKS.items():
        require_unique_key(tables[name], key, name)
        for child, column in uses.items():
            keys = tables[child].select(F.col(column).alias(key)).where(F.col(key).isNotNull())
            if not keys.join(tables[name].select(key), key, "left_anti").isEmpty():
                raise ValueError(f"{child}.{column}: keys without a row in {name}")


def _figures(name: str, **values: tuple[DataFrame, Column]) -> DataFrame:
    """One row of aggregates, each over a table of its own."""
    parts = [table.agg(value.alias(column)) for column, (table, value) in values.items()]
    rows = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)
    return rows.agg(F.lit(name).alias("table_name"), *[F.max(c).alias(c) for c in values])


def publish_star_model(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the model's six tables and report how much revenue rests on missing master data.

    A key that a dimension lacks gets a placeholder row there, with NULL in all
    other columns.  Each publication is a new folder, and a manifest names it once
    all tables are written and checked, so readers see the old model or the new
    one.  ``latest_model`` finds the newest.
    """
    t = RetailTables(spark, folder)
    root = (root or fresh_path(spark, "star_model")).rstrip("/")
    path = f"{root}/{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    dimensions = {
        "product": clean_products(t.products, t.categories),
        "store": clean_stores(t.stores),
        "member": clean_members(t.members),
        "calendar": build_calendar(t.dates),
        "category": t.categories.select(
            "category_id", trim_edges("category_name").alias("category_name"), trim_edges("department").alias("department")
        ),
    }
    tables = {"sales": write_partitioned(t.sales.select(*SALES_COLUMNS), f"{path}/sales.parquet", "order_date")}
    figures = [_figures("sales", row_count=(tables["sales"], F.count("*")), placeholders=(tables["sales"], F.lit(0)))]
    for name, (key, uses) in LINKS.items():
        used = reduce(DataFrame.union, (tables[child].select(F.col(c).alias(key)) for child, c in uses.items()))
        known = dimensions[name]
        lacking = used.where(F.col(key).isNotNull()).distinct().join(known.select(key), key, "left_anti")
        lacking = write_table(lacking, f"{path}/_placeholders/{name}.parquet")
        tables[name] = write_table(known.unionByName(lacking, allowMissingColumns=True), f"{path}/{name}.parquet")
        on_them = tables["sales"].withColumnRenamed(SALES_KEYS[name], key).join(lacking, key, "left_semi")
        net = F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY_SUM)
        figures.append(_figures(name, row_count=(tables[name], F.count("*")), placeholders=(lacking, F.count("*")), net=(on_them, net)))
    _require_parents(tables)
    manifest = spark.createDataFrame([(path,)], "path string")
    manifest.coalesce(1).write.json(f"{root}/_manifests/{path.rpartition('/')[2]}")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), figures).select(
        "table_name", "row_count", F.col("placeholders").cast("bigint").alias("placeholder_rows"), F.col("net").alias("placeholder_net_revenue")
    )


def latest_model(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete publication under ``root``."""
    return spark.read.schema("path string").json(f"{root.rstrip('/')}/_manifests/*").agg(F.max("path")).first()[0]


PUBLISH_STAR_MODEL_SQL = f"""WITH {SALES_LINES_SQL},
p AS (SELECT 'product' AS table_name, product_id AS k FROM sales WHERE product_id NOT IN (SELECT product_id FROM dim_product)
      UNION SELECT 'store', store_id FROM sales WHERE store_id NOT IN (SELECT store_id FROM dim_store)
      UNION SELECT 'store', home_store_id FROM dim_member WHERE home_store_id NOT IN (SELECT store_id FROM dim_store)
      UNION SELECT 'member', member_id FROM sales WHERE member_id NOT IN (SELECT member_id FROM dim_member)
      UNION SELECT 'category', category_id FROM dim_product WHERE category_id NOT IN (SELECT category_id FROM dim_category)),
d AS (SELECT 'product' AS table_name, count(*) AS n FROM dim_product UNION ALL SELECT 'store', count(*) FROM dim_store
      UNION ALL SELECT 'member', count(*) FROM dim_member UNION ALL SELECT 'category', count(*) FROM dim_category
      UNION ALL SELECT 'calendar', date_diff('day', date_trunc('month', min(cal_date))::DATE, last_day(max(cal_date))) + 1 FROM dim_date),
s AS (SELECT table_name, sum(net_revenue) AS net FROM p JOIN sales ON (table_name = 'product' AND k = product_id)
        OR (table_name = 'store' AND k = store_id) OR (table_name = 'member' AND k = member_id) OR (table_name = 'category' AND k = category_id)
      GROUP BY table_name)
SELECT 'sales' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS placeholder_rows, CAST(NULL AS DECIMAL(38,2)) AS placeholder_net_revenue
FROM sales UNION ALL
SELECT table_name, n + (SELECT count(*) FROM p WHERE p.table_name = d.table_name), (SELECT count(*) FROM p WHERE p.table_name = d.table_name),
       CAST(coalesce((SELECT net FROM s WHERE s.table_name = d.table_name), 0) AS DECIMAL(38,2)) FROM d"""
