"""Basket analyses: category pair affinity and frequent category sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillyield.operators import baskets as ops
from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.sources.raw import RetailTables

# A set is frequent when at least 2% of baskets hold it.
MIN_SUPPORT = 0.02


def category_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Co-occurrence, support, confidence and lift of category pairs."""
    return ops.pair_affinity(ops.basket_signatures(RetailTables(spark, folder).sales))


def frequent_category_sets(spark: SparkSession, folder: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Sets of one to three categories bought together in at least 2% of orders."""
    return ops.frequent_sets(ops.basket_signatures(RetailTables(spark, folder).sales), min_support)


_BASKETS = """b AS (SELECT DISTINCT order_id, category_id FROM sales WHERE category_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
h AS (SELECT category_id, count(*) AS holding FROM b GROUP BY category_id)"""

CATEGORY_PAIR_AFFINITY_SQL = f"""WITH {SALES_LINES_SQL}, {_BASKETS},
p AS (SELECT x.category_id AS category_a, y.category_id AS category_b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.category_id <> y.category_id GROUP BY ALL)
SELECT p.category_a, p.category_b, CAST(together AS BIGINT) AS together, together / n.n AS support,
       together / ha.holding AS confidence, (together / ha.holding) / (hb.holding / n.n) AS lift
FROM p CROSS JOIN n JOIN h ha ON ha.category_id = p.category_a JOIN h hb ON hb.category_id = p.category_b"""

FREQUENT_CATEGORY_SETS_SQL = f"""WITH {SALES_LINES_SQL}, {_BASKETS},
s1 AS (SELECT [category_id] AS categories, count(*) AS baskets FROM b GROUP BY category_id),
s2 AS (SELECT [x.category_id, y.category_id] AS categories, count(*) AS baskets FROM b x
       JOIN b y ON x.order_id = y.order_id AND x.category_id < y.category_id GROUP BY x.category_id, y.category_id),
s3 AS (SELECT [x.category_id, y.category_id, z.category_id] AS categories, count(*) AS baskets FROM b x
       JOIN b y ON x.order_id = y.order_id AND x.category_id < y.category_id
       JOIN b z ON z.order_id = x.order_id AND y.category_id < z.category_id
       GROUP BY x.category_id, y.category_id, z.category_id),
s AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT categories, CAST(len(categories) AS INTEGER) AS size, CAST(baskets AS BIGINT) AS baskets, baskets / n.n AS support
FROM s CROSS JOIN n WHERE baskets >= 0.02 * n.n"""
