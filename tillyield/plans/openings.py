"""What a newly opened store takes from the stores around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.operators.facts import SALES_LINES_SQL
from tillyield.operators.measures import MONEY_SUM
from tillyield.sources.raw import RetailTables

PERIOD_DAYS = 28


def new_store_customer_shift(spark: SparkSession, folder: str, days: int = PERIOD_DAYS) -> DataFrame:
    """Per new store and other store: the members they share, and their revenue before and after the opening.

    Both periods last ``days`` days and must lie in the trading span.  They are
    spelled out day by day, so that every join is on equal keys; receipts are
    folded to one row per member, store and day before any join.
    """
    t = RetailTables(spark, folder)
    opened = F.col("open_date")
    new = t.stores.where(
        (F.date_sub(opened, days) >= F.lit(t.span.start)) & (F.date_add(opened, days - 1) <= F.lit(t.span.end))
    )
    periods = new.select(
        F.col("store_id").alias("new_store_id"),
        F.explode(F.sequence(F.date_sub(opened, days), F.date_add(opened, days - 1))).alias("order_date"),
        opened,
    ).select("new_store_id", "order_date", (F.col("order_date") >= F.col("open_date")).alias("after"))

    def net(chosen: Column) -> Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("net"))), F.lit(0)).cast(MONEY_SUM)

    before, after = ~F.col("after"), F.col("after")
    visits = t.sales.groupBy("member_id", "store_id", "order_date").agg(F.sum("net_revenue").alias("net"))
    stores = visits.groupBy("store_id", "order_date").agg(F.sum("net").alias("net")).join(periods, "order_date")
    totals = stores.groupBy("new_store_id", "store_id").agg(
        net(before).alias("store_before_net_revenue"), net(after).alias("store_after_net_revenue")
    )
    members = visits.where("member_id is not null")
    movers = (
        members.join(periods.where("after"), "order_date")
        .where("store_id = new_store_id")
        .groupBy("new_store_id", "member_id")
        .agg(F.sum("net").alias("new_net"))
    )
    elsewhere = (
        members.join(movers, "member_id")
        .where("store_id != new_store_id")
        .join(periods, ["new_store_id", "order_date"])
        .groupBy("new_store_id", "store_id", "member_id")
        .agg(net(before).alias("before_net"), net(after).alias("after_net"), F.max("new_net").alias("new_net"))
    )
    shared = elsewhere.groupBy("new_store_id", "store_id").agg(
        F.count("*").alias("members"),
        F.sum("before_net").cast(MONEY_SUM).alias("before_net_revenue"),
        F.sum("after_net").cast(MONEY_SUM).alias("after_net_revenue"),
        F.sum("new_net").cast(MONEY_SUM).alias("new_store_net_revenue"),
    )
    return shared.join(totals, ["new_store_id", "store_id"])


NEW_STORE_CUSTOMER_SHIFT_SQL = f"""WITH {SALES_LINES_SQL},
n AS (SELECT store_id AS new_store_id, open_date FROM dim_store WHERE open_date BETWEEN DATE '2025-11-29' AND DATE '2026-05-04'),
m AS (SELECT new_store_id, open_date, member_id, sum(net_revenue) AS new_net FROM n JOIN sales ON store_id = new_store_id
      WHERE member_id IS NOT NULL AND order_date BETWEEN open_date AND open_date + 27 GROUP BY ALL),
e AS (SELECT new_store_id, store_id, s.member_id, any_value(new_net) AS new_net,
             coalesce(sum(net_revenue) FILTER (WHERE order_date < open_date), 0) AS b,
             coalesce(sum(net_revenue) FILTER (WHERE order_date >= open_date), 0) AS a
      FROM m JOIN sales s ON s.member_id = m.member_id AND s.store_id <> new_store_id AND order_date BETWEEN open_date - 28 AND open_date + 27
      GROUP BY new_store_id, store_id, s.member_id),
t AS (SELECT new_store_id, store_id, coalesce(sum(net_revenue) FILTER (WHERE order_date < open_date), 0) AS b,
             coalesce(sum(net_revenue) FILTER (WHERE order_date >= open_date), 0) AS a
      FROM n JOIN sales ON order_date BETWEEN open_date - 28 AND open_date + 27 GROUP BY ALL)
SELECT e.new_store_id, e.store_id, count(*) AS members, CAST(sum(e.b) AS DECIMAL(38,2)) AS before_net_revenue,
       CAST(sum(e.a) AS DECIMAL(38,2)) AS after_net_revenue, CAST(sum(new_net) AS DECIMAL(38,2)) AS new_store_net_revenue,
       CAST(any_value(t.b) AS DECIMAL(38,2)) AS store_before_net_revenue, CAST(any_value(t.a) AS DECIMAL(38,2)) AS store_after_net_revenue
FROM e JOIN t ON t.new_store_id = e.new_store_id AND t.store_id = e.store_id GROUP BY e.new_store_id, e.store_id"""
