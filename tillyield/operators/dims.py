"""Clean master-data tables: trimmed names, one spelling per region, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillyield.functions.text import COUPON_MARKER, name_matches, trim_edges


def clean_products(products: DataFrame, categories: DataFrame, keywords=(COUPON_MARKER,)) -> DataFrame:
    """Product master with its category, trimmed names and the non-sale flag."""
    cats = categories.select(
        "category_id", trim_edges("category_name").alias("category_name"), "department"
    )
    return products.join(cats, "category_id", "left").select(
        "product_id",
        trim_edges("product_name").alias("product_name"),
        "category_id",
        "category_name",
        "department",
        "list_price",
        name_matches("product_name", keywords).alias("is_non_sale"),
    )


def clean_stores(stores: DataFrame) -> DataFrame:
    """Store master with trimmed names and the number of stores per region."""
    trimmed = stores.select(
        "store_id",
        trim_edges("store_name").alias("store_name"),
        trim_edges("region_name").alias("region_name"),
        trim_edges("city").alias("city"),
        "open_date",
    )
    return trimmed.withColumn("region_store_count", F.count(F.lit(1)).over(Window.partitionBy("region_name")))


def clean_members(members: DataFrame) -> DataFrame:
    """Member register with trimmed name and level; nothing else changes."""
    return members.select(
        "member_id",
        trim_edges("member_name").alias("member_name"),
        "join_date",
        trim_edges("member_level").alias("member_level"),
        "home_store_id",
    )
