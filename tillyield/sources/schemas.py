"""Declared schemas of the raw till and master-data exports.

Readers always pass these schemas, so a file whose columns drift fails at
the scan instead of yielding silently mistyped money or dates.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIM_CATEGORY = _schema(
    ("category_id", LongType()),
    ("category_name", StringType()),
    ("department", StringType()),
)

DIM_PRODUCT = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category_id", LongType()),
    ("list_price", MONEY),
)

DIM_STORE = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("region_name", StringType()),
    ("city", StringType()),
    ("open_date", DateType()),
)

DIM_DATE = _schema(
    ("cal_date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day_of_month", IntegerType()),
    ("weekday", IntegerType()),
    ("is_holiday", BooleanType()),
    ("holiday_name", StringType()),
)

DIM_MEMBER = _schema(
    ("member_id", LongType()),
    ("member_name", StringType()),
    ("join_date", DateType()),
    ("member_level", StringType()),
    ("home_store_id", LongType()),
)

FCT_ORDER = _schema(
    ("order_id", LongType()),
    ("store_id", LongType()),
    ("member_id", LongType()),
    ("order_ts", TimestampNTZType()),
    ("uploaded_at", TimestampNTZType()),
    ("channel", StringType()),
)

FCT_ORDER_LINE = _schema(
    ("order_id", LongType()),
    ("line_no", IntegerType()),
    ("product_id", LongType()),
    ("quantity", QUANTITY),
    ("list_amount", MONEY),
    ("promo_discount", MONEY),
    ("member_discount", MONEY),
)

RAW_SCHEMAS = {
    "dim_category": DIM_CATEGORY,
    "dim_product": DIM_PRODUCT,
    "dim_store": DIM_STORE,
    "dim_date": DIM_DATE,
    "dim_member": DIM_MEMBER,
    "fct_order": FCT_ORDER,
    "fct_order_line": FCT_ORDER_LINE,
}
