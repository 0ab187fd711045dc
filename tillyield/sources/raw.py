"""Reading the raw exports.

Each table is a Parquet dataset named ``<table>.parquet`` inside one
folder (a single file or a directory of part files), or a CSV one named
``<table>.csv``.  ``RetailTables``
bundles the seven tables of one folder and builds the clean sales fact
from them on demand, so analyses can be written against DataFrames while
callers only name a folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillyield.sources.csv_format import read_options
from tillyield.sources.schemas import RAW_SCHEMAS
from tillyield.span import DEFAULT_SPAN, Selection, TradingSpan


class SourceFolder(str):
    """An export folder that says more than its path.

    Every analysis takes it in place of a plain path.  ``file_format`` is
    ``parquet`` or ``csv``.  ``sales_fact`` names a sales fact written from the
    folder (``plans.loading.write_sales_fact``), which analyses then read instead
    of joining the receipts again.  With a ``selection``, sales lines outside it
    do not exist for the analyses; the master tables stay whole.
    """

    file_format: str
    sales_fact: str | None
    selection: Selection | None

    def __new__(
        cls, path: str, file_format: str = "parquet", sales_fact: str | None = None, selection: Selection | None = None
    ) -> SourceFolder:
        folder = super().__new__(cls, path)
        folder.file_format, folder.sales_fact, folder.selection = file_format, sales_fact, selection
        return folder

    def selecting(self, selection: Selection) -> SourceFolder:
        """The same folder with another selection."""
        return SourceFolder(self, self.file_format, self.sales_fact, selection)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.{getattr(folder, 'file_format', 'parquet')}"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Raises an error when a declared column is missing or renamed, and, in CSV
    files, when a value does not fit its column's type.
    """
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown table {name!r}; expected one of {sorted(RAW_SCHEMAS)}")
    path, schema = table_path(folder, name), RAW_SCHEMAS[name]
    as_csv = path.endswith(".csv")
    options = read_options(schema)
    found = (spark.read.options(**options).csv(path) if as_csv else spark.read.parquet(path)).schema
    if missing := [c for c in schema.names if c not in found.names]:
        raise ValueError(f"{path}: missing columns {missing}")
    if not as_csv:
        return spark.read.schema(schema).parquet(path)
    in_file_order = StructType([schema[c] if c in schema.names else found[c] for c in found.names])
    return spark.read.options(**options).schema(in_file_order).csv(path).select(schema.names)


class RetailTables:
    """The raw tables of one export folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str, span: TradingSpan = DEFAULT_SPAN):
        self.spark = spark
        self.folder = folder
        self.span = span

    def _read(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.folder, name)

    @property
    def categories(self) -> DataFrame:
        return self._read("dim_category")

    @property
    def products(self) -> DataFrame:
        return self._read("dim_product")

    @property
    def stores(self) -> DataFrame:
        return self._read("dim_store")

    @property
    def dates(self) -> DataFrame:
        return self._read("dim_date")

    @property
    def members(self) -> DataFrame:
        return self._read("dim_member")

    @property
    def orders(self) -> DataFrame:
        return self._read("fct_order")

    @property
    def lines(self) -> DataFrame:
        return self._read("fct_order_line")

    @cached_property
    def sales(self) -> DataFrame:
        """The clean line-level sales fact: the written one if the folder names it, else a lazy plan.

        Either way it is partitioned by ``order_id``, so measures fold lines and receipts without another shuffle.
        """
        from tillyield.operators.facts import by_receipt, receipt_partitions, sales_lines, selected_sales

        selection = getattr(self.folder, "selection", None) or Selection()
        if written := getattr(self.folder, "sales_fact", None):
            sales = selected_sales(self.spark.read.parquet(written), selection)
            return by_receipt(sales, receipt_partitions(sales))
        return selected_sales(sales_lines(self.orders, self.lines, self.products, self.stores, self.span), selection)
