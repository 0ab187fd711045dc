"""Writing the tables that jobs build."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path``; return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` partitioned by ``column`` to the new folder ``path``; return the written table.

    Rebalancing on the column writes about one file per value; adaptive
    execution splits a value that is too large for one task.
    """
    df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
