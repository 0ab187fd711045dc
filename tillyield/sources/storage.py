"""Where jobs write the tables they build.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (falling back to the warehouse folder), one fresh
sub-folder per run, so a rerun never overwrites files another reader may
still be using and nothing has to be deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name``."""
    return f"{shared_root(spark)}/tillyield/{name}/{uuid.uuid4().hex}"


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when ``key`` is NULL or repeats; one aggregate row reaches the driver."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
    ).first()
    if row["nulls"]:
        raise ValueError(f"{table}: {row['nulls']} rows with NULL {key}")
    if row["rows"] != row["keys"]:
        raise ValueError(f"{table}: {row['rows'] - row['keys']} repeated {key} values")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session's SparkContext.

    Uses the context's folder when set, else the ``spark.checkpoint.dir``
    setting; a job that needs a checkpoint fails clearly when neither is
    configured rather than writing to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()
