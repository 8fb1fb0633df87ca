"""Reading input tables, and storing intermediate tables in the session's shared folder.

A stored table cuts the lineage: when an executor is lost, later steps read
the table again and do not repeat the work before it. Parquet is used and
not ``DataFrame.checkpoint``, which runs its last stage twice and stores
rows uncompressed. Stored tables stay in the checkpoint folder, because the
lazy results returned to the caller read them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from debtcast.session import shared_scratch


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder, through Spark's readers only."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; where a local session leaves it unset, a new temporary folder."""
    try:
        return shared_scratch(spark)
    except ValueError:
        if not spark.sparkContext.master.startswith("local"):
            raise
        return shared_scratch(spark, tempfile.mkdtemp(prefix="corpus-"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and return the stored table."""
    spark = df.sparkSession
    path = f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
