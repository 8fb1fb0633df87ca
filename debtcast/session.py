"""Spark session helpers.

Library code never creates a session for the caller; these helpers serve
the command line runner and tests. ``shared_scratch`` resolves the folder a
job may use for lineage cuts and streaming progress: the cluster's
``spark.checkpoint.dir`` when set, otherwise a folder the caller names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "debtcast", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session with adaptive execution, UTC time and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_scratch(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for this job's intermediate output.

    Uses ``spark.checkpoint.dir`` when the session sets it; otherwise sets
    it to ``fallback`` (for local runs and tests) and uses that.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not fallback:
        raise ValueError("spark.checkpoint.dir is not set; pass a shared folder")
    if "://" not in fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


@contextmanager
def few_listing_tasks(spark: SparkSession, most: int = 64) -> Iterator[None]:
    """Tables with very many folders are listed by few tasks within this block.

    Spark starts one task per folder by default, which takes longer than the listing itself.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)
