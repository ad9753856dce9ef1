"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.rentscope.outputDir"


def build_session(master: str | None = None, app_name: str = "rentscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins from measured sizes (broadcasting only
    what is small at run time), coalesces small shuffle partitions and splits
    skewed ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          .config("spark.sql.execution.arrow.pyspark.enabled", "true")
          .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
          .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Only a local-mode session without one gets a fresh folder of its own,
    since there the driver and executors share one machine.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rentscope-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Where jobs write their tables: the configured output folder, else a
    folder under the configured checkpoint directory, the same for every application."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(
        spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark), "rentscope-tables")
    return os.path.join(root, *parts)
