"""Table sinks: versioned tables and lineage cuts.

A published table is a folder of versions. Each run writes a new version and
adds its name to the ``versions`` list there once all of it is written, so
readers see the old table until then and keep it if the run fails. Old versions
are left for the folder's owner to remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import checkpoint_dir

VERSION = "version string"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version folder of the table at ``path``, make it current and return it."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(f"{path}/{version}")
    spark.createDataFrame([(version,)], VERSION).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{version}"


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the latest complete version of the table published at ``path``."""
    return f"{path}/{spark.read.schema(VERSION).parquet(f'{path}/versions').agg(F.max('version')).first()[0]}"


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the whole table at ``path`` and return it as read back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(publish(spark, path, df.write.parquet))


def materialize(df: DataFrame) -> DataFrame:
    """Store an intermediate that later steps read several times, and return it as read back.

    It becomes a Parquet table in the cluster's checkpoint folder, which survives the
    loss of the executors that computed it. Later steps read only the columns they
    need, and Spark knows its size, so that it broadcasts a small one without shuffling
    what it is joined to.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/intermediate-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
