"""Output folders of the jobs that write tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from rentscope.session import output_dir


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, so outputs of different
    inputs never share a folder. Remote addresses count as they are."""
    name = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(name.encode()).hexdigest()[:12]


def job_output(spark: SparkSession, table: str, data_dir: str) -> str:
    return output_dir(spark, dataset_tag(data_dir), table)
