"""Snapshot files: one headed CSV per crawl run, and their staging layout.

Snapshots are written partitioned by region and run, so a rerun of one run
replaces only that run's folder (dynamic partition overwrite) and readers
prune runs by folder. Rows are hash-partitioned by run before the write, so
each run lands in exactly one file; a run is bounded by its page cap.
Values are quoted so that commas, quotes and line breaks survive, and the
files read back with a fixed schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope import schemas as S
from rentscope.functions.text import digits_to_long, empty_to_null

RUN = ["region", "run_id"]
FILE_COLUMNS = [f.name for f in S.SNAPSHOT_FIELDS]
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Marks an empty unquoted field on read, so that a quoted "" reads back as
# an empty string and an empty field as NULL.
_NULL_ON_READ = "\u0000"


def _csv_options() -> dict:
    return {"header": "true", "quote": '"', "escape": '"',
            "timestampNTZFormat": TIMESTAMP_FORMAT,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """One headed CSV file per (region, run_id); a run without rows writes none.

    Only the runs present in ``snapshot`` are replaced.
    """
    (snapshot.select(*FILE_COLUMNS, *RUN)
     .repartition(*RUN)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .options(**_csv_options())
     .partitionBy(*RUN)
     .csv(path))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """All snapshot files under ``path`` with the fixed snapshot schema."""
    return (spark.read.schema(S.LISTING_SNAPSHOTS)
            .options(**_csv_options())
            .option("multiLine", "true")
            .option("nullValue", _NULL_ON_READ)
            .csv(path)
            .select(*FILE_COLUMNS, *RUN))


def written_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per snapshot file: its run, data line count and file name."""
    return (read_snapshots(spark, path)
            .withColumn("file_name", F.input_file_name())
            .groupBy(*RUN, "file_name")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def snapshot_counts(snapshot: DataFrame) -> DataFrame:
    """Rows captured per (region, run_id), repeats included."""
    return snapshot.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n"))


def approx_distinct_listings(snapshot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct listing ids per region over all runs.

    HyperLogLog++ sketches merge map-side, so a region holding most rows is
    no hotter than any other; relative error is about ``rsd``.
    """
    return snapshot.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd).alias("n_ids"))


def snapshots_to_staging(snapshot: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Snapshot rows in the English staging layout behind the columns ``within``, repeats kept.

    Empty text becomes NULL first. A city barrio is printed as
    'X, Capital Federal', which leaves (X, NULL); it becomes
    (Capital Federal, X) so the capital's hierarchy is restored.
    """
    text = {c: empty_to_null(c) for c in ("id", "link", "direccion", "titulo", "barrio",
                                          "sub_barrio", "moneda")}
    s = snapshot.withColumns(text)
    city_barrio = F.col("barrio").isNotNull() & F.col("sub_barrio").isNull()
    return s.select(
        *within, digits_to_long("id").alias("id"),
        "link",
        F.col("direccion").alias("address"),
        F.col("titulo").alias("title"),
        F.when(city_barrio, F.lit(P.CAPITAL)).otherwise(F.col("barrio")).alias("district"),
        F.when(city_barrio, F.col("barrio")).otherwise(F.col("sub_barrio")).alias("neighborhood"),
        F.col("precio").alias("price"),
        F.col("moneda").alias("currency"),
        F.col("expensas").alias("expenses"),
        F.col("superficie").alias("surface_m2"),
        F.col("dormitorios").alias("bedrooms"),
        F.col("ambientes").alias("rooms"),
    )
