"""The register of listings: one current row per listing while crawl runs arrive.

Runs may arrive in any order, late ones included. The streaming state keeps, per
listing id, its winning capture and its first stamp, and per region its newest stamp;
both are least or greatest values, so neither order nor repeated rows matter. Whether a
listing is still listed depends on its region's newest stamp, which changes with every
run; it is therefore looked up when the register is written, not kept for each listing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas as S
from rentscope.plans.outputs import job_output
from rentscope.sources import tables as Tb
from rentscope.sources.sinks import materialize, publish_table
from rentscope.streaming import jobs as J

#: Captures of equal age are told apart by these columns in turn.
TIES = ["region", "run_id", "link", "direccion", "titulo", "barrio", "sub_barrio", "precio", "moneda", "expensas",
        "superficie", "dormitorios", "ambientes"]
KEY = ["kind", "key"]


def winning_captures(snapshots: DataFrame) -> DataFrame:
    """Per listing the newest capture with the first stamp, and per region the newest stamp.

    Columns: kind ('listing' or 'region'), key, capture, first_capture, newest.
    """
    # The time before a fixed date falls as stamps rise, so the least value is the newest capture.
    age = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") - F.col("fecha_scrape")
    capture = F.struct(age.isNull().alias("undated"), age.alias("age"), *TIES, "fecha_scrape")
    entries = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("key")) for kind, c in (("listing", "id"), ("region", "region"))])
    return (snapshots.select("fecha_scrape", capture.alias("capture"), F.inline(entries)).where("kind = 'region' OR key <> ''")
            .withColumn("capture", F.when(F.col("kind") == "listing", F.col("capture")))
            .groupBy(*KEY).agg(F.min("capture").alias("capture"), F.min("fecha_scrape").alias("first_capture"),
                               F.max("fecha_scrape").alias("newest")))


def register(winners: DataFrame) -> DataFrame:
    """One row per listing: its newest capture as stored, its first stamp and whether its region's newest run shows it."""
    regions = materialize(winners.where("kind = 'region'").select(F.col("key").alias("_region"), F.col("newest").alias("_newest")))
    rows = winners.where("kind = 'listing'").select(F.col("key").alias("id"), "capture.*", "first_capture")
    return (rows.join(regions, rows["region"].eqNullSafe(regions["_region"]), "left")
            .select(*[f.name for f in S.LISTING_SNAPSHOTS], "first_capture",
                    F.coalesce(F.col("fecha_scrape") == F.col("_newest"), F.lit(False)).alias("still_listed")))


def stream_listing_register(spark: SparkSession, snapshots_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Take in the snapshot rows that have arrived, then replace the register table in ``out``."""
    winners = winning_captures(J.read_stream(spark, snapshots_path, S.LISTING_SNAPSHOTS, max_files))
    updates = os.path.join(out, "updates")
    J.run_until_caught_up(winners, out, J.write_updates(updates), "update")
    J.merge_updates(spark, updates, KEY, winners.schema)
    return publish_table(register(J.latest_per_key(spark, updates, KEY, winners.schema)), os.path.join(out, "register"))


def stream_listing_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every listing, kept up to date as crawl runs arrive."""
    return stream_listing_register(spark, Tb.table_path(data_dir, "listing_snapshots"),
                                   job_output(spark, "stream_listing_register", data_dir))
