"""Listing history across crawl runs: repricing of the same listing.

The same portal id recurs across runs, sometimes with a new rent. Captures
are first reduced to one row per (id, currency, run) with a map-side
partial aggregate, so an id repeated many times within runs reaches the
shuffle as one row per run; the per-id window then orders at most one row
per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def listing_lifetime(snapshot: DataFrame) -> DataFrame:
    """First and last capture of each listing id, the runs it appears in and the days between.

    Rows without an id, or with an empty one, belong to no listing.
    """
    days = F.timestamp_diff("MICROSECOND", F.col("first_capture"), F.col("last_capture")) / F.lit(86_400e6)
    return (snapshot.where("id != ''").groupBy("id")
            .agg(F.min("fecha_scrape").alias("first_capture"), F.max("fecha_scrape").alias("last_capture"),
                 F.count_distinct("region", "run_id").alias("n_runs"))
            .withColumn("days_published", days))


def price_changes(snapshot: DataFrame) -> DataFrame:
    """Each capture of a listing whose rent differs from its previous capture.

    A capture is a listing id in one run, with one currency; its rent is the
    lowest printed rent of that id in the run. Captures are ordered by the
    run's capture stamp, then run id and region. Rows without an id or a
    rent are left out.
    """
    captures = (snapshot.where(F.col("id").isNotNull() & F.col("precio").isNotNull())
                .groupBy("id", "moneda", "region", "run_id", "fecha_scrape")
                .agg(F.min("precio").alias("precio")))
    order = Window.partitionBy("id", "moneda").orderBy("fecha_scrape", "run_id", "region")
    return (captures
            .withColumn("previous_run_id", F.lag("run_id").over(order))
            .withColumn("previous_region", F.lag("region").over(order))
            .withColumn("previous_precio", F.lag("precio").over(order))
            .where(F.col("previous_precio").isNotNull()
                   & (F.col("precio") != F.col("previous_precio")))
            .select("id", "moneda", "region", "run_id", "fecha_scrape", "previous_region",
                    "previous_run_id", "previous_precio", "precio",
                    (F.col("precio") - F.col("previous_precio")).alias("change")))


RUN = ["region", "run_id"]


def _run_order(*keys: str) -> Window:
    """A region's runs by capture time, then run id."""
    return Window.partitionBy("region", *keys).orderBy("captured_at", "run_id")


def run_turnover(snapshot: DataFrame) -> DataFrame:
    """How many listings each run of a region shows, and how many are new, back again or gone."""
    runs = (snapshot.groupBy(*RUN).agg(F.max("fecha_scrape").alias("captured_at"))
            .withColumn("run_no", F.row_number().over(_run_order())))
    before = F.lag("run_no").over(Window.partitionBy("region", "id").orderBy("run_no"))
    seen = (snapshot.where("id != ''").select(*RUN, "id").distinct().join(runs, RUN)
            .withColumn("before", before).groupBy(*RUN)
            .agg(F.count("*").alias("n_ids"), F.count_if(F.col("before").isNull()).alias("n_new"),
                 F.count_if(F.col("before") < F.col("run_no") - 1).alias("n_returned")))
    counted = runs.join(seen, RUN, "left").fillna(0, ["n_ids", "n_new", "n_returned"])
    gone = F.lag("n_ids", 1, 0).over(_run_order()) + F.col("n_new") + F.col("n_returned") - F.col("n_ids")
    return counted.select(*RUN, "captured_at", "n_ids", "n_new", "n_returned", gone.alias("n_gone"))


def extraction_drift(snapshot: DataFrame) -> DataFrame:
    """How often each run filled each field, and the change from the region's run before."""
    fields = [f for f in snapshot.schema if f.name not in (*RUN, "fecha_scrape")]
    empty = {"string": F.lit(""), "double": F.lit(float("nan"))}
    runs = snapshot.groupBy(*RUN).agg(
        F.max("fecha_scrape").alias("captured_at"), F.count("*").alias("n_rows"),
        *[F.count(F.nullif(F.col(f.name), empty[t]) if (t := f.dataType.typeName()) in empty else f.name).alias(f.name)
          for f in fields])
    rates = (runs.select(*RUN, "captured_at", "n_rows", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.col(f.name).alias("n_filled")) for f in fields])))
        .withColumn("fill_rate", F.col("n_filled") / F.col("n_rows")))
    return rates.select(*RUN, "field", "n_rows", "n_filled", "fill_rate",
                        (F.col("fill_rate") - F.lag("fill_rate").over(_run_order("field"))).alias("change"))
