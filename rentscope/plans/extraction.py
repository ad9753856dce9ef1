"""Jobs over stored pages: usable pages, coverage, cards and snapshots.

Each ``*_table`` function takes a Spark session and the folder holding the
input tables (``listing_pages``, ``search_regions``, ``listing_snapshots``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import cards as K
from rentscope.operators import history
from rentscope.plans.outputs import job_output
from rentscope.sources import pages as Pg
from rentscope.sources import snapshots as Sn
from rentscope.sources import tables as Tb
from rentscope.sources.sinks import materialize, publish

RUN = ["region", "run_id"]


def _inputs(spark: SparkSession, data_dir: str):
    return Tb.read_listing_pages(spark, data_dir), Tb.read_search_regions(spark, data_dir)


def scan_pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pg.scan_pages(*_inputs(spark, data_dir))


def page_manifest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pg.page_manifest(*_inputs(spark, data_dir))


def extract_cards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.extract_cards(*_inputs(spark, data_dir))


def cut_at_repeat_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.cut_at_repeat_run(extract_cards_table(spark, data_dir))


def first_seen_ids_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.first_seen_ids(extract_cards_table(spark, data_dir))


def dedupe_run_cards_table(spark: SparkSession, data_dir: str) -> DataFrame:
    pages, regions = _inputs(spark, data_dir)
    return K.dedupe_run_cards(K.extract_cards(pages, regions), regions)


def card_anomalies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.card_anomalies(dedupe_run_cards_table(spark, data_dir))


def preview_snapshots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A look at each run's extraction; the pages are parsed once for both ends of the runs."""
    return K.preview_snapshots(materialize(dedupe_run_cards_table(spark, data_dir)))


def type_card_fields_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.type_card_fields(extract_cards_table(spark, data_dir))


def rooms_from_title_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.rooms_from_title(extract_cards_table(spark, data_dir))


def split_location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.split_location(extract_cards_table(spark, data_dir))


def snapshot_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot rows as a lazy plan, without writing them."""
    return K.pages_to_snapshot(*_inputs(spark, data_dir))


def publish_snapshot(spark: SparkSession, data_dir: str, out: str) -> str:
    """Write the snapshot of all stored pages as a new version at ``out``; return the version's folder.

    A version holds the runs of its input only, so a run that has lost its
    cards since the last version has no file in this one.
    """
    return publish(spark, out, lambda folder: Sn.write_snapshot(snapshot_view(spark, data_dir), folder))


def pages_to_snapshot_job(spark: SparkSession, data_dir: str, out: str | None = None
                          ) -> DataFrame:
    """Extract and write the snapshot per region and run; return it as read back."""
    folder = publish_snapshot(spark, data_dir, out or job_output(spark, "snapshots", data_dir))
    return Sn.read_snapshots(spark, folder).select(*K.SNAPSHOT_ORDER)


def write_snapshot_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write one headed CSV per run and list the files written."""
    folder = publish_snapshot(spark, data_dir, out or job_output(spark, "snapshot_files", data_dir))
    return Sn.written_files(spark, folder).select(*RUN, "n_rows", "file_name")


def snapshot_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.snapshot_counts(Tb.read_listing_snapshots(spark, data_dir))


def approx_distinct_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.approx_distinct_listings(Tb.read_listing_snapshots(spark, data_dir))


def price_changes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repricing of listings across the stored snapshot runs."""
    return history.price_changes(Tb.read_listing_snapshots(spark, data_dir))


def listing_lifetime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each listing stayed published, over the stored snapshot runs."""
    return history.listing_lifetime(Tb.read_listing_snapshots(spark, data_dir))


def run_turnover_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply of each region from run to run."""
    return history.run_turnover(Tb.read_listing_snapshots(spark, data_dir))


def extraction_drift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rates of the extracted fields from run to run."""
    return history.extraction_drift(Tb.read_listing_snapshots(spark, data_dir))


def snapshots_to_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sn.snapshots_to_staging(Tb.read_listing_snapshots(spark, data_dir))


def crawl_run_report(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """One health line per crawl run of a configured region."""
    stored = (Pg.with_region_config(pages.select(*Pg.PAGE_META), regions)
              .groupBy(*RUN).agg(F.count(F.lit(1)).alias("pages_stored")))
    usable = Pg.scan_pages(pages.select(*Pg.PAGE_META, F.lit(None).cast("string").alias("html")),
                           regions).groupBy(*RUN).agg(F.count(F.lit(1)).alias("pages_usable"))
    failed = (Pg.page_manifest(pages, regions).where(F.col("is_missing"))
              .groupBy(*RUN).agg(F.count(F.lit(1)).alias("pages_failed")))
    # One pass over the parsed cards counts cards, ads and kept cards.
    cards = (K.kept_card_flags(K.extract_cards(pages, regions), regions, with_ads=True)
             .groupBy(*RUN)
             .agg(F.count_if(F.col("has_anchor")).alias("cards"),
                  F.count_if(~F.col("has_anchor")).alias("ads"),
                  F.count_if(F.col("_kept")).alias("cards_kept"),
                  F.max(F.col("_stopped").cast("int")).alias("_stopped")))
    out = stored
    for t in (usable, failed, cards):
        out = out.join(t, RUN, "left")
    counts = ["pages_usable", "pages_failed", "cards", "ads", "cards_kept"]
    return out.select(*RUN, "pages_stored",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                      F.coalesce(F.col("_stopped") > 0, F.lit(False)).alias("stopped_early"))


def crawl_run_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_run_report(*_inputs(spark, data_dir))


# DuckDB statements of the page and snapshot queries, over the input tables
# registered as views under their names; used to test the jobs above.

SCAN_PAGES_SQL = """
SELECT p.page_id, p.region, p.run_id, p.page_no, p.url, p.status, p.fetched_at, p.html
FROM listing_pages p JOIN search_regions r ON p.region = r.region
WHERE p.page_no BETWEEN 1 AND r.max_pages AND p.status BETWEEN 200 AND 399
QUALIFY row_number() OVER (PARTITION BY p.region, p.run_id, p.page_no
                           ORDER BY p.fetched_at DESC, p.page_id DESC) = 1
"""

PAGE_MANIFEST_SQL = """
WITH stored AS (
    SELECT p.region, p.run_id, p.page_no, r.slug, r.max_pages,
           p.page_no BETWEEN 1 AND r.max_pages AND p.status BETWEEN 200 AND 399 AS usable
    FROM listing_pages p JOIN search_regions r ON p.region = r.region
),
runs AS (
    SELECT region, run_id, slug, least(max(max_pages), max(page_no)) AS last_page
    FROM stored GROUP BY region, run_id, slug
),
expected AS (
    SELECT region, run_id, slug, CAST(g.page_no AS INTEGER) AS page_no
    FROM runs, LATERAL (SELECT unnest(generate_series(1, last_page)) AS page_no) g
    WHERE last_page >= 1
),
per_page AS (
    SELECT region, run_id, page_no, count(*) AS attempts, bool_or(coalesce(usable, false)) AS has_usable
    FROM stored GROUP BY region, run_id, page_no
)
SELECT e.region, e.run_id, e.page_no,
       'https://portal.example/departamento-alquiler-localidad-' || e.slug
           || '-orden-masnuevos-pagina-' || CAST(e.page_no AS VARCHAR) AS url,
       CAST(coalesce(s.attempts, 0) AS BIGINT) AS attempts,
       NOT coalesce(s.has_usable, false) AS is_missing
FROM expected e LEFT JOIN per_page s
    ON e.region = s.region AND e.run_id = s.run_id AND e.page_no = s.page_no
"""

SNAPSHOT_COUNTS_SQL = """
SELECT region, run_id, count(*) AS n FROM listing_snapshots GROUP BY region, run_id
"""

SNAPSHOT_STAGING_CTE = """
snapshot_staging AS (
    SELECT CASE WHEN regexp_full_match(nullif(id, ''), '[0-9]+')
                THEN TRY_CAST(id AS BIGINT) END AS id,
           nullif(link, '') AS link,
           nullif(direccion, '') AS address,
           nullif(titulo, '') AS title,
           CASE WHEN nullif(barrio, '') IS NOT NULL AND nullif(sub_barrio, '') IS NULL
                THEN 'Capital Federal' ELSE nullif(barrio, '') END AS district,
           CASE WHEN nullif(barrio, '') IS NOT NULL AND nullif(sub_barrio, '') IS NULL
                THEN nullif(barrio, '') ELSE nullif(sub_barrio, '') END AS neighborhood,
           precio AS price, nullif(moneda, '') AS currency, expensas AS expenses,
           superficie AS surface_m2, dormitorios AS bedrooms, ambientes AS rooms
    FROM listing_snapshots
)"""

SNAPSHOTS_TO_STAGING_SQL = "WITH" + SNAPSHOT_STAGING_CTE + "\nSELECT * FROM snapshot_staging"
