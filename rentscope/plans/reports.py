"""Market report jobs: dashboard tables and the end-to-end runs that write them.

The analysis tables read the clean listings. Jobs that publish the clean
table read it back before computing reports, which cuts the lineage: every
report starts from stored Parquet instead of recomputing the cleaning.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.operators import analytics as A
from rentscope.operators import zones
from rentscope.plans import cleaning as C
from rentscope.plans.extraction import publish_snapshot
from rentscope.plans.outputs import job_output
from rentscope.schemas import CLEAN_COLUMNS
from rentscope.sources import snapshots as Sn
from rentscope.sources import tables as Tb
from rentscope.sources.sinks import materialize, publish, publish_table


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_listings_view(spark, data_dir)


def _stored_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, computed once for reports that read it several times."""
    return materialize(_clean(spark, data_dir))


def price_per_m2_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_per_m2(_clean(spark, data_dir))


def market_kpis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_kpis(_stored_clean(spark, data_dir))


def market_kpis_by_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_kpis_by_state(_stored_clean(spark, data_dir))


def market_kpis_by_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.market_kpis_by_zone(_stored_clean(spark, data_dir))


def approx_market_kpis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_market_kpis(_clean(spark, data_dir))


def median_price_m2_by_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.median_price_m2_by_state(_stored_clean(spark, data_dir))


def state_premium_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.state_premium(A.median_price_m2_by_state(_stored_clean(spark, data_dir)))


def zone_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zone_summary(_stored_clean(spark, data_dir))


def approx_zone_medians_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.zone_summary(_clean(spark, data_dir), approx=True)


def price_size_correlation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_size_correlation(_clean(spark, data_dir))


def price_size_correlation_by_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_size_correlation(_clean(spark, data_dir), ["state"])


def price_size_correlation_by_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_size_correlation(_clean(spark, data_dir), ["state", "zone"])


def price_size_regression_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.price_size_regression(_clean(spark, data_dir))


def scatter_with_fit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.scatter_with_fit(_stored_clean(spark, data_dir))


def preview_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.preview(_clean(spark, data_dir), CLEAN_COLUMNS, 100)


def size_adjusted_rent_by_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.size_adjusted_rent_by_zone(_stored_clean(spark, data_dir))


def bargain_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.bargain_listings(_stored_clean(spark, data_dir))


def monthly_cost_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.monthly_cost_report(_stored_clean(spark, data_dir))


def unmapped_neighborhoods_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.unmapped_neighborhoods(_stored_clean(spark, data_dir))


#: Settings whose influence on the zone figures is compared, each against the first.
PROFILES = {
    "reference": P.DEFAULT,
    "rate_1551": P.Profile(exchange_rate=1551),
    "min_area_20": P.Profile(min_area_m2=20),
    "more_comunas": P.Profile(comunas=(*P.COMUNAS, ("Comuna 13", ("Nuñez",)), ("Comuna 2", ("Barrio Norte",)),
                                       ("Comuna 1", ("Monserrat",)))),
    "one_matanza": P.Profile(first_city_rules=((("Partido de La Matanza",), "Ramos Mejia"),)),
}


def compare_profiles_table(spark: SparkSession, data_dir: str, profiles: Mapping[str, P.Profile] | None = None) -> DataFrame:
    """The zone figures under several cleaning profiles, to see how far they depend on rate, thresholds and place rules."""
    clean = C.clean_by_profile(Tb.read_staging_listings(spark, data_dir), profiles or PROFILES)
    # Only what the figures need is stored.
    clean = materialize(clean.select("profile", "state", "city", "comuna", "currency", "price", "area_m2"))
    return A.market_kpis_by(clean, ["profile", "state", "zone"])


def rent_trend_by_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median dollar rent and rent per square metre in each state for each crawl date.

    Each date's captures are cleaned on their own, so a further run changes only its own date.
    """
    snapshots = Tb.read_listing_snapshots(spark, data_dir).withColumn("crawl_date", F.to_date("fecha_scrape"))
    day = ["crawl_date"]
    clean = materialize(C.clean_listings(Sn.snapshots_to_staging(snapshots, day), within=day))
    return A.market_kpis_by(clean, ["crawl_date", "state"]).drop("median_area")


# Jobs that write their tables.

def clean_listings_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean the staging listings and replace the whole clean table."""
    out = out or job_output(spark, "clean_listings", data_dir)
    return publish_table(_clean(spark, data_dir), out)


def publish_listings_job(spark: SparkSession, data_dir: str, out: str | None = None
                         ) -> DataFrame:
    """Write the clean table, replacing earlier contents; return it as read back."""
    out = out or job_output(spark, "published_listings", data_dir)
    return publish_table(_clean(spark, data_dir), out)


def staging_market_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staging listings, write the clean table and the state report."""
    clean = publish_table(_clean(spark, data_dir),
                          job_output(spark, "staging_report/clean_listings", data_dir))
    return publish_table(A.market_kpis_by_state(clean),
                         job_output(spark, "staging_report/market_kpis_by_state", data_dir))


def snapshots_to_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional snapshot rows through staging to the clean table, written."""
    staging = Sn.snapshots_to_staging(Tb.read_listing_snapshots(spark, data_dir))
    return publish_table(C.clean_listings(staging),
                         job_output(spark, "snapshot_clean_listings", data_dir))


def market_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pages to headline figures per state, writing every stage.

    Pages become snapshot CSV files per region and run; the files are read
    back with the fixed schema, mapped to staging, cleaned into the clean
    table and summarised per state.
    """
    snapshot = Sn.read_snapshots(spark, publish_snapshot(spark, data_dir, job_output(spark, "market_report/snapshots", data_dir)))
    clean = publish_table(C.clean_listings(Sn.snapshots_to_staging(snapshot)),
                          job_output(spark, "market_report/clean_listings", data_dir))
    return publish_table(A.market_kpis_by_state(clean),
                         job_output(spark, "market_report/market_kpis_by_state", data_dir))


def dashboard_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the dashboard, from one clean table."""
    by_state = A.median_price_m2_by_state(clean)
    return {
        "market_kpis": A.market_kpis(clean),
        "market_kpis_by_state": A.market_kpis_by_state(clean),
        "market_kpis_by_zone": A.market_kpis_by_zone(clean),
        "median_price_m2_by_state": by_state,
        "state_premium": A.state_premium(by_state),
        "zone_summary": A.zone_summary(clean),
        "price_size_correlation": A.price_size_correlation(clean),
        "price_size_correlation_by_state": A.price_size_correlation(clean, ["state"]),
        "price_size_correlation_by_zone": A.price_size_correlation(clean, ["state", "zone"]),
        "price_size_regression": A.price_size_regression(clean),
        "scatter_with_fit": A.scatter_with_fit(clean),
    }


def dashboard_refresh_job(spark: SparkSession, data_dir: str, parallel_jobs: int = 4
                          ) -> DataFrame:
    """Rebuild the clean table and every dashboard table; list what was written.

    The dashboard tables are small aggregates of the same published clean
    table, so their Spark jobs are submitted from a few threads at once and
    share the cluster instead of running one after another.
    """
    clean = publish_table(_clean(spark, data_dir),
                          job_output(spark, "dashboard/clean_listings", data_dir))

    def publish_item(item):
        name, table = item
        path = publish(spark, job_output(spark, f"dashboard/{name}", data_dir), table.write.parquet)
        back = spark.read.schema(table.schema).parquet(path)
        return back.select(F.lit(name).alias("table_name"), F.lit(path).alias("path"),
                           F.count(F.lit(1)).alias("n_rows"))

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        written = list(pool.map(publish_item, dashboard_tables(clean).items()))
    out = written[0]
    for w in written[1:]:
        out = out.unionByName(w)
    return out


# DuckDB statements of the report tables, as the tail of the cleaning chain
# in clean_listings.sql (which defines dollar_rows and fit_rows).

def _corr_sql(keys: str) -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
SELECT {sel}count(*) AS n,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr(y, x))) END AS r,
       CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE pow(greatest(-1.0, least(1.0, corr(y, x))), 2) END AS r2
FROM fit_rows {group}"""


def _kpi_sql(keys: str) -> str:
    group = f"GROUP BY {keys}" if keys else ""
    sel = f"{keys}, " if keys else ""
    return f"""
SELECT {sel}count(*) AS n_listings, median(CAST(price AS DOUBLE)) AS median_rent,
       median(ratio) AS median_price_m2, median(CAST(area_m2 AS DOUBLE)) AS median_area
FROM dollar_rows {group}"""


MEDIAN_PRICE_M2_BY_STATE_SQL = """
SELECT state, count(*) AS n, median(ratio) AS median_price_m2
FROM dollar_rows WHERE ratio IS NOT NULL GROUP BY state"""

PRICE_SIZE_REGRESSION_SQL = """
SELECT state, count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_intercept(y, x) END AS intercept
FROM fit_rows GROUP BY state"""

REPORT_TAILS_SQL = {
    "clean_listings": "SELECT * FROM clean_listings",
    "publish_listings": "SELECT * FROM clean_listings",
    "price_per_m2": """
SELECT id, state, city, neighborhood, comuna, CAST(price AS DOUBLE) AS price,
       CAST(area_m2 AS DOUBLE) AS area_m2, ratio AS price_m2
FROM dollar_rows WHERE ratio IS NOT NULL""",
    "market_kpis": _kpi_sql(""),
    "market_kpis_by_state": _kpi_sql("state"),
    "staging_market_report": _kpi_sql("state"),
    "market_kpis_by_zone": _kpi_sql("state, zone"),
    "median_price_m2_by_state": MEDIAN_PRICE_M2_BY_STATE_SQL,
    "state_premium": f"""
SELECT max(CASE WHEN state = 'Capital Federal' THEN median_price_m2 END) AS caba_median,
       max(CASE WHEN state = 'Gran Buenos Aires' THEN median_price_m2 END) AS gba_median,
       max(CASE WHEN state = 'Capital Federal' THEN median_price_m2 END)
         / nullif(max(CASE WHEN state = 'Gran Buenos Aires' THEN median_price_m2 END), 0)
         - 1 AS premium
FROM ({MEDIAN_PRICE_M2_BY_STATE_SQL}) m""",
    "zone_summary": """
SELECT state, zone, count(*) AS n_listings,
       count(*) / (SELECT count(*) FROM dollar_rows) AS share,
       median(ratio) AS median_price_m2
FROM dollar_rows GROUP BY state, zone""",
    "price_size_correlation": _corr_sql(""),
    "price_size_correlation_by_state": _corr_sql("state"),
    "price_size_correlation_by_zone": _corr_sql("state, zone"),
    "price_size_regression": PRICE_SIZE_REGRESSION_SQL,
    "scatter_with_fit": f"""
SELECT f.id, f.state, f.x AS area_m2, f.y AS price, g.intercept + g.slope * f.x AS fitted
FROM fit_rows f LEFT JOIN ({PRICE_SIZE_REGRESSION_SQL}) g
    ON f.state IS NOT DISTINCT FROM g.state""",
    "preview_listings": """
SELECT * FROM clean_listings
ORDER BY id NULLS FIRST, link NULLS FIRST, address NULLS FIRST, title NULLS FIRST,
         city NULLS FIRST, neighborhood NULLS FIRST, price NULLS FIRST, currency NULLS FIRST,
         expenses NULLS FIRST, area_m2 NULLS FIRST, bedrooms NULLS FIRST, rooms NULLS FIRST,
         state NULLS FIRST, comuna NULLS FIRST
LIMIT 100""",
}
