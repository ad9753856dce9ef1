"""Fixed schemas of the input tables and of every table the jobs produce."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SEARCH_REGIONS = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("dedup_ids", T.BooleanType()),
    T.StructField("max_pages", T.IntegerType()),
])

LISTING_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

# Snapshot columns in file order; region and run_id name the run.
SNAPSHOT_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("direccion", T.StringType()),
    T.StructField("titulo", T.StringType()),
    T.StructField("barrio", T.StringType()),
    T.StructField("sub_barrio", T.StringType()),
    T.StructField("precio", T.LongType()),
    T.StructField("moneda", T.StringType()),
    T.StructField("expensas", T.LongType()),
    T.StructField("superficie", T.DoubleType()),
    T.StructField("dormitorios", T.IntegerType()),
    T.StructField("ambientes", T.IntegerType()),
    T.StructField("fecha_scrape", T.TimestampNTZType()),
]
SNAPSHOT_FILE = T.StructType(SNAPSHOT_FIELDS)
LISTING_SNAPSHOTS = T.StructType(SNAPSHOT_FIELDS + [
    T.StructField("region", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

STAGING_LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("expenses", T.LongType()),
    T.StructField("surface_m2", T.DoubleType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
])

LISTING_COLUMNS = ["id", "link", "address", "title", "city", "neighborhood", "price",
                   "currency", "expenses", "area_m2", "bedrooms", "rooms"]
CLEAN_COLUMNS = LISTING_COLUMNS + ["state", "comuna"]

LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("expenses", MONEY),
    T.StructField("area_m2", MONEY),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("rooms", T.IntegerType()),
])
CLEAN_LISTINGS = T.StructType(LISTINGS.fields + [
    T.StructField("state", T.StringType()),
    T.StructField("comuna", T.StringType()),
])

CARD_TEXT_COLUMNS = ["id", "href", "address", "title", "location_text", "price_text",
                     "currency", "expenses_text", "area_text", "bedrooms_text"]
CARD_COLUMNS = ["region", "run_id", "page_no", "card_pos", "has_anchor"] + CARD_TEXT_COLUMNS

# One row per card, plus one marker row per parsed page (card_pos NULL), so
# that a page without cards still takes part in choosing a page's attempt.
PARSED_CARDS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("card_pos", T.IntegerType()),
        T.StructField("has_anchor", T.BooleanType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CARD_TEXT_COLUMNS]
)
