"""From stored pages to typed snapshot rows.

Pages are parsed where they are read (``mapInArrow``), before any shuffle,
so page HTML never crosses the network: every usable attempt of a page is
parsed, and the latest attempt is chosen afterwards among the parsed rows.
Each parsed page also emits one marker row, so that a latest attempt
without cards still wins over an older attempt with cards.

The parsed cards are then hash-partitioned once by run (region, run_id).
Choosing attempts (per page), finding repeated ids (per run and id) and the
early stop (per run, in page order) all reuse that one partitioning. A run
is bounded by the region's page cap, so no task holds more than a few runs'
worth of cards.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rentscope import profile as P
from rentscope.functions import cards as parser
from rentscope.functions import fields
from rentscope.functions.text import col
from rentscope.schemas import CARD_COLUMNS, PARSED_CARDS
from rentscope.sources import pages as pagesrc

RUN = ["region", "run_id"]
CARD_ORDER = ["page_no", "card_pos"]


def parse_pages(usable: DataFrame) -> DataFrame:
    """Card rows and page marker rows of every usable stored attempt."""
    arrow_schema = to_arrow_schema(PARSED_CARDS)
    # Ship the parser with the task, so executors need no installed package.
    cloudpickle.register_pickle_by_value(parser)

    def parse(batches):
        return parser.parse_batches(batches, arrow_schema)

    return (usable.select(*parser.PAGE_COLUMNS, "html")
            .mapInArrow(parse, PARSED_CARDS))


def latest_attempt_cards(parsed: DataFrame) -> DataFrame:
    """Rows of the latest usable attempt of each page, runs co-partitioned.

    Keeps the marker rows and a ``run_started`` column (earliest fetch among
    the run's chosen pages), which the snapshot uses as its capture stamp.
    """
    by_run = parsed.repartition(*RUN)
    attempt = F.struct(F.col("fetched_at"), F.col("page_id"))
    page = Window.partitionBy(*pagesrc.PAGE)
    chosen = (by_run.withColumn("_latest", F.max(attempt).over(page))
              .where(attempt == F.col("_latest")).drop("_latest"))
    return chosen.withColumn("run_started", F.min("fetched_at").over(Window.partitionBy(*RUN)))


def cards_of(chosen: DataFrame) -> DataFrame:
    return chosen.where(F.col("card_pos").isNotNull())


def extract_cards(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per listing card of each page's latest usable attempt."""
    parsed = parse_pages(pagesrc.usable_pages(pages, regions))
    return cards_of(latest_attempt_cards(parsed)).select(*CARD_COLUMNS)


def mark_repeats(cards: DataFrame, stop_after: int = P.DEFAULT.repeat_run_stop,
                 with_ads: bool = False) -> DataFrame:
    """Flags for anchored cards: ``_repeat`` (id seen earlier in the run) and
    ``_stopped`` (at or after the card where the run of consecutive repeats
    reaches ``stop_after``).

    Ids compare as exact text with NULL as one value. Cards without an anchor
    neither count nor reset the run: every window is also partitioned by
    ``has_anchor``, so anchored cards are consecutive within their partition.
    With ``with_ads`` the cards without an anchor are kept (their flags mean
    nothing), so that one pass can also count them.
    """
    rows = cards if with_ads else cards.where(F.col("has_anchor"))
    by_id = Window.partitionBy(*RUN, "has_anchor", "id").orderBy(*CARD_ORDER)
    ordered = Window.partitionBy(*RUN, "has_anchor").orderBy(*CARD_ORDER)
    last_n = ordered.rowsBetween(-(stop_after - 1), Window.currentRow)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows
            .withColumn("_repeat", (F.row_number().over(by_id) > 1).cast("int"))
            .withColumn("_hit", (F.sum("_repeat").over(last_n) >= stop_after).cast("int"))
            .withColumn("_stopped", F.max("_hit").over(so_far) > 0)
            .drop("_hit"))


def cut_at_repeat_run(cards: DataFrame, stop_after: int = P.DEFAULT.repeat_run_stop
                      ) -> DataFrame:
    """Drop each run's cards from the fifth consecutive already-seen id on."""
    return (mark_repeats(cards, stop_after).where(~F.col("_stopped"))
            .select(*CARD_COLUMNS))


def first_seen_ids(cards: DataFrame) -> DataFrame:
    """Keep the first card of each id within a run."""
    by_id = Window.partitionBy(*RUN, "id").orderBy(*CARD_ORDER)
    return (cards.where(F.col("has_anchor"))
            .withColumn("_rn", F.row_number().over(by_id))
            .where(F.col("_rn") == 1).select(*CARD_COLUMNS))


def kept_card_flags(cards: DataFrame, regions: DataFrame,
                    stop_after: int = P.DEFAULT.repeat_run_stop, with_ads: bool = False
                    ) -> DataFrame:
    """Anchored cards with ``_kept`` (the region's repeat rule keeps it) and
    ``_stopped`` (the early stop dropped it).

    Where the region drops repeats, a card is kept when it is before the
    early stop and is the first card of its id; the first card of an id is
    never after a later one, so this equals the cut followed by first-seen.
    Cards without an anchor (kept only ``with_ads``) are never kept.
    """
    flags = regions.select("region", "dedup_ids")
    marked = mark_repeats(cards, stop_after, with_ads).join(flags, "region", "left")
    dedup = F.coalesce(F.col("dedup_ids"), F.lit(False))
    anchored = F.col("has_anchor")
    return marked.withColumns({
        "_stopped": anchored & dedup & F.col("_stopped"),
        "_kept": anchored & (~dedup | (~F.col("_stopped") & (F.col("_repeat") == 0))),
    }).drop("dedup_ids")


def dedupe_run_cards(cards: DataFrame, regions: DataFrame,
                     stop_after: int = P.DEFAULT.repeat_run_stop) -> DataFrame:
    """Each region's repeat handling: early stop and first-seen ids where
    enabled, every anchored card where not."""
    return (kept_card_flags(cards, regions, stop_after).where(F.col("_kept"))
            .select(*CARD_COLUMNS))


def anomaly_rules() -> tuple:
    """(reason, condition) for card fields the crawler could not have typed."""
    return (
        ("no_href", F.col("href").isNull()),
        ("no_address", F.col("address").isNull()),
        ("no_title", F.col("title").isNull()),
        ("no_location", F.col("location_text").isNull()),
        ("bad_expenses", F.col("expenses_text").isNotNull()
         & ~fields.expenses_text_value("expenses_text").rlike("^[0-9]+$")),
        ("bad_bedrooms", F.col("bedrooms_text").isNotNull()
         & fields.bedrooms_is_fractional("bedrooms_text")),
    )


def card_anomalies(kept: DataFrame) -> DataFrame:
    """One row per (kept card, reason) for cards the original extraction
    could not have typed; the job itself keeps them with NULL fields."""
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in anomaly_rules()]),
                       lambda r: r.isNotNull())
    return (kept.select("region", "run_id", "page_no", "card_pos", "id",
                        F.explode(reasons).alias("reason")))


def typed_fields(prefix_len: int = P.DEFAULT.location_prefix_len) -> dict:
    barrio, sub_barrio = fields.split_location(col("location_text"), prefix_len)
    return {
        "precio": fields.price_value("price_text"),
        "moneda": F.col("currency"),
        "expensas": fields.expenses_value("expenses_text"),
        "superficie": fields.area_value("area_text"),
        "dormitorios": fields.bedrooms_value("bedrooms_text"),
        "ambientes": fields.rooms_from_title("title"),
        "barrio": barrio,
        "sub_barrio": sub_barrio,
    }


def type_card_fields(cards: DataFrame) -> DataFrame:
    """Typed price, currency, expenses, area, bedrooms, rooms and places."""
    t = typed_fields()
    return cards.where(F.col("has_anchor")).select(
        "region", "run_id", "page_no", "card_pos",
        *[t[c].alias(c) for c in ("precio", "moneda", "expensas", "superficie", "dormitorios",
                                  "ambientes", "barrio", "sub_barrio")])


def preview_snapshots(kept: DataFrame, first: int = 10, last: int = 5) -> DataFrame:
    """The first and last kept cards of each run, raw text beside typed values."""
    t, place = typed_fields(), [F.col("page_no"), F.col("card_pos")]
    run = Window.partitionBy(*RUN)
    typed = kept.select(*RUN, "page_no", "card_pos", "id", "area_text", "bedrooms_text",
                        *[t[c].alias(c) for c in ("precio", "superficie", "dormitorios", "ambientes")])
    parts = [typed.withColumn("_place", F.row_number().over(run.orderBy(*order))).where(F.col("_place") <= n)
             .withColumn("part", F.lit(part))
             for part, n, order in (("first", first, place), ("last", last, [c.desc() for c in place]))]
    return parts[0].union(parts[1]).select(*RUN, "part", *[c for c in typed.columns if c not in RUN])


def rooms_from_title(cards: DataFrame) -> DataFrame:
    return cards.where(F.col("has_anchor")).select(
        "region", "run_id", "page_no", "card_pos", "title",
        fields.rooms_from_title("title").alias("ambientes"))


def split_location(cards: DataFrame) -> DataFrame:
    barrio, sub_barrio = fields.split_location(col("location_text"))
    return cards.where(F.col("has_anchor")).select(
        "region", "run_id", "page_no", "card_pos", "location_text",
        barrio.alias("barrio"), sub_barrio.alias("sub_barrio"))


SNAPSHOT_ORDER = ["id", "link", "direccion", "titulo", "barrio", "sub_barrio", "precio",
                  "moneda", "expensas", "superficie", "dormitorios", "ambientes",
                  "fecha_scrape", "region", "run_id"]


def assemble_snapshot(kept: DataFrame) -> DataFrame:
    """Snapshot rows in file column order from kept cards with page columns.

    ``link`` is the page's host followed by the card's href; ``fecha_scrape``
    is one stamp per run, the earliest fetch among its chosen pages.
    """
    t = typed_fields()
    host = F.try_parse_url(F.col("url"), F.lit("HOST"))
    return kept.select(
        F.col("id"),
        F.concat(host, F.col("href")).alias("link"),
        F.col("address").alias("direccion"),
        F.col("title").alias("titulo"),
        *[t[c].alias(c) for c in ("barrio", "sub_barrio", "precio", "moneda", "expensas",
                                  "superficie", "dormitorios", "ambientes")],
        F.col("run_started").alias("fecha_scrape"),
        "region", "run_id",
    ).select(*SNAPSHOT_ORDER)


def snapshot_from_parsed(parsed: DataFrame, regions: DataFrame) -> DataFrame:
    """Snapshot rows from parsed page rows (cards and page markers)."""
    chosen = cards_of(latest_attempt_cards(parsed))
    kept = kept_card_flags(chosen, regions).where(F.col("_kept"))
    return assemble_snapshot(kept)


def pages_to_snapshot(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Typed snapshot rows, one per kept card of every region and run."""
    return snapshot_from_parsed(parse_pages(pagesrc.usable_pages(pages, regions)), regions)
