"""Repeat handling of a run's card stream against a sequential model of the crawler."""

from hypothesis import given, settings
from hypothesis import strategies as st

from rentscope.operators import cards as K
from rentscope.schemas import CARD_COLUMNS

SCHEMA = ("region string, run_id string, page_no int, card_pos int, has_anchor boolean, "
          + ", ".join(f"{c} string" for c in CARD_COLUMNS[5:]))


def _cards(spark, pages, region="caba", run="r1"):
    """pages: list of pages, each a list of ids (None = no id, '#' = card without anchor)."""
    rows = []
    for p, ids in enumerate(pages, start=1):
        for pos, i in enumerate(ids):
            anchored = i != "#"
            rows.append((region, run, p, pos, anchored, i if anchored else None)
                        + (None,) * (len(CARD_COLUMNS) - 6))
    return spark.createDataFrame(rows, SCHEMA)


def _sequential(pages, stop_after=5, dedup=True):
    """The crawler's loop: skip seen ids, stop at the fifth consecutive repeat."""
    seen, streak, kept = set(), 0, []
    for p, ids in enumerate(pages, start=1):
        for pos, i in enumerate(ids):
            if i == "#":
                continue
            if not dedup:
                kept.append((p, pos))
                continue
            if i in seen:
                streak += 1
                if streak >= stop_after:
                    return kept
                continue
            streak = 0
            seen.add(i)
            kept.append((p, pos))
    return kept


def _kept(df):
    return sorted((r["page_no"], r["card_pos"]) for r in df.collect())


def _regions(spark, dedup=True):
    return spark.createDataFrame([("caba", "capital-federal", dedup, 50)],
                                 "region string, slug string, dedup_ids boolean, max_pages int")


def test_four_repeats_do_not_stop(spark):
    pages = [["a", "b", "a", "a", "a", "a", "c"]]
    out = K.dedupe_run_cards(_cards(spark, pages), _regions(spark))
    assert [r["id"] for r in out.orderBy("card_pos").collect()] == ["a", "b", "c"]


def test_page_breaks_do_not_reset(spark):
    pages = [["a", "b", "a", "b", "a"], ["b", "a", "c"]]
    out = K.dedupe_run_cards(_cards(spark, pages), _regions(spark))
    assert [r["id"] for r in out.orderBy("page_no", "card_pos").collect()] == ["a", "b"]
    keep_all = K.dedupe_run_cards(_cards(spark, pages), _regions(spark, dedup=False))
    assert keep_all.count() == 8


def test_cut_keeps_repeats_before_the_stop(spark):
    pages = [["a", "a", "#", "a", "b", None, None]]
    cut = K.cut_at_repeat_run(_cards(spark, pages))
    assert _kept(cut) == [(1, 0), (1, 1), (1, 3), (1, 4), (1, 5), (1, 6)]
    first = K.first_seen_ids(_cards(spark, pages))
    assert _kept(first) == [(1, 0), (1, 4), (1, 5)]


ids = st.sampled_from(["a", "b", "c", "d", None, "#"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(ids, max_size=8), min_size=1, max_size=4))
def test_window_form_matches_sequential_loop(spark, pages):
    df = _cards(spark, pages)
    assert _kept(K.dedupe_run_cards(df, _regions(spark))) == sorted(_sequential(pages))
    assert (_kept(K.dedupe_run_cards(df, _regions(spark, dedup=False)))
            == sorted(_sequential(pages, dedup=False)))
