"""The page-to-snapshot job on the stored pages agrees with a sequential Python
statement of the crawler's rules (attempt choice, repeat rules, field typing)."""

import os
import re

import pyarrow.parquet as pq
import pytest

from rentscope.functions.cards import parse_page
from rentscope.plans import extraction

WORDS = {"uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7,
         "ocho": 8, "nueve": 9, "diez": 10}


def _digits(s):
    return int(s) if s is not None and re.fullmatch(r"[0-9]+", s) else None


def _price(t):
    if t is None:
        return None
    parts = t.replace("$", "").replace(".", "").replace("USD", "").split()
    return _digits(parts[0].replace(",", "")) if parts else None


def _expenses(t):
    if t is None:
        return None
    return _digits(t.split("\n")[0].split("$")[-1].replace(".", "").strip())


def _area(t):
    if t is None:
        return None
    s = t.split(" ")[0].replace(",", ".")
    return float(s) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", s) else None


def _rooms(title):
    if title is None:
        return None
    t = title.lower()
    value = None
    m = re.search(r"([0-9]+)\s*amb", t)
    if m:
        value = int(m.group(1))
    else:
        w = re.search(r"(" + "|".join(WORDS) + r")(\s*)amb", t)
        if w and w.group(2):
            value = WORDS[w.group(1)]
    if value is None and "monoambiente" in t:
        value = 1
    return value


def _place(loc):
    if loc is None:
        return (None, None)
    parts = loc[28:].split(", ")
    return (parts[0], None) if parts[-1] == "Capital Federal" else (parts[-1], parts[0])


def model(data_dir):
    regions = {r["region"]: r for r in pq.read_table(
        os.path.join(data_dir, "search_regions.parquet")).to_pylist()}
    pages = pq.read_table(os.path.join(data_dir, "listing_pages.parquet")).to_pylist()
    best = {}
    for p in pages:
        reg = regions.get(p["region"])
        if reg is None or not (1 <= p["page_no"] <= reg["max_pages"]) \
                or not (200 <= p["status"] <= 399):
            continue
        key = (p["region"], p["run_id"], p["page_no"])
        if key not in best or (p["fetched_at"], p["page_id"]) > (best[key]["fetched_at"],
                                                                 best[key]["page_id"]):
            best[key] = p
    runs = {}
    for (region, run, page_no), p in best.items():
        runs.setdefault((region, run), []).append((page_no, p))
    out = []
    for (region, run), plist in runs.items():
        seen, streak, dedup = set(), 0, regions[region]["dedup_ids"]
        stopped = False
        for page_no, p in sorted(plist, key=lambda x: x[0]):
            if stopped:
                break
            host = re.match(r"^[a-z]+://([^/]+)", p["url"]).group(1)
            for c in parse_page(p["html"]):
                if not c["has_anchor"]:
                    continue
                if dedup:
                    if c["id"] in seen:
                        streak += 1
                        if streak >= 5:
                            stopped = True
                            break
                        continue
                    streak = 0
                    seen.add(c["id"])
                barrio, sub = _place(c["location_text"])
                out.append((c["id"], None if c["href"] is None else host + c["href"],
                            c["address"], c["title"], barrio, sub, _price(c["price_text"]),
                            c["currency"], _expenses(c["expenses_text"]), _area(c["area_text"]),
                            _digits(None if c["bedrooms_text"] is None
                                    else c["bedrooms_text"].split(" ")[0]),
                            _rooms(c["title"]), region, run))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_matches_sequential_model(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    cols = ["id", "link", "direccion", "titulo", "barrio", "sub_barrio", "precio", "moneda",
            "expensas", "superficie", "dormitorios", "ambientes", "region", "run_id"]
    got = sorted((tuple(r) for r in extraction.snapshot_view(spark, data_dir)
                  .select(*cols).collect()), key=repr)
    want = sorted(model(data_dir), key=repr)
    assert len(got) == len(want)
    assert got == want
