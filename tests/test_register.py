"""The streaming register of listings against a plain scan over all captures."""

import datetime
import os
import random
import tempfile

from rentscope.schemas import LISTING_SNAPSHOTS
from rentscope.streaming.register import TIES, stream_listing_register

NAMES = LISTING_SNAPSHOTS.names


def captures(seed=3):
    """Made-up captures of few listings: shared stamps, repeated rows, NULLs, NaN areas and rows without id."""
    draw, start = random.Random(seed), datetime.datetime(2025, 9, 1, 12)
    rows = []
    for _ in range(400):
        run = draw.randrange(12)
        rows.append(dict.fromkeys(NAMES) | {
            "id": draw.choice([None, "", "007", *map(str, range(1, 40))]), "region": draw.choice(["caba", "lanus"]),
            "run_id": f"r{run:02}", "fecha_scrape": start + datetime.timedelta(days=run // 2),
            "link": draw.choice([None, "a", "b"]), "precio": draw.choice([None, 5, 40]),
            "superficie": draw.choice([None, float("nan"), 9.5, 10.0])})
    return rows + rows[:20]


def plain_register(rows):
    newest, best, first = {}, {}, {}

    def rank(r):  # later first, then NULLs first, NaN last
        return (-r["fecha_scrape"].timestamp(), *[(0, 0) if r[c] is None else (2, 0) if r[c] != r[c] else (1, r[c]) for c in TIES])

    for r in rows:
        newest[r["region"]] = max(newest.get(r["region"], r["fecha_scrape"]), r["fecha_scrape"])
        if r["id"]:
            first[r["id"]] = min(first.get(r["id"], r["fecha_scrape"]), r["fecha_scrape"])
            if r["id"] not in best or rank(r) < rank(best[r["id"]]):
                best[r["id"]] = r
    return sorted(str((*[r[c] for c in NAMES], first[i], r["fecha_scrape"] == newest[r["region"]])) for i, r in best.items())


def found(register):
    assert register.columns == [*NAMES, "first_capture", "still_listed"]
    return sorted(str(tuple(r)) for r in register.collect())


def test_register_takes_late_runs_and_resumes(spark):
    folder, rows = tempfile.mkdtemp(prefix="rentscope-register-"), captures()
    landing, out = os.path.join(folder, "landing"), os.path.join(folder, "out")
    random.Random(1).shuffle(rows)  # runs arrive in pieces and in no order
    seen = []
    for part in (rows[:150], rows[150:160], rows[160:]):
        seen += part
        for a in range(0, len(part), 30):
            (spark.createDataFrame([tuple(r[c] for c in NAMES) for r in part[a:a + 30]], LISTING_SNAPSHOTS)
             .coalesce(1).write.mode("append").parquet(landing))
        # Each call is a new start of the job; files come one by one, so that old batches get merged.
        assert found(stream_listing_register(spark, landing, out, max_files=1)) == plain_register(seen)
    assert os.path.isdir(os.path.join(out, "updates-merged"))
    assert found(stream_listing_register(spark, landing, out)) == plain_register(seen)
