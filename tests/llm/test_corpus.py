"""Corpus operators against plain computations on small tables that the tests make up."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AccumulatorParam

import corpus_pipeline
from rentscope.llm import exact, exchange, near
from rentscope.llm.columns import shared_folder
from rentscope.llm.exact import exact_duplicates
from rentscope.llm.leaks import Items, find_leaks, shingle_sets, without_leaks
from rentscope.llm.membership import likely_rows, rows_without_ids
from rentscope.llm.near import near_duplicates
from rentscope.llm.packing import best_fit, pack_documents
from rentscope.llm.passages import remove_repeated_passages
from rentscope.llm.quality import quality_scores
from rentscope.llm.suffixes import remove_repeated_strings
from rentscope.llm.token_files import pack, read_token_files, unpack, write_token_files
from rentscope.llm.tokens import Encoder, vocabulary_path
from rentscope.llm.toxicity import Network, Read, learn_toxicity, toxicity_scores, without_toxic, worst_passages
from rentscope.llm.warc import captures, read_records, write_archives

SCHEMA = "extra string, doc_id long, text string, root string, node int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed=1, n=60):
    """Made-up documents: copies, near copies, shared passages, odd white space, nulls and a long text."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeñß", k=draw.randint(1, 6))) for _ in range(3000)]

    def prose(k):
        return " ".join(draw.choices(words, k=k))

    passage, base = prose(45), prose(150).split()
    texts = [None, None, "", " ", "one", "ONE", "\tone \n", "two words", "Ä ä", "ab " * 400, prose(5000)]
    for i in range(n):
        near = [w if draw.random() > 0.02 else "changed" + str(i) for w in base]
        texts += [prose(draw.randint(1, 80)), f"{prose(20)} {passage}\n{prose(9)}", " ".join(near), " ".join(base).upper()]
    return [(None, i * 3 - 7, t, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, ("no id", None, "a row without an id", None, 1)], SCHEMA).repartition(5)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_rice_code_round_trip():
    prints = np.unique(np.random.default_rng(1).integers(0, 1 << 64, 70_000, dtype=np.uint64))
    for values in (prints, prints[:1], prints[:0]):
        for _, a, b, low in exchange.slices(values, 3):
            width, codes = exchange.encode(values[a:b] - low)
            assert (exchange.decode(b - a, width, codes) == values[a:b] - low).all()


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for _, i, t, *_ in rows:
        groups[lower(t)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert by_id(exact_duplicates(docs)) == want


def near_groups(rows, words):
    """What near_duplicates must find, by comparing every two documents."""
    sets, root = {}, {}
    for _, i, t, *_ in rows:
        w = WORD.findall(lower(t))
        sets[i] = {tuple(w[j:j + words]) for j in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
        root[i] = i
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("words, small, cell", [(2, 4, 8), (2, 256, 4096), (5, 8, 4096)])
def test_near_duplicates(docs, rows, words, small, cell):
    assert by_id(near_duplicates(docs, words=words, small=small, cell=cell)) == near_groups(rows, words)


def templated(n, seed=3):
    """Made-up pages of one template, alike by about 60 to 85 %, of which every tenth has a slightly changed copy."""
    draw = random.Random(seed)
    frame, pages = [f"frame{i}" for i in range(150)], []
    for i in range(n):
        own = [f"own{i}x{j}" for j in range(draw.randint(12, 50))]
        pages.append(frame + own)
        if i % 10 == 0:
            pages.append(frame + own[:-2] + [f"changed{i}"])
    draw.shuffle(pages)
    return [(None, i, " ".join(p), "x", None) for i, p in enumerate(pages)]


def test_near_duplicates_of_one_template_meet_in_bounded_parts(spark, monkeypatch):
    class Longest(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, a, b):
            return max(a, b)

    most, compare = spark.sparkContext.accumulator(0, Longest()), near.confirmed

    def confirmed(sets, *args):
        most.add(len(sets))
        return compare(sets, *args)

    monkeypatch.setattr(near, "confirmed", confirmed)
    rows = templated(400)
    found = by_id(near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(5), words=2, cell=32))
    assert found == near_groups(rows, 2)
    assert 1 < most.value < 100


def test_repeated_passages(docs, rows):
    words = {i: WORD.findall(t or "") for _, i, t, *_ in rows}
    times = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if times[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert by_id(remove_repeated_passages(docs, block_bytes=5000)) == want


def test_repeated_strings(docs, rows):
    seen, want = set(), {}
    for _, i, t, *_ in rows:
        data, gone = (t or "").encode(), set()
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone.update(range(j, j + 100))
            seen.add(data[j:j + 100])
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        want[i] = (len(data), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest())
    assert by_id(remove_repeated_strings(docs, block_bytes=5000)) == want


def test_leaks(spark, docs, rows):
    item = " ".join(rows[10][2].split()[700:730])
    items = spark.createDataFrame([(1, item.upper().replace("Ñ", "ñ").replace("SS", "ß")), (2, "one"), (3, None), (4, "not found in any of these documents")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    assert found == {(rows[10][1], 1), *((rows[i][1], 2) for i in (4, 5, 6))}
    assert without_leaks(docs, items).count() == docs.count() - 4


def test_leaks_of_items_with_few_shingles(rows):
    words = rows[10][2].split()
    text, = shingle_sets([" ".join(words).encode()], [5])
    for length in (5, 6, 7):
        for i in range(0, 1000, length):
            item = shingle_sets([" ".join(words[i:i + length]).encode()], [5])
            assert Items([1], item, [5]).inside(text, 0.8) == [(1, 1.0)]


def test_encoder_gives_the_ids_of_whole_texts():
    odd = ["", " ", "  ", "a  b", " a", "a ", "a \n b", "don't stop. I'll, go", "é, ß. 12, 3.", "a\x1c b\x85 c", "\ta\t b", "日本 語, x"]
    odd += [a + b for a in odd for b in odd]
    encoder = Encoder(vocabulary_path())
    whole = encoder.tokenizer.encode_batch(odd, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(odd)] == [e.ids for e in whole]


def test_token_files(spark, docs, rows):
    for bits in (1, 7, 16, 31):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
        assert (unpack(pack(ids, bits), 1001, bits) == ids).all()
    folder = shared_folder(spark, "test")
    write_token_files(docs, folder)
    tokenizer, start, want = Encoder(vocabulary_path()).tokenizer, 0, {}
    for _, i, t, *_ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        want[i], start = (start, len(ids), np.array(ids, "<u4").tobytes()), start + len(ids)
    assert {i: (*v[:2], bytes(v[2])) for i, v in by_id(read_token_files(spark, folder)).items()} == want


def test_packing(docs, rows):
    pieces = sorted(map(tuple, pack_documents(docs, length=64).collect()))
    tokenizer, at, filled = Encoder(vocabulary_path()).tokenizer, defaultdict(int), defaultdict(list)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for _, i, t, *_ in rows}
    for doc_id, piece, start, length, crc, sequence, offset in pieces:
        assert start == at[doc_id] and (piece == 0 or length == 64)
        assert zlib.crc32(ids[doc_id][start:start + length]) == crc
        at[doc_id] += length
        filled[sequence].append((offset, length))
    assert at == {i: len(x) for i, x in ids.items()}
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_best_fit_keeps_every_capacity():
    sizes = np.random.default_rng(2).integers(1, 100, 500)
    bins, _ = best_fit(sizes, (100, 3, 5000))
    for b in np.unique(bins):
        own = sizes[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and ((own ** 2).sum() <= 5000 or len(own) == 1)


def test_archives(spark):
    pages = [(1, "http://a.example/x y", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "http://b.example", None), (9, "u", ""), (4, "u", "\r\n\r\n")]
    folder = shared_folder(spark, "test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, min_bytes=1)
    rows = captures(read_records(spark, folder)).collect()
    found = {int(r.metadata.fields.split()[1]): r for r in rows}
    assert sorted(found) == [1, 2, 3, 4, 9] and all(r.request for r in rows)
    assert {i: r.response.type for i, r in found.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 9: "response"}
    assert found[1].response.refers_to == found[2].capture_id
    assert {i: bytes(found[i].response.payload).decode() for i in (2, 3, 4, 9)} == {2: "<p>ä</p>", 3: "", 4: "\r\n\r\n", 9: ""}


def test_archives_hold_every_row_of_a_repeated_page(spark):
    pages = [(1, "u", "old"), (1, "u", "new"), (1, "u", "new"), (2, "u", "old"), (0, "u", "new")]
    folder = shared_folder(spark, "test")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = captures(read_records(spark, folder)).collect()
    stored = {r.capture_id: bytes(r.response.payload).decode() for r in rows if r.response.type == "response"}
    assert len({r.capture_id for r in rows}) == 5 and sorted(stored.values()) == ["new", "old"]
    assert sorted((int(r.metadata.fields.split()[1]), "u", stored[r.response.refers_to or r.capture_id]) for r in rows) == sorted(pages)


def test_toxicity_gradients():
    network, texts = Network(), [b"some words to be read here", b"and other words"]
    network.w = {k: v.astype(np.float64) for k, v in network.w.items()}
    read, y = Read(texts), np.array([1.0, 0.0])

    def loss():
        logits = network.forward(network.gates(network.inputs(read)), *read.windows(np.arange(2)))
        return np.mean(np.logaddexp(0, np.where(y > 0, -1, 1) * logits))

    found = network.gradients(read, network.inputs(read), *read.windows(np.arange(2)), y)
    for name, g in found.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        network.w[name][at] += 1e-2
        high = loss()
        network.w[name][at] -= 2e-2
        assert (high - loss()) / 2e-2 == pytest.approx(g[at], rel=0.05, abs=1e-5), name
        network.w[name][at] += 1e-2


def test_toxicity_finds_one_passage_in_a_long_text(spark):
    """The insult and all texts are made up. A third of the toxic texts hold it once among thousands of words."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeilmnorst", k=draw.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(600):
        text, toxic = draw.choices(words, k=3000 if i % 3 == 0 else draw.randint(5, 60)), i % 4 == 0
        if toxic:
            text.insert(draw.randrange(len(text)), "zwugloff")
        rows.append((i, " ".join(text), int(toxic)))
    rows += [(1000, None, 0), (1001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    network = learn_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = worst_passages(table.selectExpr("doc_id", "toxic AS y", "coalesce(text, '') AS text"), network).collect()
    assert len(found) == len(rows) and all(len(r.passage.split()) <= 64 for r in found)
    assert np.mean([(b"zwugloff" in r.passage) == (r.y == 1) for r in found]) == 1
    left = without_toxic(table.withColumn("root", table.text), table.select("doc_id", "toxic"))
    assert left.columns == ["doc_id", "text", "toxic", "root"]
    assert np.mean([r.toxic for r in left.collect()]) < 0.02 and left.where("toxic = 0").count() > 0.98 * 452


@pytest.mark.parametrize("scores, label, least", [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, scores, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = scores(spark.read.parquet(f"{folder}/documents.parquet"), labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r[label] for r in found]) >= least


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    folder = shared_folder(spark, "test")
    write_token_files(docs, folder)
    for found in (exact_duplicates(docs), near_duplicates(docs), remove_repeated_passages(docs), remove_repeated_strings(docs),
                  find_leaks(docs, items), without_leaks(docs, items), pack_documents(docs), read_token_files(spark, folder),
                  quality_scores(docs, labels), toxicity_scores(docs, labels)):
        assert found.collect() == []


def test_rows_without_ids_keeps_columns_and_null_ids(spark, docs):
    left = rows_without_ids(docs, spark.createDataFrame([(-7,), (-4,)], "root long"))
    assert left.columns == docs.columns and left.count() == docs.count() - 2
    assert left.where("doc_id IS NULL").count() == 1


def test_pipeline(spark, data_root):
    assert [n for n, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "near_dedup", "decontamination", "packing"]
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.count() > 0 and packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048


def test_fingerprints_of_a_task_keep_none_of_its_texts(monkeypatch):
    monkeypatch.setattr(exact, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    size, held, schema = 1 << 20, [], pa.schema({"doc_id": pa.int64(), "text": pa.string()})

    def read():
        for i in range(20):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema) as out:
                out.write_batch(pa.RecordBatch.from_arrays([pa.array([i]), pa.array(["x" * size])], schema=schema))
            # As Spark hands them over, the columns of a batch share one buffer.
            yield pa.ipc.open_stream(sink.getvalue()).read_next_batch()
            held.append(pa.total_allocated_bytes())

    assert sum(b.num_rows for b in exact._send(1)(read())) == 1
    assert held[-1] - held[0] < 4 * size


def test_steps_give_freed_memory_back(monkeypatch):
    monkeypatch.setattr(exact, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    pinned = []

    def resident() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    def read():
        texts = [b"x" * 60_000 for _ in range(3000)]
        pinned.append(b"x" * 60_000)  # what lies last on the heap holds all before it, freed or not
        del texts
        yield pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a"]})

    before = resident()
    assert sum(b.num_rows for b in exact._send(1)(read())) == 1
    assert resident() - before < 60


def test_likely_rows_are_worked_on_by_the_process_that_finds_them(spark):
    docs = spark.createDataFrame([(i, "x" * i) for i in range(50)], "doc_id long, text string")

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(map(len, b.column("text").to_pylist()), pa.int64())], names=["doc_id", "n"])

    found = likely_rows(docs, docs.where("doc_id % 10 = 3").select("doc_id"), work=sizes, schema="doc_id long, n long")
    assert {(3, 3), (13, 13), (23, 23), (33, 33), (43, 43)} <= {tuple(r) for r in found.collect()}
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
