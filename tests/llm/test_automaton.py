"""The tokenization automaton against the library that the vocabulary belongs to."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rentscope.llm import automaton as A
from rentscope.llm.tokens import Encoder, Parts, vocabulary_path


@pytest.fixture(scope="module")
def compiled():
    return A.Automaton.from_file(vocabulary_path())


def odd_texts():
    """Made-up texts: odd white space, marks, other scripts, the added token, long runs and random letters."""
    draw = random.Random(5)
    odd = ["", " ", "  ", "a  b", " a", "a ", "a \n b", "don't stop. I'll, go", "é, ß. 12, 3.", "a\x1c b\x85 c", "\ta\t b",
           "日本 語, x", "<|endoftext|>", "x <|endoftext|> y.", "aaaaaaaa", "\x00,\x00"]
    odd += [a + b for a in odd for b in odd]
    odd += ["".join(draw.choices("abcdeinorstth e'  \n.,é日🎉0123", k=draw.randint(1, 60))) for _ in range(3000)]
    return [*odd, "ab" * 3000, "word, " * 20000]


def test_ids_and_texts_equal_the_librarys(compiled):
    texts, library = odd_texts(), Tokenizer.from_file(vocabulary_path())
    for text, ids, found in zip(texts, Parts(compiled.encode_parts).encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == found.ids, text[:80]
        assert compiled.decode(ids) == library.decode(found.ids, skip_special_tokens=False)


def merged(word, merges):
    """Plain byte-pair merging: join all pairs of the least rank from the left, again and again."""
    parts = list(word)
    while True:
        pairs = [merges[p] for p in zip(parts, parts[1:]) if p in merges]
        if not pairs:
            return parts
        out = []
        for part in parts:
            if out and merges.get((out[-1], part)) == min(pairs):
                out[-1] += part + "\n"  # closed for the rest of this pass
            else:
                out.append(part)
        parts = [p.replace("\n", "") for p in out]


def test_small_vocabularies_equal_plain_merging():
    draw = random.Random(8)
    letters = {c: i for i, c in enumerate(A._byte_letters())}
    for _ in range(30):
        vocabulary, merges = dict(letters), []
        while len(merges) < 25:
            a, b = draw.choices(["a", "b", "c", *(a + b for a, b in merges)], k=2)
            if a + b not in vocabulary:
                vocabulary[a + b] = len(vocabulary)
                merges.append((a, b))
        ranks = {m: i for i, m in enumerate(merges)}
        words = ["".join(draw.choices("abc", k=draw.randint(1, 30))) for _ in range(200)] + ["abc" * 100]
        found = A.Automaton(vocabulary, merges).encode_parts(words)
        for word, ids in zip(words, found):
            assert np.frombuffer(ids, "<u4").tolist() == [vocabulary[p] for p in merged(word, ranks)], (merges, word)


def test_merges_out_of_order_are_refused():
    letters = {c: i for i, c in enumerate(A._byte_letters())}
    with pytest.raises(ValueError):
        A.Automaton(letters | {"ab": 256, "abc": 257}, [("ab", "c"), ("a", "b")])


def test_documents_round_trip(spark, compiled):
    rows = [("x", i, t) for i, t in enumerate([None, *odd_texts()[:300], "ünï " * 50_000])] + [("again", 3, "again"), ("no id", None, "left out")]
    docs = spark.createDataFrame(rows, "ids string, doc_id long, text string").repartition(3)
    back = A.decode_documents(A.encode_documents(docs, compiled), compiled)
    assert sorted((r.doc_id, r.text) for r in back.collect()) == sorted((i, t or "") for _, i, t in rows if i is not None)
    assert A.encode_documents(docs.limit(0), compiled).count() == 0


def test_forgetting_changes_no_ids(monkeypatch):
    texts = odd_texts()[-400:-2]
    want = Encoder(vocabulary_path()).encode(texts)
    monkeypatch.setattr("rentscope.llm.tokens.MOST_HELD", 50)
    monkeypatch.setattr("rentscope.llm.tokens.PORTION", 100)
    assert Encoder(vocabulary_path()).encode(texts) == want


def test_parts_encoded_in_a_row_have_the_librarys_ids():
    texts, library = odd_texts(), Tokenizer.from_file(vocabulary_path())
    for text, ids, found in zip(texts, Encoder(vocabulary_path()).encode(texts), library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == found.ids, text[:80]


def test_a_word_is_learnt_once_whatever_marks_follow_it():
    asked = []

    def learn(parts):
        asked.extend(parts)
        return [part.encode() for part in parts]

    text = "a stone, stone!! stone?) stone## stone"
    assert Parts(learn).encode([text]) == [text.encode()]
    assert [part for part in asked if "stone" in part] == [" stone"]


def test_known_words_take_little_memory():
    parts, n = Parts(lambda parts: [b"\0\0\0\0" for _ in parts]), 50_000
    text = " ".join(f"w{i}" for i in range(n))
    parts.encode(["w"])
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    parts.encode([text])
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    tracemalloc.stop()
    assert held < 60 * n
