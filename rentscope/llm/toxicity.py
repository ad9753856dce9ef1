"""Toxicity of text by a bidirectional gated recurrent network with attention.

A word enters as a learnt vector of its own and the mean of those of its four-letter
parts, so unseen forms of a known insult are recognised. Two recurrent passes read
windows of 64 words, attention weighs the places, and a text is as toxic as its
worst window. Windows overlap by 16 words and cover the whole text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.columns import batch, cut, each_text, tidy
from rentscope.llm.labelled import Adam, Words, examples, portions, scored, sigmoid, temperature

WINDOW, STRIDE = 64, 48
SLOTS, SIZE, STATE = 1 << 13, 8, 8
#: Labelled documents to learn from, at most.
EXAMPLES = 6_000
#: Searches through the whole labelled texts for their worst windows, and training steps of BATCH texts after each.
SEARCHES, STEPS, BATCH = 6, 60, 64
THRESHOLD = 0.5

_WORST = pa.schema([("doc_id", pa.int64()), ("y", pa.int32()), ("passage", pa.binary()), ("logit", pa.float64()),
                    ("windows", pa.int64())])

_LOWER = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))


class Read:
    """Distinct words of some texts with their letter parts, and the windows of word numbers."""

    def __init__(self, texts: list[bytes]):
        self.source = words = Words([t.translate(_LOWER) for t in texts], marks=False)
        _, first, self.at = np.unique(words.prints, return_index=True, return_inverse=True)
        self.words = (words.prints[first] % np.uint64(SLOTS)).astype(np.int64)
        starts, sizes = words.starts[first] - 1, np.maximum(words.ends[first] - words.starts[first] - 1, 1)
        self.ends = np.cumsum(sizes)
        places = np.arange(int(sizes.sum())) + np.repeat(starts - (self.ends - sizes), sizes)
        data = np.concatenate([words.data, np.full(4, 32, np.uint8)]).astype(np.uint32)
        part = ((data[places] * 31 + data[places + 1]) * 1009 + data[places + 2]) * 1013 + data[places + 3]
        self.parts, self.sizes = ((part * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)).astype(np.int64), sizes
        many = np.maximum(1, -(-(words.counts - WINDOW) // STRIDE) + 1)
        self.text = np.repeat(np.arange(len(texts)), many)
        begin = np.cumsum(words.counts) - words.counts
        step = np.arange(len(self.text)) - np.repeat(np.cumsum(many) - many, many)
        self.starts = begin[self.text] + step * STRIDE
        self.lengths = np.minimum(words.counts[self.text] - step * STRIDE, WINDOW)

    def windows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word number, whether there is one) for each place of the windows, place first."""
        place = np.arange(WINDOW)[:, None]
        there = place < self.lengths[rows]
        last = max(len(self.at) - 1, 0)
        numbers = self.at[np.minimum(self.starts[rows] + place, last)] if len(self.at) else np.zeros(there.shape, np.int64)
        return numbers, there

    def passage(self, row: int) -> bytes:
        """The text of a window, with the mark on either side of it."""
        if not self.lengths[row]:
            return b""
        first = self.starts[row]
        return self.source.data[self.source.starts[first] - 1:self.source.ends[first + self.lengths[row] - 1] + 1].tobytes()


def added(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """A table of n rows with each value row added to the table's row that ``rows`` names."""
    width = values.shape[-1]
    at = rows.reshape(-1, 1) * width + np.arange(width)
    return np.bincount(at.ravel(), values.ravel(), n * width).reshape(n, width).astype(np.float32)


class Network:
    """The weights, the pass over windows and its gradients."""

    def __init__(self, seed: int = 11):
        draw, self.heat = np.random.default_rng(seed), 1.0

        def normal(*shape: int, by: float) -> np.ndarray:
            return draw.normal(0, by, shape).astype(np.float32)

        self.w = {"word": normal(SLOTS, SIZE, by=0.3), "part": normal(SLOTS, SIZE, by=0.3),
                  "in": normal(2, 2 * SIZE, 3 * STATE, by=0.3), "bias": np.zeros((2, 1, 3 * STATE), np.float32),
                  "back": normal(2, STATE, 3 * STATE, by=0.3), "look": normal(2 * STATE, STATE, by=0.4),
                  "ask": normal(STATE, by=0.4), "out": normal(2 * STATE, by=0.4), "level": np.zeros(1, np.float32)}

    def inputs(self, read: Read) -> np.ndarray:
        """The two vectors of each distinct word."""
        if not len(read.words):
            return np.zeros((1, 2 * SIZE), np.float32)
        parts = np.add.reduceat(self.w["part"][read.parts], read.ends - read.sizes, axis=0) / read.sizes[:, None].astype(np.float32)
        return np.concatenate([self.w["word"][read.words], parts], axis=1)

    def forward(self, entered: np.ndarray, numbers: np.ndarray, there: np.ndarray, keep: bool = False):
        """Logits of windows; entered holds both directions' gate inputs of each distinct word."""
        steps, n = numbers.shape
        h, states, kept = np.zeros((2, n, STATE), np.float32), np.empty((steps, n, 2 * STATE), np.float32), []
        ragged = not there.all()
        for t in range(steps):
            places = (t, steps - 1 - t)
            x = np.stack([entered[0][numbers[places[0]]], entered[1][numbers[places[1]]]])
            u = h @ self.w["back"]
            gates = sigmoid(x[..., :2 * STATE] + u[..., :2 * STATE])
            z, r = gates[..., :STATE], gates[..., STATE:]
            new = np.tanh(x[..., 2 * STATE:] + r * u[..., 2 * STATE:])
            after = new + z * (h - new)
            if ragged:
                after = np.where(np.stack([there[p] for p in places])[..., None], after, h)
            if keep:
                kept.append((h, z, r, new, u[..., 2 * STATE:]))
            h = after
            states[places[0], :, :STATE], states[places[1], :, STATE:] = h
        look = np.tanh(states @ self.w["look"])
        ask = np.where(there, look @ self.w["ask"], np.float32(-1e9))
        share = np.exp(ask - ask.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        logits = pooled @ self.w["out"] + self.w["level"]
        return (logits, (kept, states, look, share, pooled)) if keep else logits

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.w["in"] + self.w["bias"]

    def gradients(self, read: Read, inputs: np.ndarray, numbers: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss of some windows."""
        steps, n = numbers.shape
        logits, (kept, states, look, share, pooled) = self.forward(self.gates(inputs), numbers, there, keep=True)
        off = ((sigmoid(logits) - y) / n).astype(np.float32)
        g = {"out": pooled.T @ off, "level": off.sum(keepdims=True)}
        d_pooled = off[:, None] * self.w["out"]
        d_share = np.einsum("nh,tnh->tn", d_pooled, states)
        d_ask = share * (d_share - (share * d_share).sum(axis=0))
        g["ask"] = np.einsum("tn,tns->s", d_ask, look)
        d_look = d_ask[..., None] * self.w["ask"] * (1 - look * look)
        g["look"] = np.einsum("tnh,tns->hs", states, d_look)
        d_states = share[..., None] * d_pooled + d_look @ self.w["look"].T
        d_in = np.empty((steps, 2, n, 3 * STATE), np.float32)
        g["back"], dh = np.zeros_like(self.w["back"]), np.zeros((2, n, STATE), np.float32)
        for t in range(steps - 1, -1, -1):
            places, (h, z, r, new, u) = (t, steps - 1 - t), kept[t]
            dh = dh + np.stack([d_states[places[0], :, :STATE], d_states[places[1], :, STATE:]])
            on = np.stack([there[p] for p in places])[..., None]
            d = dh * on
            d_new = d * (1 - z) * (1 - new * new)
            d_z, d_r = d * (h - new) * z * (1 - z), d_new * u * r * (1 - r)
            d_in[t] = np.concatenate([d_z, d_r, d_new], axis=-1)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=-1)
            g["back"] += h.transpose(0, 2, 1) @ d_u
            dh = dh * ~on + d * z + d_u @ self.w["back"].transpose(0, 2, 1)
        d_gates = np.stack([added(numbers, d_in[:, 0], len(inputs)), added(numbers[::-1], d_in[:, 1], len(inputs))])
        g["in"], g["bias"] = inputs.T @ d_gates, d_gates.sum(axis=1, keepdims=True)
        d_inputs = (d_gates @ self.w["in"].transpose(0, 2, 1)).sum(axis=0)
        g["word"] = added(read.words, d_inputs[:len(read.words), :SIZE], SLOTS)
        used = np.isin(np.arange(len(read.words)), numbers)
        sizes = read.sizes[used]
        g["part"] = added(read.parts[np.repeat(used, read.sizes)],
                          np.repeat(d_inputs[:len(read.words), SIZE:][used] / sizes[:, None], sizes, axis=0), SLOTS)
        return g

    def worst(self, read: Read, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(worst window, its logit) of each owner of windows; ``owner`` ascends and leaves no number out."""
        entered = self.gates(self.inputs(read))
        rows = np.arange(len(owner))
        logits = np.concatenate([self.forward(entered, *read.windows(part)) for part in np.array_split(rows, max(1, len(rows) // 2048))])
        best = np.lexsort((logits, owner))[np.searchsorted(owner, np.arange(owner[-1] + 1), "right") - 1]
        return best, logits[best]

    def fit(self, passages: list[list[bytes]], y: np.ndarray, adam: Adam, draw: np.random.Generator, steps: int = STEPS) -> None:
        """Take some steps of BATCH texts, each by one of the passages that searches found in it.

        Of a toxic text that is the newest; in a clean one all are clean, so any will do.
        """
        order = np.concatenate([draw.permutation(len(y)) for _ in range(-(-steps * BATCH // len(y)))])
        for rows in np.split(order[:steps * BATCH], steps):
            read = Read([passages[i][-1 if y[i] else draw.integers(len(passages[i]))] for i in rows])
            adam.step(self.gradients(read, self.inputs(read), *read.windows(np.arange(len(rows))), y[rows]))

    def logits(self, texts: list[bytes]) -> np.ndarray:
        read = Read(texts)
        return self.worst(read, read.text)[1]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.logits(texts).astype(float) / self.heat)


def worst_passages(texts: DataFrame, network: Network) -> DataFrame:
    """(doc_id, y, passage, logit, windows): what the network finds most toxic of each whole text, and among how many windows."""
    shared = texts.sparkSession.sparkContext.broadcast(network)

    @tidy
    def search(batches):
        for b in batches:
            ids, labels, at = b.column("doc_id").to_pylist(), b.column("y").to_pylist(), 0
            for part in portions(each_text(b.column("text"))):
                read = Read(part)
                best, logits = shared.value.worst(read, read.text)
                yield batch(_WORST, ids[at:at + len(part)], labels[at:at + len(part)], map(read.passage, best), logits, np.bincount(read.text))
                at += len(part)

    return texts.select("doc_id", "y", "text").mapInArrow(search, "doc_id long, y int, passage binary, logit double, windows long")


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = EXAMPLES, searches: int = SEARCHES) -> Network:
    """A network trained on at most ``most`` labelled documents. Without labels of both kinds it knows none toxic.

    The labelled texts stay in Spark. Each search reads them whole and brings back one
    window of each, the worst by what the network has learnt so far. Which window of a
    long toxic text is meant can't be known at first, so toxic texts join from the
    shortest on, and all take part in the end. Texts that repeat an id count as one. A
    tenth of the texts only sets the temperature.
    """
    texts, network, draw = cut(examples(docs, labels, label, most)), Network(), np.random.default_rng(13)
    found, y, windows, adam = defaultdict(list), {}, {}, Adam(network.w, 0.01)
    for search in range(searches):
        for row in sorted(worst_passages(texts, network).collect(), key=lambda r: (r["doc_id"], r["logit"])):
            found[row["doc_id"]].append(bytes(row["passage"]))
            y[row["doc_id"]], windows[row["doc_id"]] = row["y"], row["windows"]
        if len(set(y.values())) < 2:
            network.w["out"][:], network.w["level"][:] = 0, -4
            return network
        ids = sorted(found)
        if not search:
            test = dict(zip(ids, draw.random(len(ids)) < 0.1))
        toxic = sorted(windows[i] for i in ids if y[i])
        longest = toxic[-1] if search == searches - 1 else max(4 ** search, toxic[min(BATCH, len(toxic)) - 1])
        own = [i for i in ids if not test[i] and (not y[i] or windows[i] <= longest)] or ids
        adam.rate = 0.01 * (1 - search / searches) + 0.001
        network.fit([found[i] for i in own], np.array([y[i] for i in own], np.float32), adam, draw)
    held = {i for i in test if test[i]}
    last = [r for r in worst_passages(texts, network).select("doc_id", "y", "logit").collect() if r["doc_id"] in held]
    network.heat = temperature(np.array([r["logit"] for r in last]), np.array([r["y"] for r in last])) if last else 1.0
    return network


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; a higher score is more toxic.

    Only the text is scored, all of it; a null text counts as an empty one, which has a
    score like any other. Rows without an id are left out and repeated rows are scored
    one by one.
    """
    return scored(docs, learn_toxicity(docs, labels), threshold)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of docs, with all their columns, that score below the threshold.

    A null text is scored as an empty one. Rows without an id and repeated rows are
    judged by their text like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels))

    @tidy
    def clean(batches):
        for b in batches:
            kept = [shared.value.scores(part) < threshold for part in portions(each_text(b.column("text")))]
            yield b.filter(pa.array(np.concatenate(kept) if kept else np.zeros(0, bool)))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
