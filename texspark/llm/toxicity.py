"""Toxic documents, told by a bidirectional gated recurrent network with attention pooling over windows of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm import wordbytes
from texspark.llm.common import text_slices
from texspark.llm.decontaminate import FOLD
from texspark.llm.labelled import Adam, batches, best_cut, labelled_sample, remainder, sigmoid
from texspark.session import read_table, ship_package

FOLDED = np.frombuffer(FOLD, np.uint8)
#: Words in a window, and from one window's start to the next; any passage of 31 words lies whole in one window.
WINDOW, STRIDE = 48, 18
#: A word is read whole and by its first bytes, as insults come with many endings.
BEGINNINGS = (4, 5, 7)
#: Size of the recurrent state, of the vector of a word or beginning, and of a letter triple; number of triple vectors.
STATE, PART, LETTERS, TRIPLES = 8, 4, 8, 4096
ENTRY = PART * (1 + len(BEGINNINGS)) + LETTERS
#: Texts of the sample that a word or beginning must stand in to get a vector of its own.
LEAST_TEXTS = 5
#: Bounds of the labelled sample that the network is fitted on: texts of each class, and bytes of a text.
PER_CLASS, MAX_BYTES = 1500, 20_000
#: Updates in a round at least, however small the sample.
STEPS = 40


class Words:
    """The distinct words of a run of texts, with their letter triples, and the texts' windows over them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = FOLDED[data]
        starts, lengths = wordbytes.spans(data, offsets)
        codes, whole, first = wordbytes.distinct(wordbytes.hashes(data, starts, lengths))
        letters, self.begins, place = wordbytes.gather(data, starts[first], lengths[first])
        self.lengths = lengths[first]
        parts = (letters.astype(np.uint64) + np.uint64(1)) * wordbytes.PLACES[place & 63]
        self.keys = np.stack([whole, *[np.add.reduceat(np.where(place < n, parts, n), self.begins) if len(whole) else whole
                                       for n in BEGINNINGS]])  # one row for whole words, one for each beginning
        letters = letters.astype(np.int64)
        before, after = np.roll(letters, 1), np.roll(letters, -1)
        before[place == 0] = 0
        after[self.begins - 1] = 0  # the last letter of the word before; for the first word, of the last one
        self.triples = (before * 7919 + letters * 104729 + after * 1299709) % TRIPLES
        bounds = np.searchsorted(starts, offsets)
        counts = np.diff(bounds)
        windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(counts)), windows)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (bounds[self.text] + nth * STRIDE)[:, None] + np.arange(WINDOW)
        padded = np.append(codes, len(whole))
        self.windows = padded[np.where(at < bounds[self.text + 1][:, None], at, len(codes))]  # number after the last: no word


class Network:
    """Word vectors, a gated recurrent unit for each direction, and attention over the states of a window."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.vocabulary = np.sort(vocabulary)
        self.params = {
            "parts": draw(len(vocabulary) + 1, PART, scale=0.1), "letters": draw(TRIPLES, LETTERS, scale=0.1),
            "enter": draw(2, ENTRY, 3 * STATE, scale=0.3), "bias": np.zeros((2, 1, 3 * STATE), np.float32),
            "again": draw(2, STATE, 3 * STATE, scale=0.3), "heads": draw(2 * STATE, 2, scale=0.3),
            "offset": np.zeros(1, np.float32)}

    def known(self, keys: np.ndarray) -> np.ndarray:
        """Rows of the vectors of words and beginnings; row 0 stands for all outside the vocabulary."""
        at = np.searchsorted(self.vocabulary, keys)
        found = self.vocabulary[np.minimum(at, len(self.vocabulary) - 1)] == keys if len(self.vocabulary) else at < 0
        return np.where(found, at + 1, 0)

    def vectors(self, words: Words, used: np.ndarray | None = None) -> np.ndarray:
        """Vectors of each word, its beginnings and its letter triples (their mean), or only of the words numbered ``used``."""
        p, keys, lengths, triples, begins = self.params, words.keys, words.lengths, words.triples, words.begins
        if used is not None:
            keys, lengths = keys[:, used], lengths[used]
            triples, begins, _ = wordbytes.gather(triples, begins[used], lengths)
        if not len(lengths):
            return np.zeros((0, ENTRY), np.float32)
        letters = np.add.reduceat(p["letters"][triples], begins, axis=0) / lengths[:, None]
        return np.concatenate([*p["parts"][self.known(keys)], letters.astype(np.float32)], axis=1)

    def _enter(self, vectors: np.ndarray) -> np.ndarray:
        """What each word gives to the gates, for both directions; the last row, for no word, keeps the state."""
        still = np.zeros((2, 1, 3 * STATE), np.float32)
        still[:, :, :STATE] = 30
        return np.concatenate([vectors @ self.params["enter"] + self.params["bias"], still], axis=1)

    def forward(self, entered: np.ndarray, windows: np.ndarray, keep: bool = False):
        """Each window's logit; with ``keep`` also what the backward pass needs."""
        p, n, size = self.params, len(windows), windows.shape[1]
        state = np.zeros((2, n, STATE), np.float32)
        rated = np.zeros((2, size, n, 2), np.float32)
        heads = p["heads"].reshape(2, STATE, 2)
        steps = []
        for t in range(size):
            gates = np.stack([entered[0].take(windows[:, t], axis=0), entered[1].take(windows[:, size - 1 - t], axis=0)])
            old = state @ p["again"]
            zr = gates[:, :, :2 * STATE] + old[:, :, :2 * STATE]
            zr *= 0.5
            np.tanh(zr, out=zr)
            zr *= 0.5
            zr += 0.5
            z, r = zr[:, :, :STATE], zr[:, :, STATE:]
            new = r * old[:, :, 2 * STATE:]
            new += gates[:, :, 2 * STATE:]
            np.tanh(new, out=new)
            before, state = state, state - new
            state *= z
            state += new
            if keep:
                steps.append((before, z, r, new, old[:, :, 2 * STATE:], state))
            rated[:, t] = state @ heads
        both = rated[0] + rated[1][::-1]
        score = np.where(windows.T == entered.shape[1] - 1, -1e9, both[:, :, 0])
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = (weight * both[:, :, 1]).sum(axis=0)
        logit = pooled + p["offset"]
        return (logit, steps, weight, both[:, :, 1], pooled) if keep else logit

    def gradients(self, words: Words, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of some windows of ``words``."""
        p, size, n = self.params, windows.shape[1], len(windows)
        used, inverse = np.unique(np.append(windows, len(words.lengths)), return_inverse=True)
        windows, used = inverse[:-1].reshape(windows.shape), used[:-1]
        own = self.vectors(words, used)
        logit, steps, weight, value, pooled = self.forward(self._enter(own), windows, keep=True)
        out = ((sigmoid(logit) - labels) / n).astype(np.float32)
        rated = np.stack([weight * (value - pooled) * out, weight * out], axis=2)  # by place in the window
        heads = p["heads"].reshape(2, STATE, 2)
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        grads["offset"][0] = out.sum()
        entered = np.zeros((2, len(used) + 1, 3 * STATE), np.float32)
        carried = np.zeros((2, n, STATE), np.float32)
        head_grads = np.zeros_like(heads)
        for t in reversed(range(size)):
            before, z, r, new, old_new, state = steps[t]
            here = np.stack([rated[t], rated[size - 1 - t]])
            head_grads += state.transpose(0, 2, 1) @ here
            carried = carried + here @ heads.transpose(0, 2, 1)
            d_new = carried * (1 - z) * (1 - new * new)
            d_z = carried * (before - new) * z * (1 - z)
            d_r = d_new * old_new * r * (1 - r)
            gates = np.concatenate([d_z, d_r, d_new], axis=2)
            again = np.concatenate([d_z, d_r, d_new * r], axis=2)
            grads["again"] += before.transpose(0, 2, 1) @ again
            np.add.at(entered[0], windows[:, t], gates[0])
            np.add.at(entered[1], windows[:, size - 1 - t], gates[1])
            carried = carried * z + again @ p["again"].transpose(0, 2, 1)
        entered = entered[:, :-1]
        grads["heads"] = head_grads.reshape(2 * STATE, 2)
        grads["enter"] = own.T @ entered
        grads["bias"] = entered.sum(axis=1, keepdims=True)
        back = (entered @ p["enter"].transpose(0, 2, 1)).sum(axis=0)
        for k, keys in enumerate(words.keys[:, used]):
            np.add.at(grads["parts"], self.known(keys), back[:, k * PART:(k + 1) * PART])
        lengths = words.lengths[used]
        triples, _, _ = wordbytes.gather(words.triples, words.begins[used], lengths)
        np.add.at(grads["letters"], triples, np.repeat(back[:, -LETTERS:] / lengths[:, None], lengths, axis=0))
        return grads

    def text_logits(self, words: Words, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The highest logit of each text's windows (minus infinity without words), and which window has it."""
        entered = self._enter(self.vectors(words))
        logits = np.concatenate([np.zeros(0, np.float32), *[
            self.forward(entered, words.windows[k:k + 2048]) for k in range(0, len(words.windows), 2048)]])
        return _highest(logits, words.text, n_texts)


def _highest(values: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, text))
    last = np.flatnonzero(np.diff(np.append(text, -1)))  # windows stand in text order, so runs end in the same places
    best, which = np.full(n_texts, -np.inf), np.full(n_texts, -1)
    best[text[last]], which[text[last]] = values[order][last], order[last]
    return best, which


def fit(texts: list[str], labels: np.ndarray, rounds: int = 3, passes: int = 3, batch: int = 128) -> Network:
    """Fit the network on labelled texts.

    A toxic text is toxic somewhere, so each text is learnt by one window: at
    first the one whose words lean most to label 1, then in every round the one
    that the network rates highest.  Vectors of words start from that lean,
    which spares the network to find it out by itself.  A fifth of the texts
    only serves to place the threshold.
    """
    if not 0 < labels.sum() < len(labels):
        network = Network(np.zeros(0, np.uint64))
        network.params["heads"][:] = 0
        network.params["offset"][0] = 5 if labels.sum() else -5
        return network
    [(data, offsets)] = text_slices(pa.array(texts), limit=1 << 60)
    words = Words(data, offsets)
    leans, known = [], []
    for keys in words.keys:
        codes, values, _ = wordbytes.distinct(keys)
        width = len(values) + 1
        pairs = np.unique(words.text[:, None] * width + np.append(codes, len(values))[words.windows])
        seen = np.zeros((2, width))
        np.add.at(seen, (labels[pairs // width].astype(int), pairs % width), 1)
        lean = np.log((seen[1] + 1) / (labels.sum() + 2)) - np.log((seen[0] + 1) / ((1 - labels).sum() + 2))
        lean[(seen.sum(axis=0) < LEAST_TEXTS) | (np.arange(len(lean)) == len(values))] = 0
        leans.append(lean[codes])
        known.append(values[lean[:-1] != 0])
    network = Network(np.unique(np.concatenate(known)))
    for keys, lean in zip(words.keys, leans):
        network.params["parts"][network.known(keys), 0] = lean / 2
    network.params["parts"][0] = 0
    strong = np.append(np.maximum(0, np.max(leans, axis=0) - 1), 0)
    _, picked = _highest(strong[words.windows].sum(axis=1), words.text, len(texts))
    rng, adam = np.random.default_rng(3), Adam(network.params, 0.01)
    aside = rng.random(len(texts)) < 0.2
    for turn in range(rounds):
        if turn:
            _, picked = network.text_logits(words, len(texts))
        rows = np.flatnonzero((picked >= 0) & ~aside)
        for part in batches(rows, batch, passes, STEPS, rng):
            adam.update(network.gradients(words, words.windows[picked[part]], labels[part]))
    logits, picked = network.text_logits(words, len(texts))
    judged = aside & (picked >= 0) if len(set(labels[aside & (picked >= 0)])) == 2 else picked >= 0
    network.params["offset"] -= np.float32(best_cut(logits[judged], labels[judged], alarm_cost=5))
    return network


def toxicity_score(text: Column, network: Broadcast) -> Column:
    """The probability of the most toxic window among all overlapping windows of a text; 0 without words."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *[
                sigmoid(network.value.text_logits(Words(data, offsets), len(offsets) - 1)[0])
                for data, offsets in text_slices(texts)]]))

    return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, parts: int = 5, held_out: int = 0) -> Broadcast:
    """A network fitted on at most ``2 * PER_CLASS`` labelled documents, none of them held out, sent to all tasks."""
    ship_package(docs.sparkSession)
    usable = labels.filter(remainder(F.col("doc_id"), parts) != held_out)
    return docs.sparkSession.sparkContext.broadcast(fit(*labelled_sample(docs, usable, "toxic", PER_CLASS, MAX_BYTES)))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``; columns as in ``docs``.

    Null and empty texts score 0 and stay.  Without labels of both classes all
    documents count as the one class seen, or as clean if there are none.
    """
    return docs.filter(toxicity_score(F.col("text"), fit_toxicity(docs, labels)) < threshold)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, with a mark on those that no label was learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    network = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.withColumn("score", toxicity_score(F.col("text"), network)).select(
        "doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
