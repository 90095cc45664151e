"""Document quality by attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm import wordbytes
from texspark.llm.common import text_slices
from texspark.llm.labelled import Adam, batches, best_cut, labelled_sample, remainder, sigmoid
from texspark.session import read_table, ship_package

#: Bytes of a passage.
PASSAGE = 600
#: Bytes that count as kinds of their own; all others fall into letters, digits, spaces and other signs.
OWN_KINDS = b".,;:!?|#$%&*=+-/@\"'()\n"
KINDS = 32
#: Size of a passage's representation and of the attention layer.
HIDDEN, GATE = 24, 12
#: Bounds of the labelled sample: texts of each class, and bytes of a text.
PER_CLASS, MAX_BYTES = 2000, 50_000
#: Updates at least, however small the sample.
STEPS = 400
#: Documents that score this much or more are of good quality.
THRESHOLD = 0.7


def _kinds() -> np.ndarray:
    kinds = np.full(256, 5, np.int64)
    kinds[ord("a"):ord("z") + 1], kinds[ord("A"):ord("Z") + 1], kinds[ord("0"):ord("9") + 1] = 0, 1, 2
    kinds[128:], kinds[[32, 9, 11, 12, 13]] = 3, 4
    for k, sign in enumerate(OWN_KINDS):
        kinds[sign] = 6 + k
    return kinds


KIND = _kinds()
SPACE = np.where(np.isin(np.arange(256), [32, 9, 10, 11, 12, 13]), 32, np.arange(256)).astype(np.uint8)


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for every passage, and where each text's passages begin.

    Features are the shares of neighbouring byte kinds and of words that repeat
    the word before.  A text without bytes is one passage of zeros.
    """
    sizes = np.diff(offsets)
    passages = np.maximum(1, -(-sizes // PASSAGE))
    begins = np.cumsum(passages) - passages
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(data)) - offsets[text]
    passage = begins[text] + place // PASSAGE
    kind = KIND[data]
    pair = passage[1:] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:]
    n, total = KINDS * KINDS, int(passages.sum())
    counts = np.bincount(pair[passage[1:] == passage[:-1]], minlength=total * n).reshape(total, n)
    starts, lengths = wordbytes.spans(SPACE[data], offsets)
    keys = wordbytes.hashes(data, starts, lengths)
    own = passage[starts] if len(starts) else np.zeros(0, np.int64)
    again = np.bincount(own[1:][(keys[1:] == keys[:-1]) & (own[1:] == own[:-1])], minlength=total)
    words = np.bincount(own, minlength=total)
    features = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    return np.concatenate([features, (again / np.maximum(1, words))[:, None]], axis=1).astype(np.float32), begins


class AttentionPooling:
    """Encodes passages, weighs them by gated attention, and rates the weighted sum."""

    def __init__(self, n_features: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.params = {"encode": draw(n_features, HIDDEN), "shift": np.zeros(HIDDEN, np.float32),
                       "value": draw(HIDDEN, GATE), "gate": draw(HIDDEN, GATE), "attend": draw(GATE),
                       "rate": draw(HIDDEN), "offset": np.zeros(1, np.float32)}

    def forward(self, features: np.ndarray, begins: np.ndarray, keep: bool = False):
        p = self.params
        hidden = np.tanh(features @ p["encode"] + p["shift"])
        value, gate = np.tanh(hidden @ p["value"]), sigmoid(hidden @ p["gate"])
        score = (value * gate) @ p["attend"]
        text = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(features))))
        weight = np.exp(score - np.maximum.reduceat(score, begins)[text])
        weight /= np.add.reduceat(weight, begins)[text]
        pooled = np.add.reduceat(weight[:, None] * hidden, begins)
        logit = pooled @ p["rate"] + p["offset"]
        return (logit, hidden, value, gate, weight, pooled, text) if keep else logit

    def gradients(self, features: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy of texts with these passages."""
        p = self.params
        logit, hidden, value, gate, weight, pooled, text = self.forward(features, begins, keep=True)
        out = ((sigmoid(logit) - labels) / len(labels)).astype(np.float32)
        score = weight * ((hidden - pooled[text]) @ p["rate"]) * out[text]
        d_value = score[:, None] * p["attend"] * gate * (1 - value * value)
        d_gate = score[:, None] * p["attend"] * value * gate * (1 - gate)
        back = (weight * out[text])[:, None] * p["rate"] + d_value @ p["value"].T + d_gate @ p["gate"].T
        back *= 1 - hidden * hidden
        return {"encode": features.T @ back, "shift": back.sum(axis=0), "value": hidden.T @ d_value,
                "gate": hidden.T @ d_gate, "attend": score @ (value * gate), "rate": out @ pooled,
                "offset": out.sum(keepdims=True)}


def fit(texts: list[str], labels: np.ndarray, passes: int = 30, batch: int = 128) -> AttentionPooling:
    """Fit on labelled texts; a fifth of them only serves to place the threshold."""
    model = AttentionPooling(KINDS * KINDS + 1)
    if not 0 < labels.sum() < len(labels):
        model.params["rate"][:] = 0
        model.params["offset"][0] = 5 if labels.sum() or not len(labels) else -5
        return model
    parts = [passage_features(data, offsets) for data, offsets in text_slices(pa.array(texts))]
    features = np.concatenate([f for f, _ in parts])
    before = np.cumsum([0, *[len(f) for f, _ in parts]])
    begins = np.concatenate([b + k for (_, b), k in zip(parts, before)])
    sizes = np.diff(np.append(begins, len(features)))
    rng, adam = np.random.default_rng(2), Adam(model.params, 0.005)
    aside = rng.random(len(texts)) < 0.2
    for part in batches(np.flatnonzero(~aside), batch, passes, STEPS, rng):
        rows, starts, _ = wordbytes.gather(np.arange(len(features)), begins[part], sizes[part])
        adam.update(model.gradients(features[rows], starts, labels[part]))
    judged = aside if len(set(labels[aside])) == 2 else ~aside
    cut = best_cut(-model.forward(features, begins)[judged], 1 - labels[judged], alarm_cost=3)
    model.params["offset"] += np.float32(cut + np.log(THRESHOLD / (1 - THRESHOLD)))
    return model


def quality_score(text: Column, model: Broadcast) -> Column:
    """The probability that a text is of good quality, from all its passages; texts without words have a score too."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *[
                sigmoid(model.value.forward(*passage_features(data, offsets)).astype(np.float64))
                for data, offsets in text_slices(texts)]]))

    return score(text)


def fit_quality(docs: DataFrame, labels: DataFrame, parts: int = 4, held_out: int = 2) -> Broadcast:
    """A model fitted on at most ``2 * PER_CLASS`` labelled documents, none of them held out, sent to all tasks.

    Without labels of both classes, every document gets the one class seen (good if there are none).
    """
    ship_package(docs.sparkSession)
    usable = labels.filter(remainder(F.col("doc_id"), parts) != held_out)
    return docs.sparkSession.sparkContext.broadcast(fit(*labelled_sample(docs, usable, "quality", PER_CLASS, MAX_BYTES)))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each document is as training text, with a mark on those that no label was learnt from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.withColumn("score", quality_score(F.col("text"), model)).select(
        "doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
