"""Bounded samples of labelled documents for fitting classifiers, and the optimiser they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(id_col: Column, parts: int) -> Column:
    """CRC-32 of an id written as text, modulo ``parts``; it decides which documents are held out. Null ids give 0."""
    return F.coalesce(F.crc32(id_col.cast("string")), F.lit(0)) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, max_bytes: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], np.ndarray]:
    """Up to ``per_class`` texts of each label 0 and 1 for fitting on the driver, the same ones in every run.

    Ids are drawn by hash and sent to the documents, so their texts are never
    shuffled.  Drawn texts of over ``max_bytes`` are left out, which bounds the
    sample at ``2 * per_class * max_bytes`` bytes.
    """
    drawn = None
    for value in (0, 1):
        part = (labels.filter(F.col(label_col) == value).select(F.col(id_col).alias("_id"), F.lit(value).alias("_label"))
                .filter("_id is not null").orderBy(F.xxhash64("_id"), "_id").limit(per_class))
        drawn = part if drawn is None else drawn.union(part)
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = (texts.join(F.broadcast(drawn), "_id").filter(F.octet_length("_text") <= max_bytes)
            .select("_id", "_label", "_text").collect())
    rows = sorted({r["_id"]: r for r in sorted(rows)}.values())
    return [r["_text"] for r in rows], np.array([r["_label"] for r in rows], dtype=np.float32)


class Adam:
    """Adam updates of named parameters in place."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, gradients: dict[str, np.ndarray]) -> None:
        self.step += 1
        rate = self.rate * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.params[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-7)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def best_cut(logits: np.ndarray, labels: np.ndarray, alarm_cost: float = 1) -> float:
    """Where to cut between two neighbouring logits so that the share of missed 1s plus ``alarm_cost`` times the share
    of 0s above the cut is least."""
    order = np.argsort(logits, kind="stable")
    x, y = logits[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(y)]) / max(1, y.sum())
    wrong = (len(y) - y.sum() - np.concatenate([[0], np.cumsum(1 - y)])) / max(1, len(y) - y.sum())
    k = int(np.argmin(missed + alarm_cost * wrong))
    return float((x[max(0, k - 1)] + x[min(k, len(x) - 1)]) / 2)


def batches(rows: np.ndarray, size: int, passes: int, least: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Random parts of about ``size`` rows, from ``passes`` shuffles, or more until there are ``least`` parts."""
    parts = max(1, len(rows) // size)
    for _ in range(max(passes, -(-least // parts))):
        yield from np.array_split(rng.permutation(rows), parts)
