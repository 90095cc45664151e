"""The n-gram trie against a plain model in dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from texspark.llm import mapped, ngram_trie


@pytest.mark.parametrize("numbers", [[0], [5], [0, 0, 0], [1, 1, 2, 900, 10 ** 12], list(range(0, 9000, 3)), []])
def test_elias_fano_round_trip(numbers):
    numbers = np.array(numbers, np.int64)
    coded = ngram_trie.EliasFano(*ngram_trie.EliasFano.encode(numbers))
    places = np.random.default_rng(1).permutation(len(numbers))
    assert coded[places].tolist() == numbers[places].tolist()


def test_successor_search():
    rng = np.random.default_rng(2)
    words = np.sort(rng.integers(0, 50, 400))
    a = rng.integers(0, 400, 300)
    b = np.minimum(400, a + rng.integers(0, 90, 300))
    wanted = rng.integers(0, 55, 300)
    want = [x + int(np.searchsorted(words[x:y], w)) for x, y, w in zip(a, b, wanted)]
    assert ngram_trie.successor(words, a, b, wanted).tolist() == want


def tokens(text):
    return [w.lower() for w in (text or "").encode().split()] + [None]


class PlainModel:
    """Interpolated Witten-Bell probabilities by their definition."""

    def __init__(self, texts, order):
        self.order, self.follow = order, defaultdict(Counter)
        for text in texts:
            own = tokens(text)
            for k, w in enumerate(own):
                for n in range(min(order - 1, k) + 1):
                    self.follow[tuple(own[k - n:k])][w] += 1

    def chance(self, context, word):
        seen = self.follow[context]
        if not context:
            return (seen[word] + 1) / (sum(seen.values()) + len(seen) + 1)
        lower = self.chance(context[1:], word)
        total = sum(seen.values()) + len(seen)
        return (seen[word] + len(seen) * lower) / total if total else lower

    def score(self, text):
        own = tokens(text)
        return sum(math.log10(self.chance(tuple(own[max(0, k - self.order + 1):k]), w)) for k, w in enumerate(own))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    odd = [None, "", " \n", "One", "one", "É é", "z" * 70_000, "a " * 3000, "a b " * 500]
    return odd + [" ".join(rng.choices(["a", "b", "C", "c", "dd", "é", "e"], weights=[9, 5, 3, 2, 1, 1, 1], k=rng.randint(1, 60))) for _ in range(150)]


@pytest.mark.parametrize("order,part_bytes", [(1, 10 ** 6), (2, 50), (3, 900), (4, 10 ** 6)])
def test_scores_equal_the_plain_model(spark, texts, monkeypatch, order, part_bytes):
    monkeypatch.setattr(mapped, "PART_BYTES", part_bytes)
    monkeypatch.setattr(mapped, "GATHERED", 700)
    train, unseen = texts[::2], texts + ["a q b b", "q q", "dd dd dd dd"]
    plain = PlainModel(train, order)
    trie = ngram_trie.build_trie(spark.createDataFrame([(t,) for t in train], "text string").repartition(3), order=order)
    found = spark.createDataFrame(list(enumerate(unseen)), "k int, text string").select("k", ngram_trie.text_scores(F.col("text"), trie).alias("s"))
    base = PlainModel(train, 1)
    for r in found.collect():
        own = tokens(unseen[r.k])
        assert (r.s.n_tokens, r.s.n_known) == (len(own), sum(base.follow[()][w] > 0 for w in own))
        assert r.s.base_score == pytest.approx(base.score(unseen[r.k]), abs=1e-6)
        assert r.s.score == pytest.approx(plain.score(unseen[r.k]), abs=1e-3 + 3e-4 * len(own))


def test_held_out_documents_are_likelier_than_under_single_words(spark, data_root):
    scores = ngram_trie.score_documents(spark, f"{data_root}/sf0.01")
    base, full, n = scores.filter("held_out").agg(F.sum("base_score"), F.sum("score"), F.count("*")).first()
    assert n > 100 and full > base
    assert scores.count() == spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    trie = ngram_trie.build_trie(none)
    assert none.select(ngram_trie.text_scores(F.col("text"), trie)).count() == 0
    [row] = spark.createDataFrame([("a b",)], "text string").select(ngram_trie.text_scores(F.col("text"), trie).alias("s")).collect()
    assert row.s.n_tokens == 3 and row.s.score == row.s.base_score == 0
