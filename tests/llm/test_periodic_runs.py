"""Periodic runs against a search over all periods and places."""

import hashlib
import random

import numpy as np
import pytest

from texspark.llm import periodic_runs


def all_runs(words, min_words, min_repeats):
    """Every maximal run by its definition: for each period, the longest stretches of equal words that far apart."""
    found, n = {}, len(words)
    for period in range(1, n // min_repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


@pytest.mark.parametrize("seed", range(6))
def test_runs_of_random_sequences(seed):
    rng = random.Random(seed)
    for _ in range(150):
        codes = []
        for _ in range(rng.randint(0, 6)):
            block = rng.choices(range(rng.randint(1, 4)), k=rng.randint(1, 6))
            codes += block * rng.randint(1, 7)
        smallest, repeats = rng.choice([(2, 2), (6, 3), (24, 3), (5, 2)])
        assert periodic_runs.runs_of(np.array(codes, np.int64), smallest, repeats) == all_runs(codes, smallest, repeats)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 9)))
    texts = [None, "", " \n\t", "a", "x " * 5000, "A a " * 12, "no break " * 30, "q" * 100_000]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += [word() for _ in range(rng.randint(0, 40))] + [word() for _ in range(rng.randint(1, 12))] * rng.randint(1, 9)
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\t"]) for w in parts))
    long = [f"{word()}{k}" for k in range(3000)]
    texts.append(" ".join(long * 4))
    swapped = "x" + "b" * 63 + "y"  # equal letters, two of them swapped 64 places apart
    texts.append(" ".join([swapped, swapped[::-1]] * 20))
    return [(k, t, "mine", k) for k, t in enumerate(texts)] + [(5, texts[5], "again", 5), (None, "z " * 30, None, None)]


def test_report_equals_the_definition(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string, runs long").repartition(5)
    found = sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=repr)
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words, 24, 3) if len(words) < 5000 else [(0, len(words), 1 if doc_id == 4 else 3000)]
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        text = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        s, n, p = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        want.append((doc_id, len(runs), s, n, p, p and 1000 * n // p,
                     hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(text).hexdigest()))
    assert found == sorted(want, key=repr)


def test_other_columns_stay_and_empty_tables_work(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, periodic string, runs long")
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == docs.columns and found.count() == len(rows)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
