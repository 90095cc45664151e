"""Stretches of text that repeat the same few words over and over, found from suffix classes in order of falling LCP."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from texspark.llm import wordbytes
from texspark.llm.common import text_slices
from texspark.llm.quality import SPACE
from texspark.session import ship_package

#: Shortest run in words, and how often its period has to fit in.
MIN_WORDS, MIN_REPEATS = 24, 3
RUN = "struct<start: long, length: long, period: long>"
FOUND = f"struct<n_words: long, runs: array<{RUN}>, text: string>"
RUN_ARROW = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffixes of a sequence of codes in lexicographic order, by sorting prefixes of doubling length."""
    rank, n, size = pd.factorize(codes, sort=True)[0].astype(np.int64), len(codes), 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:max(0, n - size)] = rank[size:] + 1
        key = rank * (n + 1) + follow
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        size *= 2
        if not n or new[-1] == n - 1 or size >= n:
            return order


def common_prefixes(codes: list[int], order: list[int]) -> list[int]:
    """For each suffix in the order, how many codes it shares with the one before it."""
    n, shared = len(codes), 0
    before, out = [-1] * n, [0] * n
    for k in range(1, n):
        before[order[k]] = order[k - 1]
    for i, j in enumerate(before):
        if j < 0:
            shared = 0
            continue
        top = n - max(i, j)
        while shared < top and codes[i + shared] == codes[j + shared]:
            shared += 1
        out[i] = shared
        shared -= shared > 0
    return [out[i] for i in order]


def runs_of(codes: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Maximal runs (start, length, smallest period) in a sequence of codes.

    Neighbours in suffix order are united by falling LCP; each class keeps its
    positions in order.  Two positions that become neighbours in their class
    share exactly the present LCP, and no position between them shares as much.
    If their distance fits into it, it is thus the smallest period of the
    stretch that both begin, and the stretch is a run if no earlier code
    continues the period.
    """
    least = max(1, -(-min_words * (min_repeats - 1) // min_repeats))  # a run is a period longer than its LCP
    order = suffix_order(codes).tolist()
    w = codes.tolist()
    shared = np.array(common_prefixes(w, order), np.int64)
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    root: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    found, seeds, level = [], [], -1

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    def settle() -> None:
        """Keep seeds that are still neighbours once all unions of their LCP are done."""
        for i, j in seeds:
            own = places[find(i)]
            if own[bisect_left(own, i) + 1] == j:
                found.append((i, j - i + level, j - i))
        seeds.clear()

    for edge, size in zip(edges.tolist(), shared[edges].tolist()):
        if size != level:
            settle()
            level = size
        a, b = find(order[edge - 1]), find(order[edge])
        large, small = places.pop(a, None) or [a], places.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        last = len(small) - 1
        near = []
        for k, x in enumerate(small):
            at = bisect_left(large, x)
            if at and (not k or small[k - 1] < large[at - 1]):
                near.append((large[at - 1], x))
            if at < len(large) and (k == last or small[k + 1] > large[at]):
                near.append((x, large[at]))
        for i, j in near:
            d = j - i
            if d * (min_repeats - 1) <= size and d + size >= min_words and (not i or w[i - 1] != w[j - 1]):
                seeds.append((i, j))
        if small[0] > large[-1]:
            large += small
        else:
            for x in small:
                insort(large, x)
        root[b] = a
        places[a] = large
    settle()
    return sorted(found)


def _repeats(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which some ``size`` words in a row occur twice; rarely one more."""
    rolled, span = words + text.astype(np.uint64) * wordbytes.PLACES[1], 1
    while 2 * span <= size:
        rolled = rolled[:-span] * wordbytes.PLACES[2] + (rolled[span:] ^ (rolled[span:] >> np.uint64(31))) * wordbytes.PLACES[3]
        span *= 2
    return np.unique(text[:len(rolled)][pd.Series(rolled).duplicated().to_numpy()])


def slice_runs(data: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS,
               min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, dict[int, list[tuple[int, int, int]]]]:
    """Words of each text in a slice, and runs of the texts that have any."""
    starts, lengths = wordbytes.spans(SPACE[data], offsets)
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.searchsorted(text, np.arange(len(offsets)))
    runs = {}
    if len(starts) >= min_words:
        words = wordbytes.exact_hashes(data, starts, lengths)
        for k in _repeats(words, text, min_words * (min_repeats - 1) // min_repeats).tolist():
            if own := runs_of(pd.factorize(words[first[k]:first[k + 1]])[0], min_words, min_repeats):
                runs[k] = own
    return np.diff(first), runs


def without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of a text joined by single spaces; of each run only the first period is left."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def find_runs(text: Column, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Column:
    """Struct of ``n_words``, ``runs`` (start, length, period in words; by start, then period) and the collapsed ``text``."""

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, runs, collapsed = [np.zeros(0, np.int64)], [], []
            for data, offsets in text_slices(texts):
                n_words, own = slice_runs(data, offsets, min_words, min_repeats)
                counts.append(n_words)
                raw = data.tobytes()
                for k, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own.get(k, ())])
                    collapsed.append(without_repeats(raw[a:b], own.get(k, [])).decode())
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), pa.array(runs, pa.list_(RUN_ARROW)),
                                              pa.array(collapsed, pa.string())], ["n_words", "runs", "text"])

    return search(text)


def collapse_runs(docs: DataFrame, text_col: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Add ``periodic``: each document's words, its periodic runs, and its text with one period left of each run.

    A run is a stretch of at least ``min_words`` words in which words one
    period apart are equal, at least ``min_repeats`` periods long, that no
    neighbouring word continues.  Words are separated by ASCII white space and
    compared as they are.  Every text is worked on alone, so no rows are
    shuffled and no text can crowd a task of other rows.  Null texts count as
    empty, which have no words and no runs.  A column named ``periodic`` is
    replaced; all rows, repeated ones too, and all other columns stay.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn("periodic", find_runs(F.col(f"`{text_col}`"), min_words, min_repeats))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of runs, its run with most repeats, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is length by period in thousandths, rounded down.  Of
    equal exponents the run that starts first counts, then the shorter period.
    """
    best = F.reduce("runs", F.lit(None).cast(RUN), lambda top, r: F.when(
        top.isNull() | (r["length"] * top["period"] > top["length"] * r["period"]), r).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))).select("id", "periodic.*")
    return found.withColumn("best", best).select(
        F.col("id").alias(id_col), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
