"""Log-probabilities of texts under a smoothed n-gram model of the whole corpus, kept as an Elias-Fano trie in mapped files."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm.common import text_slices
from texspark.llm.labelled import remainder
from texspark.llm.mapped import count_keys, load_array, parts_for, save_array, save_first, shared_folder
from texspark.llm.vocabulary import LOWER, Vocabulary, build_vocabulary, word_hashes
from texspark.session import read_table, ship_package

#: Longest n-grams of the model.
ORDER = 3
#: Steps of a power of ten in quantised weights; 16 bits reach down to 1e-16.
STEPS = 4096
#: Bytes of text that are scored at once.
SCORED_BYTES = 8_000_000
SCORE = "struct<n_tokens: long, n_known: long, base_score: double, score: double>"
#: Bits set in each byte, and the place of its k-th set bit.
ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
BIT_COUNT = ONES.sum(axis=1, dtype=np.uint8)
BIT_PLACE = np.argsort(1 - ONES, axis=1, kind="stable").astype(np.uint8)


def quantised(weights: np.ndarray) -> np.ndarray:
    """Weights in (0, 1] as rounded logarithms."""
    return np.minimum(np.rint(-STEPS * np.log10(weights)), 65535).astype(np.uint16)


def weights_of(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (codes.astype(np.float64) / -STEPS)


class EliasFano:
    """A rising sequence in about 2 + log2(largest / length) bits a number.

    The low bits of all numbers are stored side by side.  The high bits are
    gaps in unary: number i sets bit ``high + i``.  Every 64 bits, ``ranks`` has
    how many bits are set before.
    """

    def __init__(self, high: np.ndarray, ranks: np.ndarray, low: np.ndarray):
        self.high, self.ranks, self.width, self.low = high, ranks, int(low[0]), low[1:]

    @staticmethod
    def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, top = max(1, len(numbers)), int(numbers[-1]) if len(numbers) else 0
        width = max(0, (top // n).bit_length() - 1)
        bits = np.zeros(((top >> width) + n) // 64 * 64 + 64, np.uint8)
        bits[(numbers >> width) + np.arange(len(numbers))] = 1
        high = np.packbits(bits, bitorder="little")
        ranks = np.concatenate([[0], np.cumsum(BIT_COUNT[high].reshape(-1, 8).sum(axis=1))]).astype(np.uint32)
        low = (numbers[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel()
        return high, ranks, np.concatenate([[width], np.packbits(low, bitorder="little"), np.zeros(8)]).astype(np.uint8)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ranks, places, "right") - 1
        left = (places - self.ranks[word]).astype(np.int64)
        octets = self.high.reshape(-1, 8)[word]
        before = np.cumsum(BIT_COUNT[octets], axis=1, dtype=np.int64)
        octet = (before <= left[:, None]).sum(axis=1)
        row = np.arange(len(places))
        left -= np.where(octet, before[row, octet - 1], 0)
        high = word * 64 + octet * 8 + BIT_PLACE[octets[row, octet], left] - places
        at = places * self.width
        low = np.ascontiguousarray(self.low[(at >> 3)[:, None] + np.arange(8)]).view("<u8").ravel() >> (at & 7).astype(np.uint64)
        return high << self.width | (low & np.uint64((1 << self.width) - 1)).astype(np.int64)


def successor(words: np.ndarray, first: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of the first word that is ``wanted`` or larger in each range of sorted words."""
    low, size = first.copy(), end - first
    open_ = np.flatnonzero(size > 0)
    while len(open_):
        half = size[open_] >> 1
        middle = low[open_] + half
        less = words[middle] < wanted[open_]
        low[open_] = np.where(less, middle + 1, low[open_])
        size[open_] = np.where(less, size[open_] - half - 1, half)
        open_ = open_[size[open_] > 0]
    return low


@dataclass(frozen=True)
class Level:
    """All n-grams of one length, numbered by context and last word.

    Contexts are the n-grams one word shorter, by number.  A part holds
    ``span`` contexts: pointers to where each one's words begin, these words,
    the weight of each, and the weight that each context leaves to shorter ones.
    """

    folder: str
    span: int
    size: int

    def look_up(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of each n-gram (-1 if unseen), its own weight, and the weight of the shorter one; contexts may be -1."""
        number, own, rest = np.full(len(words), -1, np.int64), np.zeros(len(words)), np.ones(len(words))
        order = np.argsort(contexts, kind="stable")
        part, begins = contexts[order] // self.span, load_array(f"{self.folder}/first.npy")
        for p in np.unique(part).tolist():
            if p < 0 or begins[p] == begins[p + 1]:
                continue
            at = order[slice(*np.searchsorted(part, [p, p + 1]))]
            load = lambda name: load_array(f"{self.folder}/{p}-{name}.npy")
            local, known = contexts[at] - p * self.span, load("words")
            distinct, back = np.unique(local, return_inverse=True)
            pointers = EliasFano(load("high"), load("ranks"), load("low"))
            first, end = pointers[distinct][back], pointers[distinct + 1][back]
            place = np.minimum(successor(known, first, end, words[at]), len(known) - 1)
            found = (first < end) & (place < end) & (known[place] == words[at])
            number[at] = np.where(found, place + begins[p], -1)
            own[at] = np.where(found, weights_of(load("own")[place]), 0)
            rest[at] = np.where(first < end, weights_of(load("rest")[local]), 1)
        return number, own, rest


@dataclass(frozen=True)
class NgramTrie:
    """A vocabulary, which is the first level, and the levels of longer n-grams."""

    words: Vocabulary
    levels: tuple[Level, ...] = ()

    def walk(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each word: its number, its count, the number of the longest n-gram that it ends, and its probability."""
        number, count = self.words.look_up(words)
        place, chance = number, (count + 1) / (self.words.tokens + self.words.size + 1)
        for level in self.levels:
            place, own, rest = level.look_up(contexts_of(place, first), number)
            chance = own + rest * chance
        return number, count, place, chance


def contexts_of(places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What stands before each word of its own text; -1 before a text's first word."""
    before = np.concatenate([[-1], places[:-1]])[:len(places)]
    before[first[:-1][first[:-1] < len(places)]] = -1
    return before


def build_trie(texts: DataFrame, text_col: str = "text", order: int = ORDER) -> NgramTrie:
    """Count all n-grams of up to ``order`` words in all texts, level by level, and smooth them (Witten-Bell).

    A context seen C times with T different words gives a word seen c times
    the weight ``c / (C + T)`` and leaves ``T / (C + T)`` to the context
    without its first word; single words have add-one probabilities.  Texts
    are lower-cased (A-Z) and end with an end word.  The model grows with the
    corpus: no n-gram is dropped, and no task or the driver ever holds a level.
    """
    trie = NgramTrie(build_vocabulary(texts, text_col, lower=True, ends=True))
    for _ in range(order - 1):
        trie = NgramTrie(trie.words, (*trie.levels, _next_level(texts, text_col, trie)))
    return trie


def _next_level(texts: DataFrame, text_col: str, trie: NgramTrie) -> Level:
    contexts, n_words = trie.levels[-1].size if trie.levels else trie.words.size, max(1, trie.words.size)
    parts = max(1, min(contexts, parts_for(texts, text_col)))
    folder, span = shared_folder(texts.sparkSession, "ngrams"), max(1, -(-contexts // parts))

    def keys_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, first = word_hashes(data, offsets, LOWER, ends=True)
        number, _, place, _ = trie.walk(words, first)
        context = contexts_of(place, first)
        number, context = number[context >= 0], context[context >= 0]
        return context // span, (context % span * n_words + number).astype(np.uint64)

    def save(part: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        context, words = np.divmod(keys.astype(np.int64), n_words)
        pointers = np.searchsorted(context, np.arange(span + 2))
        kinds, total = np.diff(pointers[:-1]), np.bincount(context, counts, span)
        seen = np.maximum(1, total + kinds)
        arrays = dict(zip(("high", "ranks", "low"), EliasFano.encode(pointers)))
        arrays |= {"words": words.astype(np.min_scalar_type(n_words)), "own": quantised(counts / seen[context]),
                   "rest": quantised(np.where(kinds > 0, kinds / seen, 1))}
        for name, array in arrays.items():
            save_array(f"{folder}/{part}-{name}.npy", array)
        return {"part": part, "size": len(keys)}

    return Level(folder, span, save_first(folder, parts, count_keys(texts, keys_of, save, "part long, size long", text_col)))


def text_scores(text: Column, trie: NgramTrie) -> Column:
    """Tokens, known tokens, and log10 probability of each text under single words (``base_score``) and the model (``score``)."""

    @F.arrow_udf(SCORE)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [np.zeros((4, 0))]
            for data, offsets in text_slices(texts, SCORED_BYTES):
                words, first = word_hashes(data, offsets, LOWER, ends=True)
                _, count, _, chance = trie.walk(words, first)
                base = np.log10((count + 1) / (trie.words.tokens + trie.words.size + 1))
                found.append(np.stack([np.add.reduceat(x, first[:-1]) for x in (np.ones(len(words)), count > 0, base, np.log10(chance))
                                       ]) if len(words) else np.zeros((4, 0)))
            n, known, base, full = np.concatenate(found, axis=1)
            yield pa.StructArray.from_arrays([pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(full)],
                                             ["n_tokens", "n_known", "base_score", "score"])

    return score(text)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of the corpus; a seventh of the documents is held out of the model.

    Documents with a low score for their length are unlike the rest of the
    corpus.  Null texts count as empty and consist of their end.
    """
    held_out = remainder(F.col("doc_id"), 7) == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    ship_package(spark)
    trie = build_trie(docs.filter("not held_out").select("text"))
    return docs.withColumn("s", text_scores(F.col("text"), trie)).select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(trie.words.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")
