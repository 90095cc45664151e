"""A dictionary of all words of a corpus, kept in mapped parts, that numbers words from 0 without gaps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from texspark.llm import wordbytes
from texspark.llm.mapped import count_keys, load_array, parts_for, save_array, save_first, shared_folder
from texspark.llm.quality import SPACE
from texspark.session import ship_package

#: Space for white space, and lower case for A-Z.
LOWER = np.where((SPACE >= 65) & (SPACE <= 90), SPACE + 32, SPACE).astype(np.uint8)
#: Stands for the end of a text where ends are counted as words.
END = np.uint64(2 ** 64 - 1)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACE, ends: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in a slice of texts, and where each text's words begin and end."""
    data = letters[data]
    starts, lengths = wordbytes.spans(data, offsets)
    words = wordbytes.exact_hashes(data, starts, lengths)
    first = np.searchsorted(starts, offsets)
    if ends:
        words, first = np.insert(words, first[1:], END), first + np.arange(len(first))
    return words, first


@dataclass(frozen=True)
class Vocabulary:
    """Sorted word hashes and their counts in parts by hash range; a word's number is its place over all parts."""

    folder: str
    parts: int
    size: int
    tokens: int

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word hash; -1 and 0 for words that the corpus lacks."""
        codes, values, _ = wordbytes.distinct(words)
        order = np.argsort(values)
        values = values[order]
        number, count = np.full(len(values), -1, np.int64), np.zeros(len(values), np.int64)
        part, first = part_of(values, self.parts), load_array(f"{self.folder}/first.npy")
        for p in np.unique(part).tolist():
            if first[p] == first[p + 1]:
                continue
            a, b = np.searchsorted(part, [p, p + 1]).tolist()
            known = load_array(f"{self.folder}/{p}-hashes.npy")
            at = np.minimum(np.searchsorted(known, values[a:b]), len(known) - 1)
            found = known[at] == values[a:b]
            number[a:b] = np.where(found, at + first[p], -1)
            count[a:b] = np.where(found, load_array(f"{self.folder}/{p}-counts.npy")[at], 0)
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return number[back][codes], count[back][codes]


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Parts are equal ranges of hashes, so they hold about as many words each."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def build_vocabulary(texts: DataFrame, text_col: str = "text", lower: bool = False, ends: bool = False) -> Vocabulary:
    """Number the distinct words of all texts.

    Words are told apart by 64-bit hashes; among a billion words, the chance
    that any two share one is under 3 %.  ``lower`` folds A-Z, ``ends`` counts
    each text's end as a word.  Null texts have no words.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder, parts, letters = shared_folder(spark, "vocabulary"), parts_for(texts, text_col), LOWER if lower else SPACE

    def keys_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, _ = word_hashes(data, offsets, letters, ends)
        return part_of(words, parts), words

    def save(part: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        save_array(f"{folder}/{part}-hashes.npy", keys)
        save_array(f"{folder}/{part}-counts.npy", counts)
        return {"part": part, "size": len(keys), "tokens": int(counts.sum())}

    rows = count_keys(texts, keys_of, save, "part long, size long, tokens long", text_col)
    return Vocabulary(folder, parts, save_first(folder, parts, rows), sum(r.tokens for r in rows))
