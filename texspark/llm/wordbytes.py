"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash

#: One odd multiplier for each place in a word; places repeat after 64 bytes.
PLACES = np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def spans(data: np.ndarray, offsets: np.ndarray, gap: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the words in texts that lie one after another; ``gap`` is the byte between words."""
    inside = data != gap
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]])[:len(data)]
    after = np.concatenate([inside[1:], [False]])[:len(data)]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends - starts


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes one after another, where each word begins there, and each byte's place in its word."""
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    return data[np.repeat(starts, lengths) + place], begins, place


def hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters, begins, place = gather(data, starts, lengths)
    return np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * PLACES[place & 63], begins)


def exact_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that tells words of any length apart, also where letters swap places 64 bytes apart."""
    found = hashes(data, starts, lengths)
    for k in np.flatnonzero(lengths > len(PLACES)).tolist():
        found[k] = xxhash.xxh64_intdigest(data[starts[k]:starts[k] + lengths[k]].tobytes())
    return found


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key's number, the distinct keys by number, and where each is first seen."""
    codes, values = pd.factorize(keys)
    first = np.zeros(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(keys))[::-1]
    return codes, values, first
