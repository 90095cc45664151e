"""Near-duplicate groups by SimHash: 64-bit fingerprints of word shingles, linked at a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm.common import row_key, word_blocks, written
from texspark.llm.components import connected_components
from texspark.session import read_table, ship_package

BITS = 64
#: Runs of equal block keys up to this length are compared pair by pair, longer ones by growing components.
SHORT_RUN = 8


def set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes (rows of 8 bytes) have each bit set, highest bit first."""
    whole = len(hashes) // 255 * 255  # sums of 255 bits fit into a byte
    bits = np.unpackbits(hashes, axis=1)
    return (bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
            + bits[whole:].sum(axis=0, dtype=np.uint8))


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of a text: bit k is 1 if it is set in over half of the shingles' XXH64 values.

    A-Z are lower-cased, words are separated by ASCII white space, shingles
    count as often as they occur.  Fewer words than a shingle hash as one
    sequence; no words (or null) give 0.
    """
    digest, ones, n, tail = xxhash.xxh64_digest, np.zeros(BITS, np.int64), 0, []
    for words in word_blocks((text or "").encode().lower()):
        words = tail + words
        if len(words) >= shingle:
            joined = b" ".join(words)
            starts = [0, *accumulate([len(w) + 1 for w in words])]
            hashes = b"".join([digest(joined[s:e - 1], seed) for s, e in zip(starts, starts[shingle:])])
            ones += set_bits(np.frombuffer(hashes, np.uint8).reshape(-1, 8))
            n += len(hashes) // 8
        tail = words[max(0, len(words) - shingle + 1):]
    if not n and tail:
        return int.from_bytes(digest(b" ".join(tail), seed))
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes())


def simhash(text: Column, shingle: int = 4, seed: int = 42) -> Column:
    """The fingerprint of a text column as a long holding the 64 bits."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t.as_py(), shingle, seed) for t in texts], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return prints(text)


def block_masks(max_distance: int, bits: int = BITS) -> list[int]:
    """Masks of which one at least covers only equal bits of any two fingerprints within ``max_distance``.

    With ``max_distance + 2`` blocks, two blocks stay untouched by the
    differing bits, so each mask joins two blocks; that keeps chance meetings
    rare when there are very many fingerprints.
    """
    blocks = max_distance + 2
    edges = [round(k * bits / blocks) for k in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(masks, 2)]


def _grow(prints: np.ndarray, max_distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect a run of fingerprints just as all its close pairs would, at most one per fingerprint."""
    left = prints
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(left ^ at) <= max_distance
            if near.any():
                for x in left[near]:
                    yield at, x
                front.extend(left[near])
                left = left[~near]


def run_links(keys: np.ndarray, prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal keys, enough to connect what lies within ``max_distance`` there."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    run = np.repeat(np.arange(len(starts)), sizes)
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    a, b = [], []
    for step in range(1, min(SHORT_RUN, len(keys))):
        near = (run[step:] == run[:-step]) & short[step:] & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= max_distance)
        a.append(prints[:-step][near])
        b.append(prints[step:][near])
    for k in np.flatnonzero(sizes > SHORT_RUN):
        pairs = np.array(list(_grow(prints[starts[k]:starts[k] + sizes[k]], max_distance)), dtype=np.uint64).reshape(-1, 2)
        a.append(pairs[:, 0])
        b.append(pairs[:, 1])
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def close_links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints in column ``fp`` as all close pairs would.

    Fingerprints are dealt out by their block keys and sorted, so that
    possible partners stand side by side.  A run of equal keys holds each
    fingerprint once (8 bytes), however many documents share it.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in block_masks(max_distance)]
    keyed = (prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("part"))
        for k, m in enumerate(masks)])).alias("k"))
        .select(F.xxhash64("k.block", "k.part").alias("key"), "fp")
        .repartition("key").sortWithinPartitions("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            a, b = run_links(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = batch.column(0).to_numpy()
            fps = batch.column(1).to_numpy().view(np.uint64)
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))  # the last run may go on in the next batch
            if held and (cut or held[-1][0][-1] != keys[0]):
                done = int(np.searchsorted(keys, held[-1][0][-1], "right"))
                held.append((keys[:max(cut, done)], fps[:max(cut, done)]))
                cut = max(cut, done)
                yield close()
                held = []
            elif cut:
                held = [(keys[:cut], fps[:cut])]
                yield close()
                held = []
            if cut < len(keys):
                held.append((keys[cut:], fps[cut:]))
        if held:
            yield close()

    return keyed.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, at ``max_distance`` bits or fewer.

    Returns one row per document: ``id_col``, ``row_key`` (of id and text),
    ``fp``, ``root``, the fingerprint that stands for the group, and
    ``component_id``, the smallest id in the group.  Null ids take part but
    name a group only if it has no other id (then null), so only ``root`` tells
    groups apart if ids are missing or stand on several texts.  Texts
    without words share fingerprint 0.  Repeated rows share a result; an empty
    table gives an empty one.  Other columns of ``docs`` are not read.
    """
    ship_package(docs.sparkSession)
    own = written(docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text_col)).alias("row_key"),
                              simhash(F.col(text_col), shingle).alias("fp")), "simhash-prints")
    distinct = own.groupBy("fp").agg(F.min("id").alias("low"))
    roots = connected_components(close_links(distinct.select("fp"), max_distance)).withColumnRenamed("node", "fp")
    named = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = named.groupBy("root").agg(F.min("low").alias("component_id"))
    member = named.join(groups, "root").select("fp", "root", "component_id")
    return own.join(member, "fp").select(F.col("id").alias(id_col), "row_key", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id; columns as in ``docs``.

    Of repeated rows one stays, and so does one row of every group that has no id.
    """
    id_col, text_col = settings.get("id_col", "doc_id"), settings.get("text_col", "text")
    groups = near_duplicates(docs, **settings)
    best = (groups.filter(F.col(id_col).eqNullSafe(F.col("component_id")))
            .groupBy("root").agg(F.min("row_key").alias("_kept_key")).select("_kept_key"))
    kept = docs.withColumn("_own_key", row_key(F.col(id_col), F.col(text_col))).join(
        best, F.col("_own_key") == F.col("_kept_key"))
    return kept.dropDuplicates(["_own_key"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group, for keeping one document of every group."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
