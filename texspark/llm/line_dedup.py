"""Removing longer passages that repeat across a corpus, found by content-defined chunks of lines."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from texspark.llm import wordbytes
from texspark.llm.common import limit_batches, numbered_columns, row_key, text_slices, written
from texspark.llm.mapped import MappedRows, count_keys, load_array, parts_for, save_array, shared_folder
from texspark.llm.quality import SPACE
from texspark.llm.vocabulary import part_of
from texspark.session import read_table, ship_package

#: Repeated passages of fewer words stay.
MIN_WORDS = 30
#: Of so many words in a row one at least begins a line, and of so many lines in a row one at least begins a chunk.
LINE_CHOICE, CHUNK_CHOICE = 5, 3
#: Words that a chunk has at least.
CHUNK_WORDS = 22
#: Bytes on either side of a repeated run of chunks that are compared as well, as passages rarely end with a chunk.
MARGIN = 240
#: Bytes of text that are hashed at once; each takes some 20 bytes of memory meanwhile.
HASHED_BYTES = 500_000
#: Pieces of text that are saved together; most are a few hundred bytes long.
PART_PIECES = 50_000
#: Ranks after all others, for places where no chunk begins.
OUTSIDE = np.uint64(1 << 63)
SPAN = "array<struct<start: int, end: int, hash: long>>"
PIECES = "array<struct<start: int, end: int, skip: int, bytes: binary>>"
WITHOUT = "struct<text: string, removed_bytes: long>"


def chunks_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chunks of texts that lie one after another: text number, first byte and end in the text, and hash.

    Lines end at line breaks; longer ones are wrapped before words whose hash
    is the least of their neighbours.  A rolling hash over each line and the next
    chooses, in the same way, the lines at which chunks begin.  A chunk ends where
    another one begins, ``CHUNK_WORDS`` words on or later.  Equal passages are thus cut
    alike, whatever stands around them, and a passage of 50 words holds a chunk.
    """
    starts, lengths = wordbytes.spans(SPACE[data], offsets)
    if len(starts) < CHUNK_WORDS:
        return (np.zeros(0, np.int64),) * 4
    ends = starts + lengths
    text = np.searchsorted(offsets, starts, "right") - 1
    # Hashes are sums over powers, so those of words and of the white space between them come from running sums.
    along, back = powers(max(len(data), len(starts)) + 1), powers(max(len(data), len(starts)) + 1, inverse=True)
    letters = np.zeros(len(data) + 1, np.uint64)
    letters[1:] = data
    letters[1:] += np.uint64(1)
    letters[1:] *= along[:len(data)]
    np.cumsum(letters, out=letters)
    words = _mixed((letters[ends] - letters[starts]) * back[starts])
    spaces = (letters[starts[1:]] - letters[ends[:-1]]) * back[ends[:-1]]
    breaks = np.flatnonzero(data == 10)
    broken = np.searchsorted(breaks, starts[1:]) > np.searchsorted(breaks, ends[:-1])
    new_line = np.concatenate([[True], broken | (text[1:] != text[:-1])])
    line = np.flatnonzero(new_line | _least_of_neighbours(words >> np.uint64(1), LINE_CHOICE))
    after = _mixed(words + np.append(spaces, np.uint64(0)) * wordbytes.PLACES[1])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(after * along[:len(words)], dtype=np.uint64)])

    def rolled(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` up to ``end``, with the white space between them, wherever they stand."""
        own = sums[end - 1] - sums[first] + words[end - 1] * along[end - 1]
        return _mixed(own * back[first])

    following = np.append(line[2:], [len(words)] * 2)[:len(line)]
    whole = text[line] == text[following - 1]
    ranks = np.where(whole, rolled(line, following) >> np.uint64(1), OUTSIDE)
    begins = line[whole & _least_of_neighbours(ranks, CHUNK_CHOICE)]
    cut = np.zeros(len(words) + 1, bool)
    cut[begins] = cut[np.searchsorted(text, np.arange(len(offsets)))] = True  # texts end chunks, too
    cuts = np.flatnonzero(cut)
    last = np.searchsorted(cuts, begins + CHUNK_WORDS)
    begins, stops = begins[last < len(cuts)], cuts[last[last < len(cuts)]]
    inside = text[begins] == text[stops - 1]
    begins, stops = begins[inside], stops[inside]
    owner = text[begins]
    return owner, starts[begins] - offsets[owner], ends[stops - 1] - offsets[owner], rolled(begins, stops)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """At least ``n`` powers of the hashes' base modulo 2 ** 64, or of its inverse."""
    return _powers(1 << max(n.bit_length(), HASHED_BYTES.bit_length()), inverse)


@lru_cache(2)
def _powers(n: int, inverse: bool) -> np.ndarray:
    base = int(wordbytes.PLACES[2])
    factors = np.full(n, pow(base, -1, 1 << 64) if inverse else base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


def _least_of_neighbours(ranks: np.ndarray, choice: int) -> np.ndarray:
    """Whether each rank is the least of any ``choice`` neighbours that it is among."""
    edge = np.full(choice - 1, OUTSIDE)
    padded = np.concatenate([edge, ranks, edge])
    least = padded[:len(ranks) + choice - 1].copy()
    for k in range(1, choice):
        np.minimum(least, padded[k:k + len(least)], out=least)
    highest = least[:len(ranks)].copy()
    for k in range(1, choice):
        np.maximum(highest, least[k:k + len(ranks)], out=highest)
    return ranks == highest


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """Hashes whose high and low bits all depend on all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * wordbytes.PLACES[0]
    return hashes ^ (hashes >> np.uint64(29))


def _repeated_chunks(texts: DataFrame) -> tuple[str, int, frozenset[int]]:
    """Hashes of all chunks that occur more than once, saved in parts: folder, number of parts, and parts that have any."""
    folder, parts = shared_folder(texts.sparkSession, "repeated-chunks"), parts_for(texts)

    def keys_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chunk = chunks_of(data, offsets)[3].view(np.uint64)
        return part_of(chunk, parts), chunk

    def save(part: int, keys: np.ndarray, counts: np.ndarray) -> dict:
        save_array(f"{folder}/{part}.npy", keys[counts > 1])
        return {"part": part, "size": int((counts > 1).sum())}

    return folder, parts, frozenset(r.part for r in count_keys(texts, keys_of, save, "part long, size long", slice_bytes=HASHED_BYTES) if r.size)


def _repeated_spans(text: Column, repeated: tuple[str, int, frozenset[int]]) -> Column:
    """Chunks of each text that occur elsewhere in the corpus or twice in the text."""
    folder, parts, filled = repeated

    @F.arrow_udf(SPAN)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [pa.array([], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("hash", pa.int64())])))]
            for data, offsets in text_slices(texts, HASHED_BYTES):
                owner, start, end, chunk = chunks_of(data, offsets)
                part, found = part_of(chunk.view(np.uint64), parts), np.zeros(len(chunk), bool)
                for p in filled.intersection(np.unique(part).tolist()):
                    own, known = np.flatnonzero(part == p), load_array(f"{folder}/{p}.npy")
                    at = np.minimum(np.searchsorted(known, chunk[own].view(np.uint64)), len(known) - 1)
                    found[own] = known[at] == chunk[own].view(np.uint64)
                spans = pa.StructArray.from_arrays([pa.array(start[found].astype(np.int32)), pa.array(end[found].astype(np.int32)),
                                                    pa.array(chunk[found].view(np.int64))], ["start", "end", "hash"])
                out.append(pa.ListArray.from_arrays(np.searchsorted(owner[found], np.arange(len(offsets))).astype(np.int32), spans))
            yield pa.concat_arrays(out)
            pa.default_memory_pool().release_unused()

    return cut(text)


def _first_places(chunk: Column, first: MappedRows) -> Column:
    """Where each chunk stands first; looked up, as all copies of a frequent chunk would meet in one task of a join."""

    @F.arrow_udf("struct<first_key: long, first_start: int>")
    def find(chunks: pa.Array) -> pa.Array:
        owner, found = first.look_up(chunks.to_numpy(zero_copy_only=False), ["first_key", "first_start"])
        back = np.argsort(owner)
        return pa.StructArray.from_arrays([pa.array(np.asarray(found[c])[back], t) for c, t in (("first_key", pa.int64()), ("first_start", pa.int32()))],
                                          ["first_key", "first_start"])

    return find(chunk)


def _runs(matches: DataFrame) -> DataFrame:
    """Join overlapping chunks of a text that overlap alike in the earlier text as well."""
    own = ["key", "first_key", "shift"]
    along = Window.partitionBy(*own).orderBy("start")
    parted = F.col("start") > F.coalesce(F.lag("end").over(along), F.lit(-1))
    return (matches.withColumn("shift", F.expr("start - first_start")).withColumn("run", F.when(parted, F.col("start")))
            .withColumn("run", F.last("run", ignorenulls=True).over(along)).groupBy(*own, "run").agg(F.max("end").alias("end"))
            .select("key", F.col("run").alias("start"), "end", "first_key", F.expr("run - shift").alias("first_start"),
                    F.expr("end - shift").alias("first_end")))


def _pieces(key: Column, text: Column, wanted: MappedRows) -> Column:
    """The wanted spans of each text with a margin on both sides; ``skip`` is the length of the first margin."""

    @F.arrow_udf(PIECES)
    def cut(keys: pa.Array, texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        owner, spans = wanted.look_up(keys.to_numpy(zero_copy_only=False), ["start", "end"])
        raw: dict[int, bytes] = {}
        for k, start, end in zip(owner.tolist(), *(np.asarray(spans[c]).tolist() for c in ("start", "end"))):
            if k not in raw:
                raw = {k: texts[k].as_py().encode()}
            out[k].append({"start": start, "end": end, "skip": min(MARGIN, start), "bytes": raw[k][max(0, start - MARGIN):end + MARGIN]})
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("skip", pa.int32()), ("bytes", pa.binary())])))

    return cut(key, text)


def common_start(a: bytes, b: bytes) -> int:
    """How many bytes two strings begin with alike, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def common_span(a: bytes, a_skip: int, b: bytes, b_skip: int, size: int) -> tuple[int, int] | None:
    """How far around the given span ``b`` equals ``a``, as whole words, from the start of the span; None if it differs inside."""
    if a[a_skip:a_skip + size] != b[b_skip:b_skip + size]:
        return None
    low = common_start(a[:a_skip][::-1], b[:b_skip][::-1])
    high = size + common_start(a[a_skip + size:], b[b_skip + size:])
    space = b" \t\n\r\x0b\x0c"
    at, end = b_skip - low, b_skip + high
    if b[at - 1] not in space if at else b_skip == MARGIN:  # a full margin may begin inside a word
        while at < b_skip and b[at] not in space:
            at += 1
    if b[end] not in space if end < len(b) else end == b_skip + size + MARGIN:
        while end > b_skip + size and b[end - 1] not in space:
            end -= 1
    while at < b_skip and b[at] in space:  # white space around the passage keeps its neighbours apart
        at += 1
    while end > b_skip + size and b[end - 1] in space:
        end -= 1
    return (at - b_skip, end - b_skip) if len(b[at:end].split(None, MIN_WORDS)) >= MIN_WORDS else None


def _without(key: Column, text: Column, runs: MappedRows, pieces: MappedRows) -> Column:
    """Texts without those runs that equal their earlier place, byte by byte."""

    @F.arrow_udf(WITHOUT)
    def cut(keys: pa.Array, texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()  # of the batch before
        return pa.concat_arrays([some(keys.slice(k, 500), texts.slice(k, 500)) for k in range(0, max(1, len(keys)), 500)])

    def some(keys: pa.Array, texts: pa.Array) -> pa.Array:
        out = [(t, 0) for t in texts.to_pylist()]
        owner, own = runs.look_up(keys.to_numpy(zero_copy_only=False), ["start", "end", "piece"])
        own = {c: np.asarray(values).tolist() for c, values in own.items()}
        cuts: dict[int, list[tuple[int, int]]] = {}
        raw: dict[int, bytes] = {}
        wanted = np.array(own["piece"], np.int64)
        for first in range(0, len(owner), 1000):
            which, earlier = pieces.look_up(wanted[first:first + 1000], ["skip", "bytes"])
            for k, skip, piece in zip((which + first).tolist(), np.asarray(earlier["skip"]).tolist(), earlier["bytes"]):
                row, start, end = int(owner[k]), own["start"][k], own["end"][k]
                if row not in raw:
                    raw[row] = out[row][0].encode()
                text, lead = raw[row], min(MARGIN, start)
                if span := common_span(piece, skip, text[start - lead:end + MARGIN], lead, end - start):
                    cuts.setdefault(row, []).append((start + span[0], start + span[1]))
        for row, spans in cuts.items():
            kept, at = [], 0
            for start, end in sorted(spans):
                kept.append(raw[row][at:max(at, start)])
                at = max(at, end)
            new = b"".join([*kept, raw[row][at:]])
            out[row] = new.decode(), len(raw[row]) - len(new)
        return pa.StructArray.from_arrays([pa.array([t for t, _ in out], pa.string()), pa.array([n for _, n in out], pa.int64())],
                                          ["text", "removed_bytes"])

    return cut(key, text)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut passages out of texts that stand in an earlier text, too; all documents and columns stay.

    Chunks of lines are chosen by their content, so text put in before a
    passage changes no choice inside it.  Chunks are counted first, and only
    those that occur more than once go on.  Such a chunk counts as repeated
    everywhere but at its first place (smallest id, then earliest in the text).
    Runs of such chunks are compared byte by byte with the first place and grown
    over equal bytes next to them.  As every removed passage equals one at an
    earlier place, its first copy always stays.  Nearly every repeated passage
    of 50 words is found, and many of those of ``MIN_WORDS`` to 49.

    Texts are never shuffled: tasks look up a text's runs, and the bytes at
    their first places, in mapped files.

    Adds ``removed_bytes``, replacing a column of that name.  Null texts become
    empty; repeated rows, which share all values, share the result as well.
    """
    ship_package(docs.sparkSession)
    limit_batches(docs.sparkSession)
    names = numbered_columns([c for c in docs.columns if c != "removed_bytes"])
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]).withColumn(
        "text", F.coalesce(names[text_col], F.lit(""))).withColumn("key", row_key(F.col(names[id_col]), F.col("text")))
    chunks = written(rows.select(F.col(names[id_col]).alias("id"), "key", F.explode(_repeated_spans(F.col("text"), _repeated_chunks(rows)))
                                 .alias("c")).select("id", "key", "c.*"), "line-chunks")
    first = (chunks.groupBy("hash").agg(F.min(F.struct("id", "key", "start")).alias("first"))
             .select("hash", F.col("first.key").alias("first_key"), F.col("first.start").alias("first_start")))
    matches = (chunks.withColumn("first", _first_places(F.col("hash"), MappedRows(first, "hash", "line-firsts")))
               .select("key", "start", "end", "first.*").filter("key <> first_key or start <> first_start"))
    place = ["first_key", "first_start", "first_end"]
    runs = written(_runs(matches).withColumn("piece", F.xxhash64(*place)), "line-runs")
    wanted = MappedRows(runs.select(*place).distinct().toDF("key", "start", "end"), "key", "line-places")
    found = written(rows.select("key", F.explode(_pieces(F.col("key"), F.col("text"), wanted)).alias("p"))
                    .select(F.xxhash64("key", "p.start", "p.end").alias("piece"), "p.skip", "p.bytes"), "line-pieces")
    pieces = MappedRows(found.dropDuplicates(["piece"]), "piece", "line-bytes", part_rows=PART_PIECES)
    done = rows.withColumn("new", _without(F.col("key"), F.col("text"), MappedRows(runs.select("key", "start", "end", "piece"), "key", "line-cuts"), pieces))
    return done.select(*[F.col("new.text" if c == text_col else n).alias(c) for c, n in names.items()],
                       F.col("new.removed_bytes").alias("removed_bytes"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the longer passages that an earlier document has as well."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
