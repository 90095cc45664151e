"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm.common import written
from texspark.session import read_table, ship_package

#: A-Z become a-z; every byte that is no letter, digit or part of a non-ASCII character becomes a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))
#: Benchmark text that one pass searches for and a task holds, in bytes; a larger benchmark takes several passes.
PASS_BYTES = 16_000_000
HITS = "struct<n_words: long, spans: array<struct<first: int, end: int>>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class PassageSearch:
    """Finds which windows of benchmark items occur in a word sequence.

    For windows of equal length, a table over pairs of words says how far the
    search may jump: to the nearest place where the pair under the window's
    end could stand in some window.  Where the jump is 0, the windows that end
    in that pair are compared word by word.
    """

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = 10):
        owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners[tuple(words[k:k + window])].add(item)
        self.searches = []
        by_length: dict[int, list] = defaultdict(list)
        for pattern, found in owners.items():
            by_length[len(pattern)].append((pattern, found))
        for length, patterns in by_length.items():
            block = min(2, length)
            shift: dict = {}
            buckets: dict = defaultdict(list)
            for pattern, found in patterns:
                for end in range(block, length + 1):
                    key = pattern[end - block:end]
                    shift[key] = min(shift.get(key, length), length - end)
                buckets[pattern[-block:]].append((list(pattern), found))
            self.searches.append((length, block, shift, dict(buckets)))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Each window's occurrences as (first word, end), and the items whose windows occur."""
        hits, items = [], set()
        for length, block, shift, buckets in self.searches:
            end, furthest = length, length - block + 1
            jump = shift.get
            while end <= len(words):
                key = tuple(words[end - block:end])
                step = jump(key, furthest)
                if step:
                    end += step
                    continue
                for pattern, found in buckets[key]:
                    if words[end - length:end] == pattern:
                        hits.append((end - length, end))
                        items |= found
                end += 1
        return hits, items


def covered(spans: list[tuple[int, int]]) -> int:
    total = reach = 0
    for start, end in sorted(spans):
        total += max(0, end - max(start, reach))
        reach = max(reach, end)
    return total


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str | None]]]:
    part, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        part.append((row[0] or "", row[1]))
        size += len(row[1] or "")
        if size >= PASS_BYTES:
            yield part
            part, size = [], 0
    yield part


def _searching(sent: Broadcast, window: int):
    span = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))
    hits = pa.struct([("n_words", pa.int64()), ("spans", span), ("items", pa.list_(pa.string()))])

    @F.arrow_udf(HITS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = PassageSearch(sent.value, window)
        for texts in batches:
            out = []
            for text in texts:
                words = words_of(text.as_py())
                spans, items = passages.find(words)
                out.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in spans],
                            "items": sorted(items)})
            yield pa.array(out, hits)

    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Add to every document how much of it comes from benchmark items.

    Adds the struct ``benchmark_hits``: ``n_words``, ``spans`` (array of first
    word and end of each window's occurrence) and ``items`` (ids as strings,
    sorted).  A window is ``window`` consecutive words of an item; a shorter
    item is one window, one without words has none.  Null texts have no words,
    a null item id reads as the empty string, and an empty benchmark hits
    nothing.  A column of that name is replaced; all others stay.

    The benchmark is read in passes of bounded size; each pass sends its part
    to all tasks, which search every document for it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.withColumn("benchmark_hits", F.lit(None).cast(HITS))
    for turn, part in enumerate(_passes(benchmark, item_col, item_text_col)):
        if turn:
            docs = written(docs, "benchmark-pass")
        sent = spark.sparkContext.broadcast(part)

        found, old = F.col("_found"), F.col("benchmark_hits")
        docs = docs.withColumn("_found", _searching(sent, window)(F.col(text_col)))
        if turn:
            docs = docs.withColumn("_found", F.struct(
                found["n_words"].alias("n_words"), F.concat(old["spans"], found["spans"]).alias("spans"),
                F.array_sort(F.array_union(old["items"], found["items"])).alias("items")))
        docs = docs.withColumn("benchmark_hits", found).drop("_found")
    return docs


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark window occurs; columns as in ``docs``."""
    names = [f"c{k}" for k in range(len(docs.columns))]
    text = names[docs.columns.index(settings.pop("text_col", "text"))]
    found = benchmark_hits(docs.toDF(*names), benchmark, text_col=text, **settings)
    return found.filter(F.size("benchmark_hits.items") == 0).select(*names).toDF(*docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items, so that it can be kept out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    @F.arrow_udf("struct<n_hit: long, items_sha256: string>")
    def digest(hits: pa.Array) -> pa.Array:
        out = []
        for hit in hits.to_pylist():
            out.append({"n_hit": covered([(s["first"], s["end"]) for s in hit["spans"]]),
                        "items_sha256": hashlib.sha256(",".join(hit["items"]).encode()).hexdigest()})
        return pa.array(out, pa.struct([("n_hit", pa.int64()), ("items_sha256", pa.string())]))

    hits = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark")).drop("text").withColumn(
        "d", digest("benchmark_hits"))
    return hits.select("doc_id", F.col("benchmark_hits.n_words").alias("n_words"), "d.n_hit",
                       F.size("benchmark_hits.items").cast("long").alias("n_items"), "d.items_sha256",
                       (F.col("d.n_hit") > 0).alias("contaminated"))
