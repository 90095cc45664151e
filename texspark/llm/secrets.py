"""Secrets in documents: fixed patterns, and random-looking strings told by character Markov models."""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm.common import row_key
from texspark.llm.labelled import best_cut, remainder
from texspark.session import read_table

#: Kinds in the order in which equal starts are listed: pattern, shortest length, and the group that it holds for.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    "access": (r"AKIA[A-Z0-9]+", 18, 0),
    "hex": (r"[0-9a-f]{16,}", 16, 0),
}
#: Strings that the models judge, and the kind they are listed under.
CANDIDATE, MODEL_KIND = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", "random"
#: Documents that ordinary strings are learnt from.
SAMPLE_DOCS = 2000
#: Mean log-likelihood ratio per character from which a string counts as random, if no samples are long enough to tell.
RANDOM_FROM = 0.5
#: ASCII codes, characters that the judged strings consist of, and pairs that the fallback counts for.
CODES, ALPHABET, PRIOR = 128, 66, 5


def _spans(text: Column, kind: str, pattern: str, accept) -> Column:
    """Accepted matches as an array of (start, rank, end, kind, found), in code points.

    The text between matches and the matches themselves alternate, so running
    sums of their lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rank = [*PATTERNS, MODEL_KIND].index(kind)
    none = "array<struct<start: long, rank: int, end: long, kind: string, found: string>>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(none).alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(piece["found"].isNotNull() & accept(piece["found"]),
                                                F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, begin, add, lambda s: s["spans"])).otherwise(F.array().cast(none))


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples ``string, random`` to learn from.

    Ordinary strings are the words of a bounded number of documents, without
    those that a fixed pattern catches or that have digits, as these may be
    secrets.  How digits and signs stand in names is learnt from paths, dates,
    numbered names and separator rows built from the same words.  Random
    strings are digests of the documents' keys in the usual encodings.
    """
    drawn = docs.select(row_key(F.col(id_col)).alias("_key")).orderBy("_key").limit(SAMPLE_DOCS).distinct()
    texts = docs.select(row_key(F.col(id_col)).alias("_key"), F.col(text_col).alias("_text")).join(F.broadcast(drawn), "_key")
    words = texts.select(F.explode(F.regexp_extract_all("_text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("string"))
    plain = words.filter(~F.col("string").rlike("[0-9a-f]{16,}|AKIA") & ~F.col("string").rlike("[0-9]"))
    digest = F.sha2(F.col("_key").cast("string"), 256)
    made = drawn.select(F.explode(F.array(F.base64(F.unhex(digest)), digest, F.upper(digest))).alias("string"))
    names = texts.select(F.pmod("_key", F.lit(1_000_003)).cast("int").alias("n"), F.slice(F.regexp_extract_all(
        "_text", F.lit("[A-Za-z]{3,}"), F.lit(0)), 1, 5).alias("w"))
    word = lambda k: F.get("w", F.lit(k))
    day = lambda step, form: F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.col("n") * step % 16000), form)
    number = F.lpad((F.col("n") % 100).cast("string"), 2, "0")
    built = names.select(F.explode(F.array(
        F.concat_ws("/", day(1, "yyyy-MM-dd"), day(7, "yyyy-MM-dd")),
        F.concat_ws("/", word(0), day(3, "yyyy/MM"), F.concat_ws("-", word(1), word(2), word(3))),
        F.concat_ws("-", word(1), word(2), number, word(3)),
        F.concat_ws("_", word(2), word(3), day(5, "yyyyMMdd"), F.concat(F.lit("v"), (F.col("n") % 10).cast("string"))),
        F.expr("repeat(substring('=-_/+', 1 + n % 5, 1), 20 + n % 40)"))).alias("string"))
    return plain.union(built).withColumn("random", F.lit(0)).union(made.withColumn("random", F.lit(1)))


def transition_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every pair of neighbouring ASCII characters.

    At most ``128 * 128`` counts per model reach the driver.  Where a model has
    seen little after a character, it falls back on how often the next one
    occurs at all.
    """
    letters, rest = F.split("string", ""), F.greatest(F.length("string") - 1, F.lit(0))
    pairs = samples.select("random", F.explode(F.arrays_zip(
        F.slice(letters, F.lit(1), rest).alias("a"), F.slice(letters, F.lit(2), rest).alias("b"))).alias("p"))
    counts, before, after, total = Counter(), Counter(), Counter(), Counter()
    for kind, a, b, n in pairs.groupBy("random", F.ascii("p.a"), F.ascii("p.b")).count().collect():
        if 0 < a < CODES and 0 < b < CODES:
            counts[kind, a, b] += n
            before[kind, a] += n
            after[kind, b] += n
            total[kind] += n

    def chance(kind: int, a: int, b: int) -> float:
        alone = (after[kind, b] + 0.5) / (total[kind] + 0.5 * ALPHABET)
        return (counts[kind, a, b] + PRIOR * alone) / (before[kind, a] + PRIOR)

    return [log(chance(1, a, b) / chance(0, a, b)) for a in range(CODES) for b in range(CODES)]


def mean_ratio(string: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's transitions; above 0 it is rather random than ordinary."""
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")
    begin = F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("total"))

    def add(state: Column, letter: Column) -> Column:
        code = F.ascii(letter)
        step = F.when(state["before"] < 0, F.lit(0.0)).otherwise(table[state["before"] * CODES + code])
        return F.struct(code.alias("before"), (state["total"] + step).alias("total"))

    return F.aggregate(F.split(string, ""), begin, add, lambda s: s["total"]) / (F.length(string) - 1)


def random_from(samples: DataFrame, ratios: list[float]) -> float:
    """The mean ratio that best parts ordinary from random samples, a false alarm counting as much as five misses."""
    rated = (samples.distinct().select("random", F.round(mean_ratio(F.col("string"), ratios), 2).alias("ratio"))
             .groupBy("random", "ratio").count().collect())
    if len({r["random"] for r in rated}) < 2:
        return RANDOM_FROM
    times = [r["count"] for r in rated]
    return best_cut(np.repeat([r["ratio"] for r in rated], times), np.repeat([r["random"] for r in rated], times), alarm_cost=5)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: DataFrame | None = None) -> DataFrame:
    """All secrets of every document: ``id_col``, ``base`` and ``spans``, arrays of (start, rank, end, kind, found).

    ``base`` holds what the fixed patterns find; ``spans`` also strings that
    look random to the models and touch no base span.  Places are code points,
    ends are exclusive, and spans are sorted by start, then by kind.
    ``samples`` (``string``, ``random`` 0 or 1) trains the models; by default
    it is drawn from the documents.  A fifth of its longer strings is held out
    to set the limit.  Null and empty texts have no secrets;
    repeated rows are scanned like any other.  One pass, without a shuffle.
    """
    samples = labelled_strings(docs, id_col, text_col) if samples is None else samples
    held_out = F.col("string").rlike(f"^{CANDIDATE}$") & (remainder(F.col("string"), 5) == 0)
    ratios = transition_ratios(samples.filter(~held_out))
    limit = random_from(samples.filter(held_out), ratios)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col), text.alias("_text"))
    for kind, (pattern, least, group) in PATTERNS.items():
        long_enough = lambda s, p=pattern, n=least, g=group: F.length(F.regexp_extract(s, p, g) if g else s) >= n
        found = found.withColumn(f"_{kind}", _spans(F.col("_text"), kind, pattern, long_enough))
    found = found.withColumn("_model", _spans(F.col("_text"), MODEL_KIND, CANDIDATE, lambda s: mean_ratio(s, ratios) >= limit))
    found = found.withColumn("base", F.array_sort(F.concat(*[F.col(f"_{k}") for k in PATTERNS])))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return found.select(id_col, "base", F.array_sort(F.concat("base", F.filter("_model", apart))).alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document, with their places, so that they can be masked."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
