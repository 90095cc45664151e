"""How document filters overlap: what each one removes in every order in which they can be applied."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm.common import text_slices, written
from texspark.llm.vocabulary import Vocabulary, build_vocabulary, word_hashes
from texspark.session import read_table, ship_package

FILTERS = "ABCDE"
TERMS = "struct<words: array<long>, counts: array<int>>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def term_rows(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice of the document-term matrix in CSR form: row bounds, word numbers and counts."""
    words, first = word_hashes(data, offsets)
    number, _ = vocabulary.look_up(words)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    cells, counts = np.unique(row * vocabulary.size + number, return_counts=True)
    return np.searchsorted(cells, np.arange(len(offsets)) * vocabulary.size), cells % max(1, vocabulary.size), counts


def term_matrix(text: Column, vocabulary: Vocabulary) -> Column:
    """Each text's words, as numbers in the vocabulary of the whole corpus, with their counts.

    An Arrow batch or a Parquet row group of this column is a CSR shard: list
    bounds are row bounds, list items the columns and values.
    """

    @F.arrow_udf(TERMS)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.struct([("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]))]
            for data, offsets in text_slices(texts):
                bounds, words, counts = term_rows(vocabulary, data, offsets)
                bounds = pa.array(bounds.astype(np.int32))
                parts.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(bounds, pa.array(words)), pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))],
                    ["words", "counts"]))
            yield pa.concat_arrays(parts)

    return count(text)


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Each document's ``id``, ``part`` and ``failed``, in which bit k is set if it fails filter k of ``FILTERS``.

    A: fewer than 100 words.  B: under 80 % of the words are distinct.  C: over
    10 % of the characters are A-Z.  D: one of ``#$%&*|`` occurs.  E: a document
    with a smaller id has the same text.  Null texts and parts count as empty.
    A null id is larger than any other; rows that share both id and text are no
    copies of each other.

    A and B come from row sums and nonzero counts of the document-term matrix.
    Texts of one group meet only as partial minima, so copies crowd no task.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    vocabulary = build_vocabulary(rows)
    capitals = F.length("text") - F.length(F.translate("text", CAPITALS, ""))
    own = written(rows.select("id", "part", term_matrix(F.col("text"), vocabulary).alias("terms"), F.sha2("text", 256).alias("sha"),
                              (100 * capitals > 10 * F.length("text")).alias("C"), F.col("text").rlike("[#$%&*|]").alias("D")),
                  "term-matrix")
    counted = own.select("id", "part", "sha", F.reduce("terms.counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_words"),
                         F.size("terms.words").alias("n_distinct"), "C", "D")
    low = own.groupBy("sha").agg(F.min("id").alias("low")).withColumnsRenamed({"sha": "low_sha"})
    found = counted.join(low, (F.col("sha") == F.col("low_sha")) & F.col("id").eqNullSafe(F.col("low")), "left")
    failures = {"A": F.col("n_words") < 100, "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"), "C": F.col("C"), "D": F.col("D"),
                "E": F.col("low_sha").isNull()}
    bits = [F.when(failures[f], 1 << k).otherwise(0) for k, f in enumerate(FILTERS)]
    return found.select("id", "part", sum(bits[1:], bits[0]).alias("failed"))


def audit(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, by part; see ``filter_audit`` for the columns.

    Documents are first counted by the set of filters that they fail, of which
    there are 32; all orders are then worked out on these counts.
    """
    marks = (labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.expr("int(quality = 1)")).alias("good"),
                                                            F.max(F.expr("int(toxic = 1)")).alias("toxic")))
    counts = failed.join(marks, "id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
    steps = []
    for order in permutations(range(len(FILTERS))):
        earlier = 0
        for step, k in enumerate(order, 1):
            steps.append(("".join(FILTERS[j] for j in order), step, 1 << k, earlier))
            earlier |= 1 << k
    steps = (failed.sparkSession.createDataFrame(steps, "filter_order string, step int, own int, earlier int")
             .withColumn("failed", F.explode(F.sequence(F.lit(0), F.lit((1 << len(FILTERS)) - 1)))))
    fails, left = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("earlier")) == 0
    total = lambda which, value="n": F.sum(F.when(which, F.col(value)).otherwise(F.lit(0))).cast("long")
    orders = 120 / F.bit_count("failed")  # in so many orders a filter is the first of those that a document fails
    return (counts.join(F.broadcast(steps), "failed").groupBy("part", "filter_order", "step").agg(
        total(left & ~fails).alias("kept"), total(left & fails).alias("removed"), total(~left & fails).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(left & fails, "good").alias("good_lost"),
        total(left & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("n") * orders.cast("long")).otherwise(F.lit(0))).cast("long").alias("shapley")))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the five document filters overlap in every language, for choosing which to keep and in what order.

    One row for each language, order and step.  ``kept``: documents left after
    this step; ``removed``: here; ``redundant``: failing this filter, but gone
    before; ``unique_fails``: failing no other filter; ``good_lost`` and
    ``toxic_lost``: removed here though of good quality, or toxic; ``shapley``:
    what the filter removes, summed over all orders.
    """
    return audit(failed_filters(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "labels"))


FILTER_AUDIT_SQL = r"""
WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
fails AS (
  SELECT doc_id, part, unnest(['A', 'B', 'C', 'D', 'E']) AS filter,
         unnest([len(words) < 100, 100 * len(list_distinct(words)) < 80 * len(words),
                 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
                 regexp_matches(text, '[#$%&*|]'),
                 coalesce(doc_id > min(doc_id) OVER (PARTITION BY text), min(doc_id) OVER (PARTITION BY text) IS NOT NULL)]) AS failed
  FROM docs),
sets AS (SELECT doc_id, part, coalesce(string_agg(filter, '') FILTER (failed), '') AS failed FROM fails GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
marked AS (SELECT s.*, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
           FROM sets s LEFT JOIN labels USING (doc_id)),
seen AS (
  SELECT part, filter_order, step, filter_order[step] AS filter, good, toxic, failed,
         contains(failed, filter_order[step]) AS fails,
         length(translate(failed, left(filter_order, step - 1), '')) = length(failed) AS there
  FROM marked, steps),
audit AS (
  SELECT part, filter_order, step, filter, count(*) FILTER (there AND NOT fails) AS kept, count(*) FILTER (there AND fails) AS removed,
         count(*) FILTER (fails AND NOT there) AS redundant, count(*) FILTER (failed = filter) AS unique_fails,
         count(*) FILTER (there AND fails AND good) AS good_lost, count(*) FILTER (there AND fails AND toxic) AS toxic_lost
  FROM seen GROUP BY ALL)
SELECT * EXCLUDE (filter), CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley FROM audit
"""
