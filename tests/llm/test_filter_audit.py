"""The audit of document filters against its SQL, and the document-term matrix against plain counts."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from texspark.llm import filter_audit, vocabulary


def rows_of(table):
    return sorted(map(tuple, table), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_audit_matches_sql(spark, data_root, folder):
    con = duckdb.connect()
    for t in ("documents", "labels"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/{folder}/{t}.parquet'")
    found, want = filter_audit.filter_audit(spark, f"{data_root}/{folder}"), con.sql(filter_audit.FILTER_AUDIT_SQL)
    assert found.columns == want.columns
    assert rows_of(found.collect()) == rows_of(want.fetchall())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [None, "", " \n", "A", "é" * 20, "a|b", "x" * 90_000, "Word word " * 200]
    texts += [" ".join(rng.choices(["a", "b", "Cc", "DD", "e1", "ÄÖ"], k=rng.randint(1, 150))) for _ in range(40)]
    texts += [" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randint(90, 130))) for _ in range(40)]
    rows = [(k, t, rng.choice(["en", "de", "", None]), "mine") for k, t in enumerate(texts + texts[8:40] + [texts[60]] * 30)]
    return rows


def test_odd_rows_match_sql(spark, rows):
    labels = [(k, k % 2, k % 3 == 0 and 1 or None) for k, *_ in rows[::2]]
    found = filter_audit.audit(filter_audit.failed_filters(spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")),
                               spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    con = duckdb.connect()
    documents = pa.table(dict(zip(["doc_id", "text", "lang"], [pa.array(c) for c in list(zip(*rows))[:3]])))
    labels = pa.table(dict(zip(["doc_id", "quality", "toxic"], [pa.array(c) for c in zip(*labels)])))
    con.register("documents", documents)
    con.register("labels", labels)
    assert rows_of(found.collect()) == rows_of(con.sql(filter_audit.FILTER_AUDIT_SQL).fetchall())


def test_missing_and_repeated_ids(spark):
    made = [(None, "same"), (None, "same"), (3, "same"), (3, "same"), (4, "same"), (None, "alone"), (5, "other")]
    found = filter_audit.failed_filters(spark.createDataFrame([(*r, None) for r in made], "doc_id long, text string, lang string"))
    copies = sorted((r.id or 0, r.failed >> 4) for r in found.collect())
    assert copies == [(0, 0), (0, 1), (0, 1), (3, 0), (3, 0), (4, 1), (5, 0)]


def test_matrix_holds_each_texts_words(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(4)
    words = vocabulary.build_vocabulary(docs)
    counts = Counter(w for r in rows for w in (r[1] or "").encode().split())
    assert (words.size, words.tokens) == (len(counts), sum(counts.values()))
    names = {}
    for r in docs.select("text", filter_audit.term_matrix(F.col("text"), words).alias("terms")).collect():
        own = Counter((r.text or "").encode().split())
        assert sorted(own.values()) == sorted(r.terms.counts) and r.terms.words == sorted(set(r.terms.words))
        if len(own) == 1:
            names[r.terms.words[0]] = next(iter(own))
    assert len(set(names.values())) == len(names) and all(0 <= k < words.size for k in names)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(filter_audit.failed_filters(docs), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
