"""Split rules, metric golden cases, request parsing and label rules."""

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from texspark.functions.labels import normalize_label
from texspark.operators import metrics, split


def test_quotas_golden():
    assert split.train_quotas({0: 100, 1: 153}) == {0: 80, 1: 122}
    assert split.train_quotas({0: 244, 1: 256}) == {0: 195, 1: 205}
    with pytest.raises(ValueError):
        split.train_quotas({0: 10, 1: 1})


def test_split_exact_and_independent_of_partitioning(spark):
    rows = [(f"id{i % 37}", i % 3 if i % 7 else 1, float(i % 5)) for i in range(400)]
    rows += rows[:20]  # repeated rows are rows like any other
    df = spark.createDataFrame(rows, "image_id string, label bigint, f double")
    a = split.stratified_split(df.repartition(7))
    b = split.stratified_split(df.repartition(3, "f"))
    counts = {(r[0], r[1]): r[2] for r in split.split_counts(a).collect()}
    quotas = split.train_quotas({r[0]: r[1] for r in df.groupBy("label").count().collect()})
    for c, q in quotas.items():
        assert counts[(c, "train")] == q
    assert a.count() == df.count()
    key = ["image_id", "label", "f", "side"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))


def test_split_divides_repeated_rows_on_the_cut(spark, monkeypatch):
    monkeypatch.setattr(split, "COPIES", 7)
    rows = [("same", 0, float("nan"), "x")] * 60 + [(None, 1, None, "y")] * 30 + [(f"id{k}", 1, 1.0, "z") for k in range(20)]
    df = spark.createDataFrame(rows, "image_id string, label bigint, f double, k string")
    train, test = (part.select("image_id", "label", F.col("f").cast("string"), "k").collect() for part in
                   (split.stratified_split(df.repartition(5)).where(f"side = '{side}'") for side in ("train", "test")))
    assert sorted(map(str, map(tuple, train + test))) == sorted(str((i, c, f and "NaN" if f != 1.0 else "1.0", k)) for i, c, f, k in rows)
    quotas = split.train_quotas({0: 60, 1: 50})
    assert {c: sum(r["label"] == c for r in train) for c in quotas} == quotas


def test_split_moves_and_sorts_no_features(spark):
    df = spark.range(1000).selectExpr("cast(id as string) image_id", "id % 2 label", "rand(1) f")
    plan = split.stratified_split(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan


def test_folds_balanced(spark):
    df = spark.createDataFrame([(f"x{i}", i % 2, float(i)) for i in range(50)], "image_id string, label bigint, f double")
    folded = split.assign_folds(df)
    sizes = {}
    for r in folded.groupBy("label", "fold").count().collect():
        sizes.setdefault(r[0], []).append(r[2])
    for v in sizes.values():
        assert max(v) - min(v) <= 1 and sum(v) == 25


def test_metric_golden(spark):
    pred = spark.createDataFrame(list(zip(["0", "0", "1", "1", "1"], ["0", "1", "1", "1", "0"])),
                                 "true_label string, prediction string")
    assert metrics.accuracy(pred).first()["accuracy"] == pytest.approx(0.6)
    cm = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(pred).collect()}
    assert [[cm[("0", "0")], cm[("0", "1")]], [cm[("1", "0")], cm[("1", "1")]]] == [[1, 1], [1, 2]]
    rep = {r["class"]: r for r in metrics.classification_report(pred).collect()}
    assert rep["0"]["f1"] == pytest.approx(0.5) and rep["1"]["f1"] == pytest.approx(2 / 3)
    assert rep["macro avg"]["f1"] == pytest.approx(7 / 12) and rep["weighted avg"]["f1"] == pytest.approx(0.6)
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 5


def test_latency_summary_golden(spark):
    log = spark.createDataFrame([(i, "a", "tumor", "tumor" if i else None, float(v))
                                 for i, v in enumerate([10, 20, 30, 40, 100])],
                                "log_id long, deployment string, true_label string, prediction string, latency_ms double")
    lines = metrics.log_lines(log)
    s = metrics.scoring_summary(lines).first()
    assert s["samples"] == 5 and s["mean_latency_ms"] == pytest.approx(40) and s["p95_latency_ms"] == pytest.approx(88)
    assert s["accuracy"] == pytest.approx(0.8)
    empty = metrics.scoring_summary(lines.where("false")).first()
    assert empty["samples"] == 0 and empty["accuracy"] == 0.0 and empty["p95_latency_ms"] is None


def test_exact_percentile_per_group_with_hot_group(spark):
    rows = [("hot", float(v)) for v in range(1000)] + [("cold", 5.0), ("cold", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1] for r in metrics.exact_percentiles(df, ["g"], "v", {"p95": 0.95}).collect()}
    assert got["hot"] == pytest.approx(949.05) and got["cold"] == pytest.approx(6.9)


def test_normalize_labels(spark):
    df = spark.createDataFrame([("1",), ("yes",), ("False",), ("YES",), (" yes",)], "label string")
    got = [r[0] for r in df.select(normalize_label(F.col("label"))).collect()]
    assert got == ["tumor", "tumor", "no_tumor", "YES", " yes"]


def _body(obj):
    return json.dumps(obj)


def test_approx_percentiles_within_rank_error(spark, sf001):
    import math
    import os

    log = spark.read.parquet(os.path.join(sf001, "scoring_log.parquet"))
    est = {r["deployment"]: r for r in metrics.approx_latency_percentiles(log).collect()}
    lines = log.dropDuplicates(["log_id"]).where(F.col("latency_ms").isNotNull())
    for dep, r in est.items():
        xs = sorted(x[0] for x in lines.where(F.col("deployment") == dep).select("latency_ms").collect())
        n = len(xs)
        assert r["lines"] == n
        prev = -math.inf
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert xs[lo - 1] <= r[col] <= xs[hi - 1]
            assert r[col] >= prev
            prev = r[col]


def test_auc_counts_pairs_and_halves_ties(spark):
    scores = [("tumor", 0.9), ("tumor", 0.4), ("no_tumor", 0.4), ("no_tumor", 0.2)]
    rows = [(i, "d", label, "tumor", p) for i, (label, p) in enumerate(scores)]
    rows += [rows[0], (10, "one class", "tumor", "no_tumor", 0.7), (11, "d", "tumor", "unsure", 0.1),
             (12, "d", "tumor", "tumor", float("nan"))]
    log = spark.createDataFrame(rows, "log_id long, deployment string, true_label string, prediction string, "
                                      "probability double")
    got = {r["deployment"]: tuple(r)[1:] for r in metrics.tumor_roc_auc(log).collect()}
    assert got == {"d": (2, 2, 0.875), "one class": (1, 0, None)}


def test_hourly_latency_percentiles(spark):
    at = dt.datetime(2026, 4, 1, 10, 59, 59, tzinfo=dt.timezone.utc)
    rows = [(i, "d", at, v) for i, v in enumerate([10.0, 20.0, 30.0, 40.0, 100.0, None])]
    log = spark.createDataFrame(rows, "log_id long, deployment string, logged_ts timestamp, latency_ms double")
    r = metrics.hourly_latency(log).first()
    assert r["lines"] == 6
    assert (r["p50_ms"], r["p95_ms"], r["p99_ms"]) == pytest.approx((30.0, 88.0, 97.6))
