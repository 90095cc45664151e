"""Correlations, drift, cleaning, parity and importance against plain definitions on small odd tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from texspark.operators import correlation, drift, importance

NAMES = ["a", "b", "c", "d", "e.f", "g"]


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(3)
    m = rng.normal(size=(500, 6)) * [1, 1e-6, 1e6, 1, 1, 1] + [0, 5, 1e9, 0, 0, 0]
    m[:, 1] += 3e-6 * m[:, 0]
    m[:, 3] = 7.5
    m[:, 5] = np.nan
    m[7, 5] = 1
    for k, odd in enumerate([np.nan, np.inf, -np.inf]):
        m[k * 20:k * 20 + 15, k] = odd
    return m


@pytest.mark.parametrize("partitions,fan_in", [(1, 256), (9, 2)])
def test_correlations_of_odd_values(spark, matrix, monkeypatch, partitions, fan_in):
    monkeypatch.setattr(correlation, "FAN_IN", fan_in)
    rows = [[None if math.isnan(x) and i % 2 else float(x) for x in r] for i, r in enumerate(matrix)]
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` double" for n in NAMES)).repartition(partitions)
    found = {(r.feature_a, r.feature_b): r for r in correlation.feature_correlations(table, NAMES).collect()}
    assert list(sorted(found)) == sorted((a, b) for k, a in enumerate(NAMES) for b in NAMES[k + 1:])
    for (a, b), r in found.items():
        x, y = matrix[:, NAMES.index(a)], matrix[:, NAMES.index(b)]
        both = np.isfinite(x) & np.isfinite(y)
        x, y = x[both], y[both]
        assert r.rows == len(x)
        if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
            assert r.r is None
        else:
            assert r.r == pytest.approx(np.corrcoef(x - x[0], y - y[0])[0, 1], abs=1e-9)


def test_drift_equals_its_definition(spark):
    rng = random.Random(9)
    day = lambda m, d=5: dt.datetime(2026, m, d, tzinfo=dt.timezone.utc)
    rows = [(f"i{k}", day(rng.choice([3, 4, 5])), rng.choice([0.0, 0.0, 0.0, rng.random()]), rng.choice([None, math.nan, 1.0]), None) for k in range(400)]
    rows += [(f"late{k}", day(6), 5.0 + k, math.inf, None) for k in range(3)] + [("unset", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), None, None, None)]
    table = spark.createDataFrame(rows + rows[:50], "image_id string, event_ts timestamp, x double, y double, z double")
    found = {(r.feature, r.month): r for r in drift.monthly_drift(table, ["x", "y", "z"], "event_ts", dt.date(2026, 3, 1)).collect()}
    months = {dt.date(2026, 4, 1), dt.date(2026, 5, 1), dt.date(2026, 6, 1), dt.date(1970, 1, 1)}
    assert set(found) == {(f, m) for f in "xyz" for m in months}
    for (f, month), r in found.items():
        values = lambda m: [v for row in rows if row[1].date().replace(day=1) == m and (v := row["xyz".index(f) + 2]) is not None and not math.isnan(v)]
        base, own = values(dt.date(2026, 3, 1)), values(month)
        assert (r.baseline_values, r.month_values) == (len(base), len(own))
        share = lambda vs, v: sum(x <= v for x in vs) / len(vs)
        assert r.drift == (pytest.approx(max(abs(share(base, v) - share(own, v)) for v in base + own)) if base and own else None)


def test_drift_without_other_months(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 3, 2), 1.0)], "event_ts timestamp, x double")
    assert drift.monthly_drift(rows, ["x"], "event_ts", dt.date(2026, 3, 1)).count() == 0
