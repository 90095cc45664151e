"""Co-occurrence counts and properties of real frames against a plain-Python brute force."""

import os
from collections import Counter
from fractions import Fraction

import pytest

from texspark.operators import glcm

OFFSETS = {0: (0, 1), 45: (1, 1), 90: (1, 0), 135: (1, -1)}


def _round_half_even(q: Fraction) -> int:
    fl = q.numerator // q.denominator
    rem = q - fl
    if rem > Fraction(1, 2) or (rem == Fraction(1, 2) and fl % 2 == 1):
        return fl + 1
    return fl


def _levels(h, w, k, data):
    if k == 1:
        return [[data[r * w + c] for c in range(w)] for r in range(h)]
    gray = []
    for r in range(h):
        row = []
        for c in range(w):
            b, g, rd = (data[(r * w + c) * k + j] for j in range(3))
            if k == 4:
                a = data[(r * w + c) * k + 3]
                b, g, rd = (Fraction(x * a + 255 * (255 - a), 255) for x in (b, g, rd))
            row.append((Fraction(2125, 10000) * rd + Fraction(7154, 10000) * g + Fraction(721, 10000) * b) / 255)
        gray.append(row)
    lo = min(min(r) for r in gray)
    hi = max(max(r) for r in gray)
    if hi == lo:
        return [[_round_half_even(min(max(v, Fraction(0)), Fraction(1)) * 255) for v in r] for r in gray]
    return [[_round_half_even((v - lo) / (hi - lo) * 255) for v in r] for r in gray]


def _pairs(levels, angle):
    h, w = len(levels), len(levels[0])
    dr, dc = OFFSETS[angle]
    cnt = Counter()
    for r in range(h):
        for c in range(w):
            r2, c2 = r + dr, c + dc
            if 0 <= r2 < h and 0 <= c2 < w:
                a, b = levels[r][c], levels[r2][c2]
                cnt[(a, b)] += 1
                cnt[(b, a)] += 1
    return cnt


@pytest.fixture(scope="module")
def small_frames(spark, data_root):
    frames = spark.read.parquet(os.path.join(data_root, "sf0.001", "image_frames.parquet"))
    return frames.where("height > 0 and height * width <= 4096")


def test_counts_match_brute_force(spark, small_frames):
    rows = small_frames.collect()
    assert rows
    got = {}
    for r in glcm.glcm_counts(small_frames).collect():
        got.setdefault((r["origin"], r["angle"]), {})[(r["level_i"], r["level_j"])] = r["pairs"]
    for f in rows:
        levels = _levels(f["height"], f["width"], f["n_channels"], bytes(f["data"]))
        for angle in OFFSETS:
            assert got.get((f["origin"], angle), {}) == dict(_pairs(levels, angle))


def test_properties_match_brute_force(spark, small_frames):
    props = {(r["origin"], r["angle"]): r for r in glcm.glcm_properties(small_frames).collect()}
    for f in small_frames.collect():
        levels = _levels(f["height"], f["width"], f["n_channels"], bytes(f["data"]))
        for angle in OFFSETS:
            cnt = _pairs(levels, angle)
            n = sum(cnt.values())
            p = props[(f["origin"], angle)]
            if n == 0:
                assert p["contrast"] == 0 and p["correlation"] == 1
                continue
            P = {k: Fraction(v, n) for k, v in cnt.items()}
            mean = sum(pv * i for (i, _j), pv in P.items())
            var = sum(pv * (i - mean) ** 2 for (i, _j), pv in P.items())
            corr = 1 if var == 0 else sum(pv * (i - mean) * (j - mean) for (i, j), pv in P.items()) / var
            assert p["contrast"] == pytest.approx(float(sum(pv * (i - j) ** 2 for (i, j), pv in P.items())))
            assert p["asm"] == pytest.approx(float(sum(pv * pv for pv in P.values())))
            assert p["correlation"] == pytest.approx(float(corr), abs=1e-12)
            assert p["homogeneity"] == pytest.approx(float(sum(pv / (1 + (i - j) ** 2) for (i, j), pv in P.items())))


def test_profile_independent_of_row_order(spark, data_root):
    frames = spark.read.parquet(os.path.join(data_root, "sf0.01", "image_frames.parquet"))
    a = glcm.class_texture_profile(frames).collect()
    b = glcm.class_texture_profile(frames.repartition(5).orderBy("origin", ascending=False)).collect()
    def key(r):
        return (r["label"], r["angle"])

    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert x["frames"] == y["frames"]
        for c in glcm.PROPERTY_COLUMNS:
            assert x[c] == pytest.approx(y[c], rel=1e-12)


def test_transposed_frames_swap_angles(spark, small_frames):
    import numpy as np

    from conftest import frames_df

    rows = small_frames.where("n_channels = 1").limit(5).collect()
    assert rows
    transposed = frames_df(spark, [(r["origin"], np.frombuffer(bytes(r["data"]), dtype=np.uint8)
                                    .reshape(r["height"], r["width"]).T.copy()) for r in rows])
    original = frames_df(spark, [(r["origin"], np.frombuffer(bytes(r["data"]), dtype=np.uint8)
                                  .reshape(r["height"], r["width"])) for r in rows])
    p = {(r["origin"], r["angle"]): r for r in glcm.glcm_properties(original).collect()}
    q = {(r["origin"], r["angle"]): r for r in glcm.glcm_properties(transposed).collect()}
    for (origin, angle), row in p.items():
        swapped = {0: 90, 90: 0, 45: 45, 135: 135}[angle]
        if angle in (0, 90):
            for c in glcm.PROPERTY_COLUMNS:
                assert row[c] == pytest.approx(q[(origin, swapped)][c], rel=1e-12, abs=1e-15)
