"""Frame operators on small frames built here, including odd frames."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import frames_df
from texspark.functions import pixels
from texspark.operators import glcm, images

HARALICK = np.array([[0, 0, 1, 1], [0, 0, 1, 1], [0, 2, 2, 2], [2, 2, 3, 3]], dtype=np.uint8)


@pytest.fixture(scope="module")
def frames(spark):
    rng = np.random.default_rng(11)
    rgb = rng.integers(0, 256, size=(9, 12, 3))
    rgba = rng.integers(0, 256, size=(8, 8, 4))
    rgba[0, 0, 3] = 0
    odd_rows = [
        ("file:///f/yes/haralick.png", HARALICK),
        ("file:///f/no/rgb.png", rgb),
        ("file:///f/yes/rgba.png", rgba),
        ("file:///f/no/one_row.png", rng.integers(0, 256, size=(1, 10))),
        ("file:///f/maybe/const.png", np.full((5, 6), 40)),
        ("file:///f/yes/transposed.png", rgb[:, :, 0].T.copy()),
        ("file:///f/no/rgb_t.png", rgb[:, :, 0].copy()),
    ]
    df = frames_df(spark, odd_rows)
    bad = spark.createDataFrame([("file:///f/yes/broken.png", -1, -1, -1, -1, bytearray())], df.schema)
    return df.unionByName(bad)


def test_undecodable_left_out(frames):
    assert images.to_grayscale(frames).count() == 7
    assert images.quantize_minmax(frames).where(F.col("origin").contains("broken")).count() == 0


def test_haralick_through_spark(frames):
    props = {r["angle"]: r for r in glcm.glcm_properties(frames).where(F.col("origin").contains("haralick")).collect()}
    assert props[0]["contrast"] == pytest.approx(7 / 12)
    assert props[45]["correlation"] == pytest.approx(7 / 43)
    assert props[90]["asm"] == pytest.approx(5 / 36)
    assert props[135]["homogeneity"] == pytest.approx(7 / 9)


def test_one_row_frame_defaults(frames):
    rows = glcm.glcm_properties(frames).where(F.col("origin").contains("one_row")).collect()
    by = {r["angle"]: r for r in rows}
    assert sorted(by) == [0, 45, 90, 135]
    for a in (45, 90, 135):
        assert by[a]["contrast"] == 0 and by[a]["correlation"] == 1 and by[a]["asm"] == 0


def test_counts_laws_and_transpose(frames):
    counts = glcm.glcm_counts(frames)
    sums = {(r["origin"], r["angle"]): r["n"] for r in
            counts.groupBy("origin", "angle").agg(F.sum("pairs").alias("n")).collect()}
    h, w = 9, 12
    o = "file:///f/no/rgb_t.png"
    assert sums[(o, 0)] == 2 * h * (w - 1) and sums[(o, 90)] == 2 * (h - 1) * w
    assert sums[(o, 45)] == 2 * (h - 1) * (w - 1)
    props = {(r["origin"], r["angle"]): r for r in glcm.glcm_properties(frames).collect()}
    t = "file:///f/yes/transposed.png"
    assert props[(o, 0)]["contrast"] == pytest.approx(props[(t, 90)]["contrast"])


def test_properties_from_counts_match(frames):
    direct = {(r["origin"], r["angle"]): r for r in glcm.glcm_properties(frames).collect()}
    composed = glcm.properties_from_counts(glcm.glcm_counts(frames)).collect()
    assert composed
    for r in composed:
        d = direct[(r["origin"], r["angle"])]
        for c in glcm.PROPERTY_COLUMNS:
            assert r[c] == pytest.approx(d[c], rel=1e-12, abs=1e-15)


def test_filter_bank_equals_standalone(frames):
    bank = {(r["origin"], r["plane"]): r["pixels"] for r in images.filter_bank(frames).collect()}
    for name, op in [("entropy", images.local_entropy), ("gaussian", images.gaussian_smooth),
                     ("sobel", images.sobel_edges), ("prewitt", images.prewitt_edges),
                     ("hessian", images.hessian_eigenvalue)]:
        for r in op(frames).collect():
            a, b = bank[(r["origin"], name)], r[name]
            assert (a is None and b is None) or np.allclose(a, b)
    gab = {r["origin"]: r["magnitude"] for r in images.gabor_response(frames).collect()}
    for o, m in gab.items():
        assert np.allclose(bank[(o, "gabor")], m)
    assert bank[("file:///f/no/one_row.png", "hessian")] is None


def test_class_profile_labels(frames):
    prof = glcm.class_texture_profile(frames).collect()
    labels = {(r["label"], r["angle"]): r["frames"] for r in prof}
    assert labels[(1, 0)] == 3 and labels[(0, 0)] == 3


def test_plane_stats_constant_frame(spark):
    df = frames_df(spark, [("c", np.full((6, 6), 90))])
    stats = {r["plane"]: r for r in images.plane_stats(df).collect()}
    assert stats["entropy"]["mean"] == 0 and stats["sobel"]["mean"] == 0 and stats["prewitt"]["mean"] == 0
    assert all(r["std"] == pytest.approx(0, abs=1e-12) for r in stats.values())


def test_alpha_blended_for_gray_and_dropped_for_serving(spark):
    px = np.array([[[10, 20, 30, 0], [10, 20, 30, 255]]], dtype=np.uint8)  # B, G, R, A
    df = frames_df(spark, [("a", px)])
    gray = images.to_grayscale(df).first()["gray"]
    assert gray[0] == pytest.approx(1.0)
    expected = (0.2125 * 30 + 0.7154 * 20 + 0.0721 * 10) / 255
    assert gray[1] == pytest.approx(expected)
    fixed = images.quantize_fixed(df).first()["levels"]
    assert fixed == [round(expected * 255)] * 2
    one = frames_df(spark, [("b", np.array([[0, 7, 255]]))])
    assert images.quantize_fixed(one).first()["levels"] == [0, 7, 255]
    assert images.quantize_minmax(one).first()["levels"] == [0, 7, 255]
