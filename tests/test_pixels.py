"""Golden cases for the per-image arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest

from texspark.functions import pixels

HARALICK = np.array([[0, 0, 1, 1], [0, 0, 1, 1], [0, 2, 2, 2], [2, 2, 3, 3]])


def props(levels, angle):
    return pixels.glcm_properties(*pixels.glcm_counts(np.asarray(levels), angle))


@pytest.mark.parametrize("angle,pairs,contrast,dissim,homog,asm,corr", [
    (0, 12, Fraction(7, 12), Fraction(5, 12), Fraction(97, 120), Fraction(7, 48), Fraction(431, 599)),
    (45, 9, Fraction(16, 9), Fraction(10, 9), Fraction(23, 45), Fraction(19, 162), Fraction(7, 43)),
    (90, 12, Fraction(1), Fraction(2, 3), Fraction(7, 10), Fraction(5, 36), Fraction(17, 35)),
    (135, 9, Fraction(4, 9), Fraction(4, 9), Fraction(7, 9), Fraction(4, 27), Fraction(25, 34)),
])
def test_haralick_image(angle, pairs, contrast, dissim, homog, asm, corr):
    i, j, n = pixels.glcm_counts(HARALICK, angle)
    assert int(n.sum()) == 2 * pairs
    p = pixels.glcm_properties(i, j, n)
    assert p["contrast"] == pytest.approx(float(contrast), abs=1e-15)
    assert p["dissimilarity"] == pytest.approx(float(dissim), abs=1e-15)
    assert p["homogeneity"] == pytest.approx(float(homog), abs=1e-15)
    assert p["ASM"] == pytest.approx(float(asm), abs=1e-15)
    assert p["energy"] == pytest.approx(math.sqrt(asm), abs=1e-12)
    assert p["correlation"] == pytest.approx(float(corr), abs=1e-15)


def test_checkerboard():
    board = (np.indices((4, 4)).sum(axis=0) % 2) * 255
    for a in (0, 90):
        p = props(board, a)
        assert p["contrast"] == 65025 and p["dissimilarity"] == 255
        assert p["ASM"] == pytest.approx(0.5) and p["correlation"] == pytest.approx(-1.0)
    for a in (45, 135):
        p = props(board, a)
        assert p["contrast"] == 0 and p["homogeneity"] == 1
        assert p["ASM"] == pytest.approx(41 / 81) and p["correlation"] == 1.0


def test_constant_and_one_row():
    p = props(np.full((5, 5), 7), 0)
    assert (p["contrast"], p["dissimilarity"], p["homogeneity"], p["ASM"], p["energy"], p["correlation"]) == \
        (0, 0, 1, 1, 1, 1)
    p = props(np.arange(6).reshape(1, 6), 90)
    assert p == {"contrast": 0.0, "dissimilarity": 0.0, "homogeneity": 0.0, "ASM": 0.0, "energy": 0.0,
                 "correlation": 1.0}


def test_counts_symmetric_and_transpose_swaps_angles():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(7, 11))
    for a in pixels.GLCM_ANGLES:
        i, j, n = pixels.glcm_counts(img, a)
        cells = dict(zip(zip(i.tolist(), j.tolist()), n.tolist()))
        assert all(cells[(y, x)] == c for (x, y), c in cells.items())
    assert props(img, 0) == props(img.T, 90)


def test_quantize_minmax_half_to_even():
    px = np.array([[0, 1, 2]], dtype=np.uint8)
    rgb = np.repeat(px[:, :, None], 3, axis=2)
    assert pixels.levels_minmax(rgb).tolist() == [[0, 128, 255]]
    px = np.array([[0, 1, 6]], dtype=np.uint8)
    assert pixels.levels_minmax(np.repeat(px[:, :, None], 3, axis=2)).tolist() == [[0, 42, 255]]


def test_gray_one_channel_and_alpha_white():
    px = np.array([[[10], [200]]], dtype=np.uint8)
    assert pixels.gray_plane(px).tolist() == [[10 / 255, 200 / 255]]
    rgba = np.array([[[0, 0, 0, 0]]], dtype=np.uint8)
    assert pixels.gray_plane(rgba, blend_alpha=True)[0, 0] == pytest.approx(1.0)
    eq = np.array([[[77, 77, 77]]], dtype=np.uint8)
    assert pixels.gray_plane(eq)[0, 0] == pytest.approx(77 / 255)


def test_gaussian_taps_and_constant():
    taps = pixels.gaussian_taps()
    assert taps[4:].tolist() == pytest.approx([0.39894347, 0.24197145, 0.05399113, 0.00443186, 0.00013383], abs=1e-8)
    g = np.full((6, 9), 0.3)
    assert np.allclose(pixels.gaussian_smooth(g), 0.3)


def test_edges_on_ramp_and_constant():
    ramp = np.tile(np.arange(8, dtype=float), (5, 1))
    for f in (pixels.sobel, pixels.prewitt):
        out = f(ramp)
        assert np.allclose(out[:, 1:-1], math.sqrt(2))
        assert np.allclose(out[:, [0, -1]], math.sqrt(2) / 2)
        assert np.allclose(f(np.full((4, 4), 0.5)), 0)
        rng = np.random.default_rng(1)
        img = rng.random((6, 9))
        assert np.allclose(f(img).T, f(img.T))


def test_entropy_distinct_levels():
    levels = np.arange(81).reshape(9, 9)
    ent = pixels.local_entropy(levels)
    assert ent[4, 4] == pytest.approx(math.log2(29))
    assert ent[0, 0] == pytest.approx(math.log2(11))
    assert np.all(pixels.local_entropy(np.full((5, 5), 3)) == 0)


def test_entropy_matches_brute_force():
    rng = np.random.default_rng(7)
    levels = rng.integers(0, 4, size=(6, 8))
    ent = pixels.local_entropy(levels)
    h, w = levels.shape
    for r in range(h):
        for c in range(w):
            vals = [levels[r + dr, c + dc] for dr, dc in pixels.DISK3 if 0 <= r + dr < h and 0 <= c + dc < w]
            _, counts = np.unique(vals, return_counts=True)
            p = counts / counts.sum()
            assert ent[r, c] == pytest.approx(float(-(p * np.log2(p)).sum()), abs=1e-12)


def test_gabor_matches_direct_convolution():
    rng = np.random.default_rng(5)
    g = rng.random((5, 7))
    f = 0.6
    s = pixels.gabor_sigma(f)
    radius = math.ceil(3 * s)
    re, im = pixels.gabor(g, f)
    h, w = g.shape
    for r, c in [(0, 0), (2, 3), (4, 6)]:
        acc = 0j
        for a in range(-radius, radius + 1):
            for b in range(-radius, radius + 1):
                k = math.exp(-(a * a + b * b) / (2 * s * s)) * complex(math.cos(2 * math.pi * f * b),
                                                                      math.sin(2 * math.pi * f * b))
                rr = int(pixels.fold_index(np.array([r - a]), h)[0])
                cc = int(pixels.fold_index(np.array([c - b]), w)[0])
                acc += k * g[rr, cc]
        acc /= 2 * math.pi * s * s
        assert re[r, c] == pytest.approx(acc.real, abs=1e-12)
        assert im[r, c] == pytest.approx(acc.imag, abs=1e-12)


def test_hessian_small_and_constant():
    assert pixels.hessian_max_eigenvalue(np.zeros((1, 5))) is None
    out = pixels.hessian_max_eigenvalue(np.full((6, 6), 0.5))
    assert not np.allclose(out, out[0, 0])


def test_fold_index():
    assert pixels.fold_index(np.array([-1, -2, 3, 4, 9]), 3).tolist() == [0, 1, 2, 1, 2]


def _fold(i, n):
    return int(pixels.fold_index(np.array([i]), n)[0])


def test_gaussian_matches_definition():
    rng = np.random.default_rng(21)
    g = rng.random((5, 8))
    h, w = g.shape
    wts = [math.exp(-k * k / 2) for k in range(-4, 5)]
    wts = [x / sum(wts) for x in wts]
    out = pixels.gaussian_smooth(g)
    for r in range(h):
        for c in range(w):
            acc = sum(wts[a + 4] * wts[b + 4] * g[min(max(r + a, 0), h - 1), min(max(c + b, 0), w - 1)]
                      for a in range(-4, 5) for b in range(-4, 5))
            assert out[r, c] == pytest.approx(acc, abs=1e-14)


@pytest.mark.parametrize("name,smooth", [("sobel", [0.25, 0.5, 0.25]), ("prewitt", [1 / 3, 1 / 3, 1 / 3])])
def test_edges_match_definition(name, smooth):
    rng = np.random.default_rng(22)
    g = rng.random((4, 6))
    h, w = g.shape
    out = getattr(pixels, name)(g)
    for r in range(h):
        for c in range(w):
            gr = sum(smooth[b + 1] * (g[_fold(r + 1, h), _fold(c + b, w)] - g[_fold(r - 1, h), _fold(c + b, w)])
                     for b in (-1, 0, 1))
            gc = sum(smooth[b + 1] * (g[_fold(r + b, h), _fold(c + 1, w)] - g[_fold(r + b, h), _fold(c - 1, w)])
                     for b in (-1, 0, 1))
            assert out[r, c] == pytest.approx(math.sqrt((gr * gr + gc * gc) / 2), abs=1e-14)


def test_hessian_matches_definition():
    rng = np.random.default_rng(23)
    g = rng.random((5, 6))
    h, w = g.shape
    wts = [math.exp(-k * k / 2) for k in range(-4, 5)]
    wts = [x / sum(wts) for x in wts]

    def at(r, c):
        return g[r, c] if 0 <= r < h and 0 <= c < w else 0.0

    f = [[sum(wts[a + 4] * wts[b + 4] * at(r + a, c + b) for a in range(-4, 5) for b in range(-4, 5))
          for c in range(w)] for r in range(h)]

    def d_rows(m):
        n = len(m)
        return [[(m[r + 1][c] - m[r - 1][c]) / 2 if 0 < r < n - 1 else (m[1][c] - m[0][c] if r == 0 else m[n - 1][c] - m[n - 2][c])
                 for c in range(len(m[0]))] for r in range(n)]

    def d_cols(m):
        return [list(x) for x in zip(*d_rows([list(x) for x in zip(*m)]))]

    fr, fc = d_rows(f), d_cols(f)
    hrr, hrc, hcc = d_rows(fr), d_cols(fr), d_cols(fc)
    out = pixels.hessian_max_eigenvalue(g)
    for r in range(h):
        for c in range(w):
            want = (hrr[r][c] + hcc[r][c]) / 2 + math.sqrt(((hrr[r][c] - hcc[r][c]) / 2) ** 2 + hrc[r][c] ** 2)
            assert out[r, c] == pytest.approx(want, abs=1e-13)


@pytest.mark.parametrize("shape", [(1, 1), (1, 9), (2, 2), (17, 23), (140, 130)])
def test_planes_taken_together_have_the_properties_of_each(shape):
    rng = np.random.default_rng(3)
    planes = [rng.integers(0, high, shape) for high in (256, 4, 1)] + [np.full(shape, 255)]
    for found, levels in zip(pixels.glcm_of_planes(planes), planes, strict=True):
        for angle, want in pixels.glcm_all_angles(levels).items():
            assert found[angle] == pytest.approx(want, rel=1e-12)
