"""Per-image pixel arithmetic used inside Arrow tasks.

Every function here works on one image held as a NumPy array and is called
from ``mapInArrow`` tasks, so Spark partitions the images and these helpers
only do the vectorised arithmetic of a single image.  Rows run downward
(``r``) and columns rightward (``c``).
"""

from __future__ import annotations

import math

import numpy as np

# Luminance weights of the red, green and blue channels, in ten-thousandths
# (0.2125 R + 0.7154 G + 0.0721 B).
LUMA_WEIGHTS = (2125, 7154, 721)
LUMA_SCALE = 10000

# Co-occurrence offsets (dr, dc) by angle in degrees, r pointing down.
GLCM_OFFSETS = {0: (0, 1), 45: (1, 1), 90: (1, 0), 135: (1, -1)}
GLCM_ANGLES = (0, 45, 90, 135)
GLCM_PROPERTIES = ("contrast", "dissimilarity", "homogeneity", "ASM", "energy", "correlation")

# Larger images have their planes' co-occurrences counted one plane at a time, which bounds memory.
MAX_STACKED_PIXELS = 16_384

# Offsets of the radius-3 disk used by the local entropy filter (29 taps).
DISK3 = tuple((dr, dc) for dr in range(-3, 4) for dc in range(-3, 4) if dr * dr + dc * dc <= 9)


def frame_array(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """View stored frame bytes as an ``(h, w, channels)`` uint8 array."""
    return np.frombuffer(data, dtype=np.uint8, count=height * width * channels).reshape(height, width, channels)


def gray_fraction(px: np.ndarray, blend_alpha: bool) -> tuple[np.ndarray, int]:
    """Gray value of every pixel as an exact fraction ``num / den``.

    ``px`` is ``(h, w, k)`` with channels in blue, green, red, alpha order.
    One channel gives ``v / 255``.  Colour uses the luminance weights; with
    ``blend_alpha`` a four-channel pixel is first blended onto white.
    Integer numerators let the quantisers round true halves exactly.
    """
    k = px.shape[2]
    if k == 1:
        return px[:, :, 0].astype(np.int64), 255
    b = px[:, :, 0].astype(np.int64)
    g = px[:, :, 1].astype(np.int64)
    r = px[:, :, 2].astype(np.int64)
    wr, wg, wb = LUMA_WEIGHTS
    if k == 4 and blend_alpha:
        a = px[:, :, 3].astype(np.int64)
        white = 255 * (255 - a)
        num = wr * (r * a + white) + wg * (g * a + white) + wb * (b * a + white)
        return num, LUMA_SCALE * 255 * 255
    return wr * r + wg * g + wb * b, LUMA_SCALE * 255


def round_half_even_div(num: np.ndarray, den) -> np.ndarray:
    """``rint(num / den)`` for non-negative integers, computed exactly."""
    q, rem = np.divmod(num, den)
    twice = 2 * rem
    up = (twice > den) | ((twice == den) & (q % 2 == 1))
    return q + up


def levels_minmax(px: np.ndarray) -> np.ndarray:
    """8-bit levels stretched by the frame's own minimum and maximum.

    A one-channel frame keeps its stored bytes.  Otherwise the gray plane is
    stretched to 0..255 with half-to-even rounding, or scaled without
    stretching when it is constant.
    """
    if px.shape[2] == 1:
        return px[:, :, 0].astype(np.int64)
    num, den = gray_fraction(px, blend_alpha=True)
    lo = int(num.min())
    span = int(num.max()) - lo
    if span == 0:
        return round_half_even_div(num * 255, den)
    return round_half_even_div((num - lo) * 255, span)


def levels_fixed(px: np.ndarray) -> np.ndarray:
    """8-bit levels of the gray plane without stretching; alpha is dropped."""
    num, den = gray_fraction(px, blend_alpha=False)
    return round_half_even_div(num * 255, den)


def gray_plane(px: np.ndarray, blend_alpha: bool = True) -> np.ndarray:
    """Gray plane in [0, 1] as float64."""
    num, den = gray_fraction(px, blend_alpha)
    return num / den


def quantize_plane(v: np.ndarray) -> np.ndarray:
    """Min-max stretch of a float plane to 8-bit levels, half to even."""
    lo = v.min()
    hi = v.max()
    if hi == lo:
        return np.rint(np.clip(v, 0.0, 1.0) * 255).astype(np.int64)
    return np.rint((v - lo) / (hi - lo) * 255).astype(np.int64)


def fold_index(idx: np.ndarray, n: int) -> np.ndarray:
    """Fold indices back into ``0..n-1`` symmetrically (-1 is 0, n is n-1), repeatedly."""
    m = np.mod(idx, 2 * n)
    return np.where(m >= n, 2 * n - 1 - m, m)


def pad_symmetric(g: np.ndarray, radius: int) -> np.ndarray:
    h, w = g.shape
    rows = fold_index(np.arange(-radius, h + radius), h)
    cols = fold_index(np.arange(-radius, w + radius), w)
    return g[np.ix_(rows, cols)]


def pad_nearest(g: np.ndarray, radius: int) -> np.ndarray:
    h, w = g.shape
    rows = np.clip(np.arange(-radius, h + radius), 0, h - 1)
    cols = np.clip(np.arange(-radius, w + radius), 0, w - 1)
    return g[np.ix_(rows, cols)]


def _correlate_rows(padded: np.ndarray, taps: np.ndarray, radius: int, out_h: int) -> np.ndarray:
    """sum_k taps[k] * padded[r + k, :] for k in -radius..radius."""
    acc = np.zeros((out_h, padded.shape[1]), dtype=np.result_type(padded, taps))
    for i, t in enumerate(taps):
        acc += t * padded[i:i + out_h, :]
    return acc


def _correlate_cols(padded: np.ndarray, taps: np.ndarray, radius: int, out_w: int) -> np.ndarray:
    acc = np.zeros((padded.shape[0], out_w), dtype=np.result_type(padded, taps))
    for i, t in enumerate(taps):
        acc += t * padded[:, i:i + out_w]
    return acc


def gaussian_taps(sigma: float = 1.0, radius: int = 4) -> np.ndarray:
    k = np.arange(-radius, radius + 1, dtype=np.float64)
    w = np.exp(-(k * k) / (2.0 * sigma * sigma))
    return w / w.sum()


def gaussian_smooth(g: np.ndarray, zero_border: bool = False) -> np.ndarray:
    """Separable Gaussian, sigma 1, 9 taps; nearest-edge or zero border."""
    h, w = g.shape
    taps = gaussian_taps()
    if zero_border:
        padded = np.pad(g, 4, mode="constant")
    else:
        padded = pad_nearest(g, 4)
    rows = _correlate_rows(padded, taps, 4, h)
    return _correlate_cols(rows, taps, 4, w)


def _edge_magnitude(g: np.ndarray, smooth: np.ndarray) -> np.ndarray:
    h, w = g.shape
    p = pad_symmetric(g, 1)
    diff_r = p[2:, :] - p[:-2, :]          # g(r+1, .) - g(r-1, .), shape (h, w+2)
    diff_c = p[:, 2:] - p[:, :-2]          # g(., c+1) - g(., c-1), shape (h+2, w)
    gr = smooth[0] * diff_r[:, 0:w] + smooth[1] * diff_r[:, 1:w + 1] + smooth[2] * diff_r[:, 2:w + 2]
    gc = smooth[0] * diff_c[0:h, :] + smooth[1] * diff_c[1:h + 1, :] + smooth[2] * diff_c[2:h + 2, :]
    return np.sqrt((gr * gr + gc * gc) / 2.0)


SOBEL_SMOOTH = np.array([1.0, 2.0, 1.0]) / 4.0
PREWITT_SMOOTH = np.array([1.0, 1.0, 1.0]) / 3.0


def sobel(g: np.ndarray) -> np.ndarray:
    return _edge_magnitude(g, SOBEL_SMOOTH)


def prewitt(g: np.ndarray) -> np.ndarray:
    return _edge_magnitude(g, PREWITT_SMOOTH)


def gabor_sigma(frequency: float) -> float:
    """Gaussian width of a bandwidth-1 Gabor kernel at ``frequency``."""
    return 3.0 * math.sqrt(math.log(2.0) / 2.0) / (math.pi * frequency)


def gabor(g: np.ndarray, frequency: float = 0.6) -> tuple[np.ndarray, np.ndarray]:
    """Horizontal (theta 0) Gabor response as real and imaginary planes.

    The kernel is separable: a Gaussian along rows times a modulated
    Gaussian along columns, applied as a true convolution with symmetric
    folding at the border.
    """
    h, w = g.shape
    s = gabor_sigma(frequency)
    radius = int(math.ceil(3.0 * s))
    k = np.arange(-radius, radius + 1, dtype=np.float64)
    env = np.exp(-(k * k) / (2.0 * s * s))
    carrier = env * np.exp(2j * np.pi * frequency * k)
    padded = pad_symmetric(g, radius)
    # Convolution flips the kernel: out(c) = sum_b K(b) x(c - b).
    cols = _correlate_cols(padded.astype(np.complex128), carrier[::-1], radius, w)
    out = _correlate_rows(cols, env[::-1].astype(np.complex128), radius, h) / (2.0 * np.pi * s * s)
    return out.real.copy(), out.imag.copy()


def hessian_max_eigenvalue(g: np.ndarray) -> np.ndarray | None:
    """Larger eigenvalue of the Hessian at sigma 1; None below 2 x 2 pixels."""
    h, w = g.shape
    if h < 2 or w < 2:
        return None
    f = gaussian_smooth(g, zero_border=True)
    fr = np.gradient(f, axis=0)
    fc = np.gradient(f, axis=1)
    hrr = np.gradient(fr, axis=0)
    hrc = np.gradient(fr, axis=1)
    hcc = np.gradient(fc, axis=1)
    half = (hrr - hcc) / 2.0
    return (hrr + hcc) / 2.0 + np.sqrt(half * half + hrc * hrc)


def _entropy_gains(taps: int) -> np.ndarray:
    """gain[j] = j log2 j - (j-1) log2 (j-1): the growth of sum m log2 m when a count reaches j."""
    gain = np.zeros(taps + 1)
    k = np.arange(2, taps + 1, dtype=np.float64)
    gain[2:] = k * np.log2(k) - (k - 1) * np.log2(k - 1)
    return gain


def local_entropy(levels: np.ndarray) -> np.ndarray:
    """Shannon entropy (bits) of the levels in the radius-3 disk of each pixel.

    Taps outside the image are left out, so border pixels see fewer values.
    Entropy is log2 n - (sum of m log2 m) / n over the level counts m; the
    sum telescopes into one gain per tap, indexed by how many earlier taps
    hold the same level, so only tap-to-tap comparisons are needed.
    """
    h, w = levels.shape
    padded = np.full((h + 6, w + 6), -1, dtype=np.int16)
    padded[3:3 + h, 3:3 + w] = levels
    taps = np.stack([padded[3 + dr:3 + dr + h, 3 + dc:3 + dc + w] for dr, dc in DISK3])
    # A tap outside the image matches no other tap.
    taps = np.where(taps < 0, np.arange(256, 256 + len(DISK3), dtype=np.int16)[:, None, None], taps)
    gain = _entropy_gains(len(DISK3))
    total = np.zeros((h, w))
    n = np.zeros((h, w))
    for k, tk in enumerate(taps):
        seen = 1 + (taps[:k] == tk).view(np.uint8).sum(axis=0, dtype=np.uint8)
        inside = tk < 256
        total += np.where(inside, gain[seen], 0.0)
        n += inside
    ent = np.log2(n) - total / n
    return np.where(np.abs(ent) < 1e-12, 0.0, ent)


def glcm_counts(levels: np.ndarray, angle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symmetric co-occurrence counts at distance 1: (level_i, level_j, pairs), non-zero cells."""
    h, w = levels.shape
    dr, dc = GLCM_OFFSETS[angle]
    r1 = h - dr
    c0, c1 = max(0, -dc), w - max(0, dc)
    if r1 <= 0 or c1 <= c0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty
    small = levels.astype(np.uint16)
    a = small[0:r1, c0:c1].ravel()
    b = small[dr:dr + r1, c0 + dc:c1 + dc].ravel()
    codes = np.concatenate([a * 256 + b, b * 256 + a])
    if codes.size < 16384:
        # Few pairs: sorting them (by radix, as they have 16 bits) is cheaper than a full 256 x 256 histogram.
        codes.sort(kind="stable")
        start = np.concatenate([[0], np.flatnonzero(codes[1:] != codes[:-1]) + 1])
        nz = codes[start].astype(np.int64)
        return nz >> 8, nz & 255, np.append(start[1:], codes.size) - start
    counts = np.bincount(codes, minlength=65536)
    nz = np.flatnonzero(counts)
    return nz // 256, nz % 256, counts[nz]


def glcm_properties(i: np.ndarray, j: np.ndarray, n: np.ndarray) -> dict[str, float]:
    """Six co-occurrence properties from symmetric counts of one angle.

    Sums run over integer counts so the variance test of the correlation is
    exact; with no pairs the correlation is 1 and the rest 0.
    """
    total = int(n.sum())
    if total == 0:
        return {"contrast": 0.0, "dissimilarity": 0.0, "homogeneity": 0.0,
                "ASM": 0.0, "energy": 0.0, "correlation": 1.0}
    d = i - j
    squares, weighted = d * d, n * i
    contrast = int(n @ squares) / total
    dissim = int(n @ np.abs(d)) / total
    homog = float((n / (1.0 + squares)).sum()) / total
    sq = int(n @ n)
    asm = sq / (total * total)
    s1 = int(weighted.sum())
    s2 = int(weighted @ i)
    sx = int(weighted @ j)
    var_num = total * s2 - s1 * s1
    corr = 1.0 if var_num == 0 else (total * sx - s1 * s1) / var_num
    return {"contrast": contrast, "dissimilarity": dissim, "homogeneity": homog,
            "ASM": asm, "energy": math.sqrt(asm), "correlation": corr}


def glcm_all_angles(levels: np.ndarray) -> dict[int, dict[str, float]]:
    return {a: glcm_properties(*glcm_counts(levels, a)) for a in GLCM_ANGLES}


def glcm_of_planes(planes: list[np.ndarray]) -> list[dict[int, dict[str, float]]]:
    """``glcm_all_angles`` of several level planes of one image, which are handled together if they are small."""
    if not planes or planes[0].size > MAX_STACKED_PIXELS:
        return [glcm_all_angles(levels) for levels in planes]
    stack = np.stack(planes).astype(np.uint8)
    angles = {a: _stacked_properties(stack, a) for a in GLCM_ANGLES}
    return [{a: found[k] for a, found in angles.items()} for k in range(len(planes))]


def _stacked_properties(stack: np.ndarray, angle: int) -> list[dict[str, float]]:
    """``glcm_properties`` of every plane at one angle, from its level pairs without a table of counts."""
    k, h, w = stack.shape
    dr, dc = GLCM_OFFSETS[angle]
    c0, c1 = max(0, -dc), w - max(0, dc)
    if h <= dr or c1 <= c0:
        none = np.zeros(0, dtype=np.int64)
        return [glcm_properties(none, none, none) for _ in range(k)]
    a = stack[:, :h - dr, c0:c1].reshape(k, -1)
    b = stack[:, dr:, c0 + dc:c1 + dc].reshape(k, -1)
    pairs = a.shape[1]
    low, high = np.minimum(a, b), np.maximum(a, b)
    steps = np.stack([np.bincount(step, minlength=256) for step in high - low])
    # Doubles hold these sums of whole numbers exactly.
    x, y = a.astype(np.float64), b.astype(np.float64)
    sums = x.sum(axis=1) + y.sum(axis=1)
    products = np.einsum("kp,kp->k", x, x) + np.einsum("kp,kp->k", y, y)
    # Equal pairs lie side by side once sorted; each run of them is one cell, or two that mirror each other.
    codes = np.sort(low.astype(np.uint16) << 8 | high, axis=1, kind="stable")
    new = np.ones(codes.shape, dtype=bool)
    np.not_equal(codes[:, 1:], codes[:, :-1], out=new[:, 1:])
    start = np.flatnonzero(new)
    runs = np.diff(start, append=codes.size)
    cell = codes.ravel()[start]
    squares = np.add.reduceat(runs * runs * (2 + 2 * (cell >> 8 == cell & 255)), np.searchsorted(start, pairs * np.arange(k)))
    n = np.arange(256)
    found = zip((steps @ (n * n)).tolist(), (steps @ n).tolist(), (steps @ (1.0 / (1.0 + n * n))).tolist(), squares.tolist(),
                map(int, sums), map(int, products))
    out = []
    for contrast, dissim, homog, sq, s1, s2 in found:
        var_num = 2 * pairs * s2 - s1 * s1
        asm = sq / (4 * pairs * pairs)
        out.append({"contrast": contrast / pairs, "dissimilarity": dissim / pairs, "homogeneity": homog / pairs, "ASM": asm,
                    "energy": math.sqrt(asm),
                    "correlation": 1.0 if var_num == 0 else (2 * pairs * (s2 - contrast) - s1 * s1) / var_num})
    return out
