"""Image-table transforms: decoded frames in, gray, levels and filter planes out.

A frames table has ``origin string, height int, width int, n_channels int,
data binary`` with row-major bytes in blue, green, red, alpha order (the
layout of Spark's ``image`` source).  Each operator is one narrow
``mapInArrow`` stage: every image is independent, so nothing is shuffled and
the per-pixel arithmetic runs vectorised in NumPy on the executors.
Undecodable frames (non-positive height) are filtered before the Arrow stage,
so the filter reaches the Parquet scan.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from texspark.functions import pixels
from texspark.functions.arrowio import run_rows
from texspark.session import ship_package

FRAME_COLUMNS = ("origin", "height", "width", "n_channels", "data")

# Silver's seven planes, in feature order.
SILVER_PLANES = ("orig", "entropy", "gaussian", "sobel", "gabor", "hessian", "prewitt")
# Serving's five statistics planes, in feature order.
SERVING_PLANES = ("entropy", "gaussian", "sobel", "prewitt", "gabor")
SILVER_GABOR_FREQUENCY = 0.6
SERVING_GABOR_FREQUENCY = 0.2


def is_decodable() -> Column:
    """Frames with a positive size whose byte count matches their shape."""
    h, w, k = F.col("height"), F.col("width"), F.col("n_channels")
    return ((h > 0) & (w > 0) & k.isin(1, 3, 4)
            & (F.octet_length("data") == h.cast("long") * w * k))


def _spark_to_arrow(ddl_fields: list[tuple[str, pa.DataType]]) -> pa.Schema:
    return pa.schema([pa.field(n, t) for n, t in ddl_fields])


_ARROW_TYPES = {
    "string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
    "boolean": pa.bool_(), "binary": pa.binary(), "timestamp": pa.timestamp("us", tz="UTC"),
}


def _parse_ddl(ddl: str) -> pa.Schema:
    fields = []
    depth = 0
    cur = ""
    parts = []
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    parts.append(cur)
    for part in parts:
        name, typ = part.strip().split(" ", 1)
        fields.append((name, _ARROW_TYPES[typ.strip()]))
    return _spark_to_arrow(fields)


def spread_images(df: DataFrame) -> DataFrame:
    """Spread images over at least as many tasks as the cluster has cores.

    Pixel work costs far more per byte than reading, so a small table that
    scans into a few partitions would leave cores idle; it is dealt out
    round-robin.  A large scan already has enough splits and is left as is,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _with_carry(row, row_fn, carry):
    for out, size in row_fn(row):
        for c in carry:
            out[c] = row[c]
        yield out, size


def map_frames(frames: DataFrame, row_fn, ddl: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Run ``row_fn(row) -> iterable of (out_row, size)`` over decodable frames.

    ``carry`` names extra input columns copied onto every output row, placed
    first, so keys travel with the image instead of being joined back.
    """
    ship_package(frames.sparkSession)
    src = spread_images(frames.where(is_decodable()).select(*carry, *[c for c in FRAME_COLUMNS if c not in carry]))
    carry_ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in src.schema.fields if f.name in carry)
    full_ddl = f"{carry_ddl}, {ddl}" if carry_ddl else ddl
    schema = _parse_ddl(full_ddl)
    fn = functools.partial(_with_carry, row_fn=row_fn, carry=tuple(carry)) if carry else row_fn

    def task(batches):
        return run_rows(batches, schema, fn)

    return src.mapInArrow(task, full_ddl)


def frame_pixels(row: dict) -> np.ndarray:
    return pixels.frame_array(row["data"], row["height"], row["width"], row["n_channels"])


# ---------------------------------------------------------------- row functions

def _gray_row(row):
    px = frame_pixels(row)
    g = pixels.gray_plane(px, blend_alpha=True)
    yield {"origin": row["origin"], "height": row["height"], "width": row["width"], "gray": g}, g.size


def _levels_row(row, fixed: bool):
    px = frame_pixels(row)
    lv = pixels.levels_fixed(px) if fixed else pixels.levels_minmax(px)
    yield {"origin": row["origin"], "levels": lv}, lv.size


def _plane_row(row, name: str):
    px = frame_pixels(row)
    out = compute_plane(px, name)
    yield {"origin": row["origin"], name: out}, (0 if out is None else out.size)


def _gabor_row(row, frequency: float):
    g = pixels.gray_plane(frame_pixels(row), blend_alpha=True)
    re, im = pixels.gabor(g, frequency)
    yield ({"origin": row["origin"], "real": re, "imag": im, "magnitude": np.sqrt(re * re + im * im)},
           3 * re.size)


def compute_plane(px: np.ndarray, name: str) -> np.ndarray | None:
    """One silver plane of an image (``orig`` is the blended gray plane)."""
    g = pixels.gray_plane(px, blend_alpha=True)
    if name == "orig":
        return g
    if name == "entropy":
        return pixels.local_entropy(pixels.levels_minmax(px))
    if name == "gaussian":
        return pixels.gaussian_smooth(g)
    if name == "sobel":
        return pixels.sobel(g)
    if name == "prewitt":
        return pixels.prewitt(g)
    if name == "gabor":
        re, im = pixels.gabor(g, SILVER_GABOR_FREQUENCY)
        return np.sqrt(re * re + im * im)
    if name == "hessian":
        return pixels.hessian_max_eigenvalue(g)
    raise ValueError(f"unknown plane {name}")


def silver_planes(px: np.ndarray) -> dict[str, np.ndarray | None]:
    """All seven silver planes, sharing the gray plane and one Gabor pass."""
    g = pixels.gray_plane(px, blend_alpha=True)
    re, im = pixels.gabor(g, SILVER_GABOR_FREQUENCY)
    return {
        "orig": g,
        "entropy": pixels.local_entropy(pixels.levels_minmax(px)),
        "gaussian": pixels.gaussian_smooth(g),
        "sobel": pixels.sobel(g),
        "gabor": np.sqrt(re * re + im * im),
        "hessian": pixels.hessian_max_eigenvalue(g),
        "prewitt": pixels.prewitt(g),
    }


def serving_planes(px: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Serving's fixed-scale levels and its five statistics planes (alpha dropped)."""
    g = pixels.gray_plane(px, blend_alpha=False)
    levels = pixels.levels_fixed(px)
    re, im = pixels.gabor(g, SERVING_GABOR_FREQUENCY)
    planes = {
        "entropy": pixels.local_entropy(levels),
        "gaussian": pixels.gaussian_smooth(g),
        "sobel": pixels.sobel(g),
        "prewitt": pixels.prewitt(g),
        "gabor": np.sqrt(re * re + im * im),
    }
    return levels, planes


def _filter_bank_row(row):
    planes = silver_planes(frame_pixels(row))
    for name in SILVER_PLANES:
        p = planes[name]
        yield {"origin": row["origin"], "plane": name, "pixels": p}, (0 if p is None else p.size)


def _plane_stats_row(row):
    _levels, planes = serving_planes(frame_pixels(row))
    for name in SERVING_PLANES:
        p = planes[name]
        yield {"origin": row["origin"], "plane": name, "mean": float(p.mean()), "std": float(p.std())}, 1


# ---------------------------------------------------------------- operators

def to_grayscale(frames: DataFrame) -> DataFrame:
    """Gray plane in [0, 1] per frame: luminance of colour, alpha blended onto white."""
    return map_frames(frames, _gray_row, "origin string, height int, width int, gray array<double>")


def quantize_minmax(frames: DataFrame) -> DataFrame:
    """8-bit levels stretched by each frame's own minimum and maximum."""
    return map_frames(frames, functools.partial(_levels_row, fixed=False), "origin string, levels array<int>")


def quantize_fixed(frames: DataFrame) -> DataFrame:
    """8-bit levels of the gray plane (alpha dropped) without stretching."""
    return map_frames(frames, functools.partial(_levels_row, fixed=True), "origin string, levels array<int>")


def local_entropy(frames: DataFrame) -> DataFrame:
    """Per-pixel entropy of the stretched levels in a radius-3 disk."""
    return map_frames(frames, functools.partial(_plane_row, name="entropy"), "origin string, entropy array<double>")


def gaussian_smooth(frames: DataFrame) -> DataFrame:
    """Gaussian smoothing, sigma 1, nearest-edge border."""
    return map_frames(frames, functools.partial(_plane_row, name="gaussian"), "origin string, gaussian array<double>")


def sobel_edges(frames: DataFrame) -> DataFrame:
    """Sobel gradient magnitude with symmetric border."""
    return map_frames(frames, functools.partial(_plane_row, name="sobel"), "origin string, sobel array<double>")


def prewitt_edges(frames: DataFrame) -> DataFrame:
    """Prewitt gradient magnitude with symmetric border."""
    return map_frames(frames, functools.partial(_plane_row, name="prewitt"), "origin string, prewitt array<double>")


def hessian_eigenvalue(frames: DataFrame) -> DataFrame:
    """Larger Hessian eigenvalue at sigma 1 (zero border); null below 2 x 2."""
    return map_frames(frames, functools.partial(_plane_row, name="hessian"), "origin string, hessian array<double>")


def gabor_response(frames: DataFrame, frequency: float = SILVER_GABOR_FREQUENCY) -> DataFrame:
    """Horizontal Gabor filter: real part, imaginary part and magnitude."""
    return map_frames(frames, functools.partial(_gabor_row, frequency=frequency),
                      "origin string, real array<double>, imag array<double>, magnitude array<double>")


def filter_bank(frames: DataFrame) -> DataFrame:
    """The seven silver planes of every frame, one row per frame and plane."""
    return map_frames(frames, _filter_bank_row, "origin string, plane string, pixels array<double>")


def plane_stats(frames: DataFrame) -> DataFrame:
    """Mean and population deviation of serving's five filter planes per frame."""
    return map_frames(frames, _plane_stats_row, "origin string, plane string, mean double, std double")
