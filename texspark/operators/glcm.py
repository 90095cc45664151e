"""Grey-level co-occurrence (GLCM) tables and their texture properties.

Counts and properties are computed per image inside one narrow Arrow stage:
every reduction here is keyed by the image, and images are whole rows, so a
Spark aggregation keyed by image would only add a shuffle.  Cross-image
reductions (``class_texture_profile``) use Spark aggregations with map-side
partial aggregation.  ``properties_from_counts`` gives the same properties
from a long counts table with plain Spark aggregates, for counts produced
elsewhere.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from texspark.functions import pixels
from texspark.operators.images import (
    SILVER_PLANES, frame_pixels, map_frames, silver_planes,
)

PROPERTY_COLUMNS = ("contrast", "dissimilarity", "homogeneity", "asm", "energy", "correlation")


def plane_levels(name: str, plane: np.ndarray, px: np.ndarray) -> np.ndarray:
    """8-bit levels of a silver plane: ``orig`` by the frame's stretch, others by their own range."""
    if name == "orig":
        return pixels.levels_minmax(px)
    return pixels.quantize_plane(plane)


def _counts_row(row):
    levels = pixels.levels_minmax(frame_pixels(row))
    for angle in pixels.GLCM_ANGLES:
        i, j, n = pixels.glcm_counts(levels, angle)
        yield {"origin": row["origin"], "angle": angle, "level_i": i, "level_j": j, "pairs": n}, 3 * len(n)


def _properties_row(row):
    levels = pixels.levels_minmax(frame_pixels(row))
    for angle, props in pixels.glcm_all_angles(levels).items():
        out = {"origin": row["origin"], "angle": angle}
        for p in pixels.GLCM_PROPERTIES:
            out[p.lower()] = props[p]
        yield out, 1


def _angle_summary_row(row):
    px = frame_pixels(row)
    planes = silver_planes(px)
    for name in SILVER_PLANES:
        plane = planes[name]
        if plane is None:
            for p in pixels.GLCM_PROPERTIES:
                yield {"origin": row["origin"], "plane": name, "property": p, "mean": None, "std": None}, 1
            continue
        by_angle = pixels.glcm_all_angles(plane_levels(name, plane, px))
        for p in pixels.GLCM_PROPERTIES:
            vals = np.array([by_angle[a][p] for a in pixels.GLCM_ANGLES])
            yield {"origin": row["origin"], "plane": name, "property": p,
                   "mean": float(vals.mean()), "std": float(vals.std())}, 1


def glcm_counts(frames: DataFrame) -> DataFrame:
    """Symmetric level-pair counts at distance 1 for the four angles, non-zero cells only.

    Tasks hand over a matrix as three arrays; Spark turns them into one row a cell.
    """
    matrices = map_frames(frames, _counts_row,
                          "origin string, angle int, level_i array<int>, level_j array<int>, pairs array<bigint>")
    return matrices.select("origin", "angle", F.inline(F.arrays_zip("level_i", "level_j", "pairs")))


def glcm_properties(frames: DataFrame) -> DataFrame:
    """Six texture properties per frame and angle of the stretched gray levels.

    Angles without any in-image pair give correlation 1 and 0 elsewhere.
    """
    ddl = "origin string, angle int, " + ", ".join(f"{c} double" for c in PROPERTY_COLUMNS)
    return map_frames(frames, _properties_row, ddl)


def glcm_property(frames: DataFrame, prop: str) -> DataFrame:
    """One property column per frame and angle, e.g. ``glcm_property(frames, "contrast")``."""
    if prop not in PROPERTY_COLUMNS:
        raise ValueError(f"unknown property {prop}; expected one of {PROPERTY_COLUMNS}")
    return glcm_properties(frames).select("origin", "angle", prop)


def glcm_angle_summary(frames: DataFrame) -> DataFrame:
    """Mean and population deviation over the four angles of each property of each silver plane."""
    return map_frames(frames, _angle_summary_row,
                      "origin string, plane string, property string, mean double, std double")


def properties_from_counts(counts: DataFrame, key: str = "origin") -> DataFrame:
    """Texture properties from a long counts table ``(key, angle, level_i, level_j, pairs)``.

    Pure Spark aggregates over integer sums, so the correlation's zero
    variance test is exact.  Only (key, angle) groups present in the table
    appear in the result.
    """
    i = F.col("level_i").cast("long")
    j = F.col("level_j").cast("long")
    n = F.col("pairs").cast("long")
    agg = counts.groupBy(key, "angle").agg(
        F.sum(n).alias("_n"),
        F.sum(n * (i - j) * (i - j)).alias("_con"),
        F.sum(n * F.abs(i - j)).alias("_dis"),
        F.sum(n.cast("double") / (F.lit(1.0) + ((i - j) * (i - j)).cast("double"))).alias("_hom"),
        F.sum(n * n).alias("_sq"),
        F.sum(n * i).alias("_s1"),
        F.sum(n * i * i).alias("_s2"),
        F.sum(n * i * j).alias("_sx"),
    )
    total = F.col("_n").cast("double")
    var_num = F.col("_n").cast("decimal(38,0)") * F.col("_s2") - F.col("_s1").cast("decimal(38,0)") * F.col("_s1")
    cov_num = F.col("_n").cast("decimal(38,0)") * F.col("_sx") - F.col("_s1").cast("decimal(38,0)") * F.col("_s1")
    asm = F.col("_sq").cast("double") / (total * total)
    return agg.select(
        key, "angle",
        (F.col("_con") / total).alias("contrast"),
        (F.col("_dis") / total).alias("dissimilarity"),
        (F.col("_hom") / total).alias("homogeneity"),
        asm.alias("asm"),
        F.sqrt(asm).alias("energy"),
        F.when(var_num == 0, F.lit(1.0))
         .otherwise(cov_num.cast("double") / var_num.cast("double")).alias("correlation"),
    )


def frame_label() -> F.Column:
    """1 when the folder right before the file name is ``yes``, 0 for ``no``, else null."""
    folder = F.regexp_extract(F.col("origin"), r"/([^/]*)/[^/]*$", 1)
    return F.when(folder == "yes", F.lit(1)).when(folder == "no", F.lit(0))


def class_texture_profile(frames: DataFrame) -> DataFrame:
    """Average gray-plane texture properties per class label and angle.

    Labelled frames are chosen before the Arrow stage; the cross-image
    average is a Spark aggregation (partial per partition, then a tiny
    shuffle of at most 8 groups per partition).
    """
    labelled = frames.withColumn("label", frame_label()).where(F.col("label").isNotNull())
    ddl = "angle int, " + ", ".join(f"{c} double" for c in PROPERTY_COLUMNS)
    props = map_frames(labelled, _profile_row, ddl, carry=("label",))
    return (props.groupBy("label", "angle")
            .agg(F.count(F.lit(1)).alias("frames"), *[F.avg(c).alias(c) for c in PROPERTY_COLUMNS])
            .select("label", "angle", "frames", *PROPERTY_COLUMNS))


def _profile_row(row):
    levels = pixels.levels_minmax(frame_pixels(row))
    for angle, props in pixels.glcm_all_angles(levels).items():
        out = {"angle": angle}
        for p in pixels.GLCM_PROPERTIES:
            out[p.lower()] = props[p]
        yield out, 1
