"""Scoring requests with a model trained on features of the same kind of images."""

import base64
import json
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from texspark.plans import training_jobs


def _png(arr):
    """A lossless PNG of a gray, RGB or RGBA array, built for the test."""
    arr = np.asarray(arr, dtype=np.uint8)
    h, w = arr.shape[:2]
    color = 0 if arr.ndim == 2 else {3: 2, 4: 6}[arr.shape[2]]
    raw = b"".join(b"\x00" + arr[r].tobytes() for r in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _image(label, rng, size=20):
    base = rng.integers(60, 120, size=(size, size))
    if label:
        base[:, ::2] += 100  # stripes mark the positive class
    return np.clip(base, 0, 255)


def test_training_needs_both_class_folders(spark, sf001, tmp_path):
    (spark.read.parquet(f"{sf001}/image_files.parquet").where(~F.col("path").contains("/no/"))
     .write.parquet(f"{tmp_path}/image_files.parquet"))
    with pytest.raises(ValueError, match="no folder no"):
        training_jobs.trained_on_images(spark, str(tmp_path))
