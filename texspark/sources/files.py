"""Labelled image collections held as a binary file listing.

A listing has Spark's ``binaryFile`` columns (``path``, ``modification_time``,
``length``, ``content``); paths look like ``<root>/<collection>/<dir>/<name>``.
Class files lie directly in a ``yes`` (label 1) or ``no`` (label 0) folder.
All parsing is built-in string expressions, so path predicates run before the
file bytes are touched and projections that skip ``content`` never read it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from texspark.operators.ranking import exact_row_number

# File extensions accepted as images, compared lower-cased.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff")
# Class folder names and their labels.
CLASS_DIRS = {"yes": 1, "no": 0}
# Serving's class names for the two folders.
CLASS_NAMES = {"yes": "tumor", "no": "no_tumor"}


def _path_regex(root: str) -> str:
    return "^" + re.escape(root.rstrip("/")) + "/([^/]+)/([^/]+)/([^/]+)$"


def with_path_parts(files: DataFrame, root: str) -> DataFrame:
    """Add ``collection``, ``label_dir`` and ``name`` for paths exactly three levels under ``root``."""
    rx = _path_regex(root)
    return (files
            .withColumn("collection", F.regexp_extract("path", rx, 1))
            .withColumn("_dir", F.regexp_extract("path", rx, 2))
            .withColumn("name", F.regexp_extract("path", rx, 3))
            .withColumn("label_dir", F.when(F.col("_dir").isin(*CLASS_DIRS), F.col("_dir")))
            .drop("_dir"))


def extension_of(name: Column) -> Column:
    """Text after the last dot of a file name, lower-cased; null without a dot."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))


def stem_of(name: Column) -> Column:
    """File name without its last dot and what follows."""
    return F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)


def label_of(label_dir: Column) -> Column:
    return F.when(label_dir == "yes", F.lit(1)).when(label_dir == "no", F.lit(0))


def folder_files(files: DataFrame, root: str) -> DataFrame:
    """Files lying directly in a ``yes`` or ``no`` folder of a collection, any extension."""
    return with_path_parts(files, root).where(F.col("label_dir").isNotNull())


def class_files(files: DataFrame, root: str) -> DataFrame:
    """Class files with an image extension, plus ``extension``, ``image_id`` and ``label``."""
    ext = extension_of(F.col("name"))
    return (folder_files(files, root)
            .withColumn("extension", ext)
            .where(F.col("extension").isin(*IMAGE_EXTENSIONS))
            .withColumn("image_id", stem_of(F.col("name")))
            .withColumn("label", label_of(F.col("label_dir"))))


def scan_image_folders(files: DataFrame, root: str, strict: bool = True) -> DataFrame:
    """One row per file directly in a class folder: path, collection, label_dir, name.

    A collection without a class folder simply contributes nothing.  With
    ``strict``, a listing without any image file raises, as an empty
    training set is never intended.
    """
    out = folder_files(files, root).select("path", "collection", "label_dir", "name")
    if strict and out.where(extension_of(F.col("name")).isin(*IMAGE_EXTENSIONS)).isEmpty():
        raise ValueError(f"no image files found in the class folders under {root}")
    return out


def filter_image_files(files: DataFrame, root: str) -> DataFrame:
    """Class files with an image extension (case ignored): path, extension."""
    return class_files(files, root).select("path", "extension")


def derive_id_and_label(files: DataFrame, root: str) -> DataFrame:
    """Image id (file stem) and 0/1 label of each class file."""
    return class_files(files, root).select("path", "image_id", F.col("label").cast("int").alias("label"))


def duplicate_image_ids(files: DataFrame, root: str) -> DataFrame:
    """Image ids held by two or more class files, with label and collection spread."""
    ids = class_files(files, root).select("image_id", "label", "collection")
    return (ids.groupBy("image_id")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_distinct("label").cast("int").alias("labels"),
                 F.count_distinct("collection").alias("collections"))
            .where(F.col("files") >= 2))


def read_image_folders(spark: SparkSession, root: str) -> DataFrame:
    """List real image folders ``<root>/<collection>/{yes,no}/*`` with the ``binaryFile`` source.

    Missing class folders are tolerated by the glob.  The columns follow the
    listing layout used by every operator here.
    """
    df = (spark.read.format("binaryFile")
          .load(f"{root.rstrip('/')}/*/{{yes,no}}/*"))
    # A glob that matches a nested folder lists its files too; keep only
    # files lying directly in a class folder.
    qualified = root.rstrip("/")
    if qualified.startswith("file://"):
        qualified = "file:" + qualified[len("file://"):]
    elif "://" not in qualified and not qualified.startswith("file:"):
        qualified = "file:" + qualified
    df = df.where(F.col("path").rlike(_path_regex(qualified).replace("([^/]+)/([^/]+)/", "([^/]+)/(yes|no)/")))
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def encode_requests(files: DataFrame, root: str) -> DataFrame:
    """JSON scoring requests for the files lying directly in class folders.

    ``seq`` numbers the files of a collection: ``yes`` files by path, then
    ``no`` files by path.  The payload is standard base64 without line
    breaks.  Numbering runs on the keys only, so the file bytes never pass
    through the sort, and a collection holding most files is still numbered
    by many tasks.
    """
    keys = (folder_files(files, root).select("path", "collection", "label_dir")
            .withColumn("_class_order", F.when(F.col("label_dir") == "yes", 0).otherwise(1)))
    seq = exact_row_number(keys, ["collection"], ["_class_order", "path"], "seq").drop("_class_order")
    payload = folder_files(files, root).select(
        "path", F.regexp_replace(F.base64("content"), r"[\r\n]", "").alias("image_base64"))
    true_label = F.when(F.col("label_dir") == "yes", "tumor").otherwise("no_tumor")
    return (seq.join(payload, "path")
            .select("path", "collection", "seq", true_label.alias("true_label"), "image_base64",
                    F.to_json(F.struct("image_base64")).alias("body")))
