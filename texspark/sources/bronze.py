"""Bronze ingestion: copy new class image files into an append-only table.

Identity is the destination ``rel_path`` (``<dir>/<name>``, without the
collection), never the content, so a changed file under a stored path is
skipped.  The bronze table is Parquet, appended to; only its ``rel_path``
column is read to find what is already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from texspark.session import scratch_dir
from texspark.sources.files import class_files

BRONZE_COLUMNS = ("rel_path", "label_dir", "content", "source_path", "candidates", "ingested_ts")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def stored_paths(spark: SparkSession, bronze_path: str) -> DataFrame | None:
    """``rel_path`` of every row already in bronze, or None when the table does not exist yet."""
    if not _path_exists(spark, bronze_path):
        return None
    return spark.read.parquet(bronze_path).select("rel_path")


def bronze_candidates(files: DataFrame, root: str) -> DataFrame:
    """One row per distinct rel_path, chosen by names alone: label_dir, smallest source path, how often it is listed, and count."""
    names = class_files(files, root).select("label_dir", F.concat_ws("/", "label_dir", "name").alias("rel_path"), "path")
    listed = names.groupBy("rel_path", "label_dir", "path").agg(F.count(F.lit(1)).alias("listed"))
    return (listed.groupBy("rel_path", "label_dir").agg(F.min(F.struct("path", "listed")).alias("file"), F.sum("listed").alias("candidates"))
            .select("rel_path", "label_dir", F.col("file.path").alias("source_path"), "file.listed", "candidates"))


def with_content(chosen: DataFrame, files: DataFrame) -> DataFrame:
    """The chosen files with their bytes.

    ``chosen`` is a stored table, so Spark knows its size: it is broadcast if small enough, and no bytes are shuffled then.
    Only files that the listing holds more than once need to be reduced to one row.
    """
    rows = files.select(F.col("path").alias("source_path"), "content").join(chosen, "source_path")
    if chosen.where("listed > 1").isEmpty():
        return rows
    repeated = rows.where("listed > 1")
    return rows.where("listed = 1").unionByName(repeated.dropDuplicates(["rel_path"]))


def ingest_bronze(files: DataFrame, root: str, bronze_path: str, status_path: str | None = None) -> DataFrame:
    """Append new destinations to bronze and return the rows appended by this run.

    A per-file status (``uploaded`` for the file whose bytes were stored,
    ``skipped`` otherwise) is appended to ``status_path`` when given.  A
    rerun over the same input appends nothing to bronze.  If a run stopped after
    it had stored files and before it wrote their status, the next one over the
    same files reports them as uploaded.
    """
    spark = files.sparkSession
    cand = bronze_candidates(files, root)
    stored = stored_paths(spark, bronze_path)
    new = cand if stored is None else cand.join(stored, "rel_path", "left_anti")
    chosen_dir = scratch_dir(spark, "bronze-chosen")
    new.write.parquet(chosen_dir)
    new = with_content(spark.read.parquet(chosen_dir), files).withColumn("ingested_ts", F.current_timestamp()).select(*BRONZE_COLUMNS)
    # Materialise the new rows once: the same set feeds bronze and the status.
    staged_dir = scratch_dir(spark, "bronze-batch")
    new.write.mode("overwrite").parquet(staged_dir)
    appended = spark.read.parquet(staged_dir)
    appended.write.mode("append").parquet(bronze_path)
    if status_path:
        cf = class_files(files, root).select("path", F.concat_ws("/", "label_dir", "name").alias("rel_path"))
        up = spark.read.parquet(bronze_path).select(F.col("source_path").alias("path"), F.lit("uploaded").alias("_up"))
        if _path_exists(spark, status_path):
            up = up.join(spark.read.parquet(status_path).filter("status = 'uploaded'"), "path", "left_anti")
        status = (cf.join(up, "path", "left")
                  .select("path", "rel_path", F.coalesce("_up", F.lit("skipped")).alias("status"),
                          F.current_timestamp().alias("status_ts")))
        status.write.mode("append").parquet(status_path)
    return spark.read.parquet(staged_dir).select("rel_path", "label_dir", "candidates")


def stored_with_candidates(spark: SparkSession, bronze_path: str, status_path: str) -> DataFrame:
    """Stored destinations with candidates counted over every file ever seen for them.

    Bronze keeps the first stored copy; the per-file status table records
    each arriving file, so distinct source paths per destination give the
    candidate count across all runs or micro-batches.
    """
    counts = (spark.read.parquet(status_path).groupBy("rel_path")
              .agg(F.count_distinct("path").alias("candidates")))
    return (spark.read.parquet(bronze_path).select("rel_path", "label_dir")
            .join(counts, "rel_path", "left")
            .select("rel_path", "label_dir", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates")))
