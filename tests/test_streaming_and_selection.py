"""Streams across stops and restarts, and the seeded feature search."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from texspark.operators import metrics
from texspark.streaming import jobs


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_summary_stream_restart_equals_batch(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "scoring_log.parquet"))
    base = tempfile.mkdtemp(prefix="summary-stream-test-")
    src = f"{base}/source"
    # Arrival in several files; a slice of lines is sent again in a later file.
    parts = log.randomSplit([0.3, 0.3, 0.4], seed=5)
    parts.append(log.orderBy("log_id").limit(40))
    for k, p in enumerate(parts[:2]):
        p.coalesce(1).write.mode("overwrite").parquet(f"{src}/part{k}")
    stream = jobs.parquet_stream(spark, src + "/*", log.schema, max_files_per_trigger=1)
    q = jobs.scoring_summary_stream(stream, f"{base}/lines", f"{base}/summary", f"{base}/ckpt")
    q.awaitTermination()
    for k, p in enumerate(parts[2:], start=2):
        p.coalesce(1).write.mode("overwrite").parquet(f"{src}/part{k}")
    stream = jobs.parquet_stream(spark, src + "/*", log.schema, max_files_per_trigger=1)
    q = jobs.scoring_summary_stream(stream, f"{base}/lines", f"{base}/summary", f"{base}/ckpt")
    q.awaitTermination()
    got = spark.read.parquet(f"{base}/summary").select(
        "deployment", "day", "samples", "accuracy", "mean_latency_ms", "p95_latency_ms")
    assert _rows(got) == _rows(metrics.daily_scoring_summary(log))
    assert spark.read.parquet(f"{base}/lines").count() == log.select("log_id").distinct().count()


def test_bronze_stream_restart_stores_each_path_once(spark, sf001):
    from texspark.plans.image_jobs import COLLECTIONS_ROOT
    from texspark.sources import bronze

    files = spark.read.parquet(os.path.join(sf001, "image_files.parquet"))
    base = tempfile.mkdtemp(prefix="bronze-stream-test-")
    src = f"{base}/source"
    first, second = files.randomSplit([0.5, 0.5], seed=3)
    first.coalesce(2).write.mode("overwrite").parquet(f"{src}/a")
    args = (COLLECTIONS_ROOT, f"{base}/bronze", f"{base}/status", f"{base}/ckpt")
    jobs.ingest_bronze_stream(jobs.parquet_stream(spark, src + "/*", files.schema, max_files_per_trigger=1),
                              *args).awaitTermination()
    # Later arrivals, with old files sent again under a new file name.
    second.unionByName(first.limit(5)).coalesce(2).write.mode("overwrite").parquet(f"{src}/b")
    jobs.ingest_bronze_stream(jobs.parquet_stream(spark, src + "/*", files.schema, max_files_per_trigger=1),
                              *args).awaitTermination()
    stored = spark.read.parquet(f"{base}/bronze")
    assert stored.count() == stored.select("rel_path").distinct().count()
    want = bronze.bronze_candidates(files, COLLECTIONS_ROOT).select("rel_path", "label_dir", "candidates")
    got = bronze.stored_with_candidates(spark, f"{base}/bronze", f"{base}/status")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_extract_stream_resent_file_lands_once(spark, sf001):
    from texspark.plans.image_jobs import COLLECTIONS_ROOT, write_silver

    files = spark.read.parquet(os.path.join(sf001, "image_files.parquet"))
    base = tempfile.mkdtemp(prefix="extract-stream-test-")
    src = f"{base}/source"
    first, second = files.randomSplit([0.5, 0.5], seed=9)
    first.coalesce(1).write.mode("overwrite").parquet(f"{src}/a")
    second.unionByName(first.limit(4)).coalesce(1).write.mode("overwrite").parquet(f"{src}/b")
    stream = jobs.parquet_stream(spark, src + "/*", files.schema, max_files_per_trigger=1)
    jobs.extract_features_stream(stream, COLLECTIONS_ROOT, f"{base}/silver", f"{base}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{base}/silver").drop("batch_id")
    want = write_silver(files, COLLECTIONS_ROOT, f"{base}/whole")
    assert got.count() == want.count()
    assert sorted(r[0] for r in got.select("image_id").collect()) == sorted(r[0] for r in want.select("image_id").collect())
