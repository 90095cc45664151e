"""Streaming jobs over a table folder: each source table is read as a file stream.

Every job runs its stream until all available input is processed
(``availableNow``), then returns the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from texspark.plans.image_jobs import COLLECTIONS_ROOT
from texspark.plans.scoring_jobs import model_bundle
from texspark.session import scratch_dir
from texspark.sources.bronze import stored_with_candidates
from texspark.streaming import jobs


def _source(spark: SparkSession, tables_dir: str, name: str):
    return jobs.table_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_ingest_bronze(spark, tables_dir):
    base = scratch_dir(spark, "bronze-stream")
    q = jobs.ingest_bronze_stream(_source(spark, tables_dir, "image_files"), COLLECTIONS_ROOT,
                                  f"{base}/bronze", f"{base}/status", f"{base}/checkpoint")
    q.awaitTermination()
    return stored_with_candidates(spark, f"{base}/bronze", f"{base}/status")


def stream_extract_features(spark, tables_dir):
    base = scratch_dir(spark, "silver-stream")
    q = jobs.extract_features_stream(_source(spark, tables_dir, "image_files"), COLLECTIONS_ROOT,
                                     f"{base}/silver", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/silver").drop("batch_id", "origin")


def score_requests_stream(spark, tables_dir, model_dir: str | None = None):
    model, meta = model_bundle(spark, tables_dir, model_dir)
    base = scratch_dir(spark, "scoring-stream")
    q = jobs.score_requests_stream(_source(spark, tables_dir, "scoring_requests"), model, meta,
                                   f"{base}/responses", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/responses").drop("batch_id")


def stream_scoring_summary(spark, tables_dir):
    base = scratch_dir(spark, "summary-stream")
    q = jobs.scoring_summary_stream(_source(spark, tables_dir, "scoring_log"), f"{base}/lines",
                                    f"{base}/summary", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/summary").select(
        "deployment", "day", "samples", "accuracy", "mean_latency_ms", "p95_latency_ms")


def stream_scoring_latency_by_hour(spark, tables_dir):
    base = scratch_dir(spark, "latency-stream")
    q = jobs.hourly_latency_stream(_source(spark, tables_dir, "scoring_log"), f"{base}/lines",
                                   f"{base}/summary", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/summary").drop("day")
