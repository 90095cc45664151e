"""Structured Streaming versions of ingestion, extraction and scoring.

Each stream reads a Parquet source folder (new files are new data) and
writes through ``foreachBatch``.  Outputs are idempotent per micro-batch:
scoring and extraction replace the folder of their batch id, ingestion skips
destinations already stored, and the log summary keeps a de-duplicated line
store partitioned by day and rewrites only the days a batch touched.  The
checkpoint folder lets a stopped stream resume without losing or repeating
work.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from texspark.operators import metrics, scoring
from texspark.sources import bronze
from texspark.sources.bronze import _path_exists


def parquet_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """A stream over one Parquet table, be it a single file or a folder of part files."""
    schema = spark.read.parquet(path).schema
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop_path).isDirectory():
        return parquet_stream(spark, path, schema)
    folder, name = path.rsplit("/", 1)
    return parquet_stream(spark, folder, schema, name)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------ ingestion

def ingest_bronze_stream(files: DataFrame, root: str, bronze_path: str, status_path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's new destinations to bronze; stored paths are never stored again."""

    def handle(batch: DataFrame, _batch_id: int) -> None:
        bronze.ingest_bronze(batch, root, bronze_path, status_path)

    return _run(files, handle, checkpoint, available_now)


# ------------------------------------------------------------ extraction

def extract_features_stream(files: DataFrame, root: str, silver_path: str, checkpoint: str,
                            available_now: bool = True, seen_path: str | None = None) -> StreamingQuery:
    """Silver rows of each micro-batch's class image files, written to ``batch_id=<n>``.

    Paths already extracted by earlier batches are skipped (a file sent
    again lands once); each batch records its paths under its own batch id,
    and a retried batch replaces both its rows and its record.
    """
    from texspark.plans.image_jobs import write_silver

    seen_path = seen_path or silver_path.rstrip("/") + "_paths"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["path"])
        if _path_exists(spark, seen_path):
            seen = spark.read.parquet(seen_path).where(F.col("batch_id") != batch_id).select("path")
            fresh = fresh.join(seen, "path", "left_anti")
        write_silver(fresh, root, f"{silver_path}/batch_id={batch_id}")
        fresh.select("path").write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")

    return _run(files, handle, checkpoint, available_now)


# ------------------------------------------------------------ scoring

def score_requests_stream(requests: DataFrame, model: PipelineModel, meta: dict, out_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Responses of each micro-batch written to ``batch_id=<n>``; the model is loaded once per stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        responses = scoring.score_requests(batch, model, meta)
        responses.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return _run(requests, handle, checkpoint, available_now)


# ------------------------------------------------------------ log summary

def _daily_stream(log: DataFrame, lines_path: str, summary_path: str, checkpoint: str, summarise,
                  available_now: bool) -> StreamingQuery:
    """Keep ``summarise(lines)``, which returns rows with their ``day``, current while log lines arrive.

    Each batch adds its unseen ``log_id`` lines to a line store partitioned
    by day (a repeated line has the same day, so only those partitions are
    read to find repeats), then recomputes and replaces the summary of the
    days it touched.  No watermark: late lines are never dropped.
    """

    def handle(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.dropDuplicates(["log_id"])
               .withColumn("day", metrics.utc_day(F.col("logged_ts"))))
        new = new.persist()
        days = [r[0] for r in new.select("day").distinct().collect()]
        if not days:
            new.unpersist()
            return
        if _path_exists(spark, lines_path):
            seen = spark.read.parquet(lines_path).where(F.col("day").isin(days)).select("log_id")
            fresh = new.join(seen, "log_id", "left_anti")
        else:
            fresh = new
        fresh.write.mode("append").partitionBy("day").parquet(lines_path)
        touched = spark.read.parquet(lines_path).where(F.col("day").isin(days))
        (summarise(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(summary_path))
        new.unpersist()

    return _run(log, handle, checkpoint, available_now)


def scoring_summary_stream(log: DataFrame, lines_path: str, summary_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Samples, accuracy and latency per deployment and day, kept current (see ``_daily_stream``)."""
    return _daily_stream(log, lines_path, summary_path, checkpoint,
                         lambda lines: metrics.scoring_summary(metrics.log_lines(lines), ["deployment", "day"]),
                         available_now)


def hourly_latency_stream(log: DataFrame, lines_path: str, summary_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Latency percentiles per deployment and hour, kept current (see ``_daily_stream``)."""
    return _daily_stream(log, lines_path, summary_path, checkpoint,
                         lambda lines: metrics.hourly_latency(lines).withColumn("day", metrics.utc_day(F.col("hour"))),
                         available_now)
