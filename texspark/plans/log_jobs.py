"""Jobs over the scoring log, the feature-store tables and label events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from texspark.functions.labels import annotation_value, normalize_label
from texspark.operators import drift, metrics, store
from texspark.session import read_table, scratch_dir
from texspark.sources.bronze import _path_exists


def scoring_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scoring_log")


def accuracy(spark, tables_dir):
    return metrics.accuracy(metrics.log_lines(scoring_log(spark, tables_dir)))


def confusion_matrix(spark, tables_dir):
    return metrics.confusion_matrix(metrics.log_lines(scoring_log(spark, tables_dir)))


def classification_report(spark, tables_dir):
    return metrics.classification_report(metrics.log_lines(scoring_log(spark, tables_dir)))


def scoring_summary(spark, tables_dir):
    return metrics.scoring_summary(metrics.log_lines(scoring_log(spark, tables_dir)))


def daily_scoring_summary(spark, tables_dir):
    return metrics.daily_scoring_summary(scoring_log(spark, tables_dir))


def approx_latency_percentiles(spark, tables_dir):
    return metrics.approx_latency_percentiles(scoring_log(spark, tables_dir))


def tumor_roc_auc(spark, tables_dir):
    return metrics.tumor_roc_auc(scoring_log(spark, tables_dir))


def probability_calibration(spark, tables_dir):
    return metrics.probability_calibration(scoring_log(spark, tables_dir))


def normalize_labels(spark, tables_dir):
    """Distinct raw label spellings and serving's class name for each."""
    labels = read_table(spark, tables_dir, "image_labels").select("label").where(F.col("label").isNotNull()).distinct()
    return labels.select("label", normalize_label(F.col("label")).alias("normalized"))


def latest_image_labels(spark, tables_dir):
    """The current label table, written to a folder of its own and returned."""
    out = store.latest_labels(read_table(spark, tables_dir, "image_labels"))
    path = scratch_dir(spark, "current-labels")
    out.write.parquet(path)
    return spark.read.parquet(path)


def backfill_status_current(spark, tables_dir):
    return store.current_status(read_table(spark, tables_dir, "backfill_runs"))


def conform_feature_set(spark, tables_dir):
    """Conformance report of the store source; the conformed table is written alongside."""
    src = read_table(spark, tables_dir, "store_snapshots")
    store.conformed_table(src).write.mode("overwrite").parquet(scratch_dir(spark, "conformed"))
    return store.conform_report(src)


def feature_drift_by_month(spark, tables_dir, baseline: dt.date = dt.date(2026, 3, 1)):
    """How far every store feature has moved since the baseline month, to tell when to train again."""
    snapshots = read_table(spark, tables_dir, "store_snapshots")
    features = [c for c in snapshots.columns if c not in ("image_id", "event_ts", "created_ts")]
    return drift.monthly_drift(snapshots, features, "event_ts", baseline)


def run_backfill(snapshots: DataFrame, runs: DataFrame, now: dt.datetime, store_path: str, status_path: str,
                 spec: store.FeatureSetSpec = store.FeatureSetSpec()) -> DataFrame:
    """Materialise eligible days into ``store_path`` (partitioned by day) and record their status.

    Each day's partition is replaced on its own (dynamic overwrite); status
    rows are appended only after the data is written.  Returns the per-day
    summary of this run.
    """
    spark = snapshots.sparkSession
    history = runs.withColumn("materialized_until", F.lit(None).cast("timestamp"))
    if _path_exists(spark, status_path):
        history = history.unionByName(spark.read.parquet(status_path))
    planned = store.plan_backfill(snapshots, history, now, spec)
    summary_path = scratch_dir(spark, "backfill-summary")
    store.backfill_summary(planned, now, spec).write.mode("overwrite").parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    if summary.isEmpty():
        return summary
    (planned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store_path))
    store.status_rows(summary, now, spec).write.mode("append").parquet(status_path)
    return summary


def backfill_feature_set(spark, tables_dir, now: dt.datetime | None = None):
    now = now or dt.datetime.now(dt.timezone.utc)
    base = scratch_dir(spark, "offline-store")
    return run_backfill(read_table(spark, tables_dir, "store_snapshots"),
                        read_table(spark, tables_dir, "backfill_runs"), now,
                        f"{base}/features", f"{base}/status")


# ------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the log and store jobs return, over tables
# registered under their own names; tests compare the jobs with them.

_LOG_LINES_SQL = """
SELECT log_id, logged_ts, deployment, true_label, coalesce(prediction, 'unknown') AS prediction, latency_ms
FROM scoring_log
WHERE true_label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY log_id) = 1
"""

ACCURACY_SQL = f"""
SELECT count(*) AS rows, CAST(coalesce(sum(CASE WHEN prediction = true_label THEN 1 ELSE 0 END), 0) AS BIGINT) AS correct,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(CASE WHEN prediction = true_label THEN 1 ELSE 0 END) / count(*) END
         AS accuracy
FROM ({_LOG_LINES_SQL}) l
"""

CONFUSION_MATRIX_SQL = f"""
WITH l AS ({_LOG_LINES_SQL}),
classes AS (SELECT true_label AS c FROM l UNION SELECT prediction FROM l)
SELECT t.c AS true_label, p.c AS predicted,
       CAST((SELECT count(*) FROM l WHERE l.true_label = t.c AND l.prediction = p.c) AS BIGINT) AS rows
FROM classes t, classes p
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH l AS ({_LOG_LINES_SQL}),
classes AS (SELECT true_label AS c FROM l UNION SELECT prediction FROM l),
per AS (
  SELECT c AS class,
         (SELECT count(*) FROM l WHERE true_label = c AND prediction = c) AS tp,
         (SELECT count(*) FROM l WHERE prediction = c) AS npred,
         (SELECT count(*) FROM l WHERE true_label = c) AS support
  FROM classes),
pr AS (
  SELECT class, support, tp,
         CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM pr),
tot AS (SELECT sum(support) AS n, sum(tp) AS tp FROM f)
SELECT class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE tp / n END, CAST(n AS BIGINT) FROM tot
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST((SELECT n FROM tot) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""

SCORING_SUMMARY_SQL = f"""
SELECT count(*) AS samples,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE sum(CASE WHEN prediction = true_label THEN 1 ELSE 0 END) / count(*) END
         AS accuracy,
       avg(latency_ms) AS mean_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM ({_LOG_LINES_SQL}) l
"""

DAILY_SCORING_SUMMARY_SQL = f"""
SELECT deployment, CAST(timezone('UTC', logged_ts) AS DATE) AS day, count(*) AS samples,
       sum(CASE WHEN prediction = true_label THEN 1 ELSE 0 END) / count(*) AS accuracy,
       avg(latency_ms) AS mean_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms
FROM ({_LOG_LINES_SQL}) l
GROUP BY deployment, CAST(timezone('UTC', logged_ts) AS DATE)
"""

NORMALIZE_LABELS_SQL = """
SELECT DISTINCT label,
       CASE WHEN label IN ('1', 'tumor', 'yes', 'True') THEN 'tumor'
            WHEN label IN ('0', 'no_tumor', 'no', 'False') THEN 'no_tumor'
            ELSE label END AS normalized
FROM image_labels
WHERE label IS NOT NULL
"""

LATEST_IMAGE_LABELS_SQL = """
WITH e AS (
  SELECT DISTINCT image_id, labelled_ts, label, annotator,
         CASE WHEN lower(trim(label)) IN ('yes', '1', 'tumor', 'true') THEN 1
              WHEN lower(trim(label)) IN ('no', '0', 'no_tumor', 'false') THEN 0 END AS value
  FROM image_labels),
u AS (SELECT * FROM e WHERE value IS NOT NULL),
last AS (SELECT image_id, max(labelled_ts) AS ts FROM u GROUP BY image_id),
at_last AS (
  SELECT u.image_id, min(value) AS lo, max(value) AS hi
  FROM u JOIN last ON u.image_id = last.image_id AND u.labelled_ts = last.ts GROUP BY u.image_id)
SELECT u.image_id, last.ts AS labelled_ts,
       CAST(CASE WHEN at_last.lo = at_last.hi THEN at_last.lo END AS INTEGER) AS label_value,
       count(*) AS events, min(value) <> max(value) AS relabelled
FROM u JOIN last USING (image_id) JOIN at_last USING (image_id)
GROUP BY u.image_id, last.ts, at_last.lo, at_last.hi
"""

BACKFILL_STATUS_CURRENT_SQL = """
SELECT feature_set, version, window_start,
       arg_max(window_end, updated_ts) AS window_end, arg_max(status, updated_ts) AS status,
       max(updated_ts) AS updated_ts, count(*) AS updates
FROM backfill_runs
GROUP BY feature_set, version, window_start
"""


def retrieve_features(spark, tables_dir):
    """Usable label events with the store features current at their time (point in time)."""
    events = (read_table(spark, tables_dir, "image_labels").dropDuplicates()
              .withColumn("label_value", annotation_value(F.col("label")))
              .where(F.col("label_value").isNotNull())
              .select("image_id", "labelled_ts", F.col("label_value").cast("int").alias("label_value")))
    snaps = read_table(spark, tables_dir, "store_snapshots").dropDuplicates()
    return store.retrieve_features(events, snaps)

RETRIEVE_FEATURES_SQL = """
WITH e AS (
  SELECT image_id, labelled_ts,
         CAST(CASE WHEN lower(trim(label)) IN ('yes', '1', 'tumor', 'true') THEN 1
                   WHEN lower(trim(label)) IN ('no', '0', 'no_tumor', 'false') THEN 0 END AS INTEGER) AS label_value
  FROM (SELECT DISTINCT * FROM image_labels) l
  WHERE lower(trim(label)) IN ('yes', '1', 'tumor', 'true', 'no', '0', 'no_tumor', 'false')),
s AS (SELECT DISTINCT * FROM store_snapshots)
SELECT e.image_id, e.labelled_ts, e.label_value, s.event_ts, s.* EXCLUDE (image_id, event_ts, created_ts)
FROM e ASOF LEFT JOIN s ON e.image_id = s.image_id AND e.labelled_ts >= s.event_ts
"""


def _conform_sql() -> str:
    spec = store.FeatureSetSpec()
    declared = ", ".join(f"('{c}', {k})" for k, c in enumerate(spec.features))
    fails = " + ".join(f'count(*) FILTER (WHERE "{c}" IS NOT NULL AND TRY_CAST("{c}" AS FLOAT) IS NULL)'
                       for c in spec.features)
    return f"""
WITH declared AS (SELECT * FROM (VALUES {declared}) d(name, pos)),
cols AS (SELECT column_name AS name FROM information_schema.columns WHERE table_name = 'store_snapshots')
SELECT (SELECT count(*) FROM store_snapshots) AS rows,
       coalesce((SELECT list(name ORDER BY pos) FROM declared WHERE name NOT IN (SELECT name FROM cols)),
                CAST([] AS VARCHAR[])) AS missing_columns,
       coalesce((SELECT list(name ORDER BY name) FROM cols
                 WHERE name NOT IN ('{spec.key}', '{spec.timestamp}') AND name NOT IN (SELECT name FROM declared)),
                CAST([] AS VARCHAR[])) AS extra_columns,
       (SELECT count(*) FROM store_snapshots WHERE {spec.key} IS NULL OR {spec.timestamp} IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT 1 FROM store_snapshots GROUP BY {spec.key}, {spec.timestamp}
                              HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT {fails} FROM store_snapshots) AS cast_failures
"""


# Conformance of the store source to the declared feature set.
CONFORM_FEATURE_SET_SQL = _conform_sql()

# Days materialised by a first backfill run at the current time.
BACKFILL_FEATURE_SET_SQL = """
WITH st AS (
  SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, arg_max(status, updated_ts) AS status
  FROM backfill_runs WHERE feature_set = 'image_texture' AND version = '1'
  GROUP BY CAST(timezone('UTC', window_start) AS DATE)),
inside AS (
  SELECT *, CAST(timezone('UTC', event_ts) AS DATE) AS day
  FROM (SELECT DISTINCT * FROM store_snapshots) s
  WHERE event_ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND event_ts < now() - INTERVAL 1 HOUR)
SELECT i.day, count(*) AS rows, count(DISTINCT i.image_id) AS images,
       CASE WHEN i.day + 1 <= CAST(timezone('UTC', now() - INTERVAL 1 HOUR) AS DATE) THEN 'Complete'
            ELSE 'Incomplete' END AS new_status
FROM inside i LEFT JOIN st ON st.day = i.day
WHERE coalesce(st.status, 'None') IN ('None', 'Incomplete')
GROUP BY i.day
"""

TUMOR_ROC_AUC_SQL = """
WITH u AS (
  SELECT deployment, true_label = 'tumor' AS tumor,
         CASE WHEN prediction = 'tumor' THEN probability ELSE 1 - probability END AS score
  FROM (SELECT * FROM scoring_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
  WHERE true_label IN ('tumor', 'no_tumor') AND prediction IN ('tumor', 'no_tumor')
    AND probability IS NOT NULL AND NOT isnan(probability)),
p AS (
  SELECT a.deployment, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM u a JOIN u b ON a.deployment = b.deployment AND a.tumor AND NOT b.tumor GROUP BY a.deployment)
SELECT u.deployment, count(*) FILTER (tumor) AS tumors, count(*) FILTER (NOT tumor) AS non_tumors, any_value(p.auc) AS auc
FROM u LEFT JOIN p ON p.deployment = u.deployment GROUP BY u.deployment
"""

PROBABILITY_CALIBRATION_SQL = """
SELECT deployment,
       CAST(len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda x: x <= probability)) AS INTEGER)
         AS band,
       count(*) AS lines, avg(probability) AS mean_probability,
       avg(CASE WHEN prediction = true_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM (SELECT * FROM scoring_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
WHERE true_label IS NOT NULL AND prediction IS NOT NULL AND probability BETWEEN 0 AND 1
GROUP BY ALL
"""

LATENCY_BY_HOUR_SQL = """
SELECT deployment, CAST(date_trunc('hour', logged_ts AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS hour,
       count(*) AS lines, quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM (SELECT * FROM scoring_log QUALIFY row_number() OVER (PARTITION BY log_id) = 1)
GROUP BY ALL
"""

FEATURE_DRIFT_BY_MONTH_SQL = """
WITH rows AS (SELECT DISTINCT * FROM store_snapshots),
cells AS (FROM (SELECT CAST(date_trunc('month', event_ts) AS DATE) AS month, * EXCLUDE (image_id, event_ts, created_ts) FROM rows)
          UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (month))))),
months AS (SELECT DISTINCT feature, month FROM cells WHERE month <> DATE '2026-03-01'),
v AS (SELECT feature, month, value FROM cells WHERE value IS NOT NULL AND NOT isnan(value)),
pooled AS (SELECT m.feature, m.month, v.value, v.month = m.month AS own
         FROM months m JOIN v ON v.feature = m.feature AND (v.month = m.month OR v.month = DATE '2026-03-01')),
steps AS (SELECT feature, month, value, count(*) FILTER (NOT own) AS b, count(*) FILTER (own) AS n FROM pooled GROUP BY ALL),
sums AS (SELECT feature, month, sum(b) OVER past AS b_here, sum(n) OVER past AS n_here, sum(b) OVER every AS b_all, sum(n) OVER every AS n_all
         FROM steps WINDOW past AS (PARTITION BY feature, month ORDER BY value), every AS (PARTITION BY feature, month)),
found AS (SELECT feature, month, max(b_all) AS b, max(n_all) AS n, max(abs(b_here / b_all - n_here / n_all)) AS drift FROM sums GROUP BY ALL)
SELECT feature, month, CAST(coalesce(b, 0) AS BIGINT) AS baseline_values, CAST(coalesce(n, 0) AS BIGINT) AS month_values,
       CASE WHEN b > 0 AND n > 0 THEN drift END AS drift
FROM months LEFT JOIN found USING (feature, month)
"""
