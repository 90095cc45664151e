"""Jobs compared with independent DuckDB statements of their results."""

import datetime as dt
import math
import os

import duckdb
import pytest

from texspark.plans import image_jobs, log_jobs, stream_jobs, training_jobs

TABLES = ("image_files", "scoring_log", "image_labels", "backfill_runs", "texture_features", "store_snapshots")

CASES = [
    ("scan_image_folders", image_jobs.scan_image_folders, image_jobs.SCAN_IMAGE_FOLDERS_SQL),
    ("filter_image_files", image_jobs.filter_image_files, image_jobs.FILTER_IMAGE_FILES_SQL),
    ("derive_id_and_label", image_jobs.derive_id_and_label, image_jobs.DERIVE_ID_AND_LABEL_SQL),
    ("duplicate_image_ids", image_jobs.duplicate_image_ids, image_jobs.DUPLICATE_IMAGE_IDS_SQL),
    ("encode_requests", image_jobs.encode_requests, image_jobs.ENCODE_REQUESTS_SQL),
    ("accuracy", log_jobs.accuracy, log_jobs.ACCURACY_SQL),
    ("confusion_matrix", log_jobs.confusion_matrix, log_jobs.CONFUSION_MATRIX_SQL),
    ("classification_report", log_jobs.classification_report, log_jobs.CLASSIFICATION_REPORT_SQL),
    ("scoring_summary", log_jobs.scoring_summary, log_jobs.SCORING_SUMMARY_SQL),
    ("daily_scoring_summary", log_jobs.daily_scoring_summary, log_jobs.DAILY_SCORING_SUMMARY_SQL),
    ("stream_scoring_summary", stream_jobs.stream_scoring_summary, log_jobs.DAILY_SCORING_SUMMARY_SQL),
    ("latency_by_hour", stream_jobs.stream_scoring_latency_by_hour, log_jobs.LATENCY_BY_HOUR_SQL),
    ("tumor_roc_auc", log_jobs.tumor_roc_auc, log_jobs.TUMOR_ROC_AUC_SQL),
    ("probability_calibration", log_jobs.probability_calibration, log_jobs.PROBABILITY_CALIBRATION_SQL),
    ("normalize_labels", log_jobs.normalize_labels, log_jobs.NORMALIZE_LABELS_SQL),
    ("latest_image_labels", log_jobs.latest_image_labels, log_jobs.LATEST_IMAGE_LABELS_SQL),
    ("backfill_status_current", log_jobs.backfill_status_current, log_jobs.BACKFILL_STATUS_CURRENT_SQL),
    ("retrieve_features", log_jobs.retrieve_features, log_jobs.RETRIEVE_FEATURES_SQL),
    ("conform_feature_set", log_jobs.conform_feature_set, log_jobs.CONFORM_FEATURE_SET_SQL),
    ("backfill_feature_set", log_jobs.backfill_feature_set, log_jobs.BACKFILL_FEATURE_SET_SQL),
    ("split_train_test", training_jobs.split_train_test, training_jobs.SPLIT_TRAIN_TEST_SQL),
    ("cv_fold_assignment", training_jobs.cv_fold_assignment, training_jobs.CV_FOLD_ASSIGNMENT_SQL),
    ("run_summary", training_jobs.run_summary, training_jobs.RUN_SUMMARY_SQL),
    ("feature_columns", training_jobs.feature_columns, training_jobs.FEATURE_COLUMNS_SQL),
    ("variance_threshold", training_jobs.variance_threshold, training_jobs.VARIANCE_THRESHOLD_SQL),
    ("feature_correlations", training_jobs.feature_correlations, training_jobs.FEATURE_CORRELATIONS_SQL),
    ("clean_silver_table", training_jobs.clean_silver_table, training_jobs.CLEAN_SILVER_TABLE_SQL),
    ("feature_drift_by_month", log_jobs.feature_drift_by_month, log_jobs.FEATURE_DRIFT_BY_MONTH_SQL),
    ("assemble_features", training_jobs.assemble_features, training_jobs.ASSEMBLE_FEATURES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    got = job(spark, folder)
    want = duck.sql(sql)
    assert list(got.columns) == list(want.columns)
    assert _rows(got.collect()) == _rows(want.fetchall())
