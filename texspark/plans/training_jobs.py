"""Training jobs over a silver feature table: split, selection, forests, evaluation.

The split is written once and every later step reads the written tables, so
all steps see the same rows, and the test side reaches only the final
evaluation.  Selection and training run MLlib forests on Spark; the driver
holds feature lists, scores and small metric documents.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from texspark.operators import cleaning, correlation, forest, importance, metrics, selection, split
from texspark.plans import image_jobs
from texspark.session import checkpoint_root, read_table, scratch_dir
from texspark.sources import artifacts, files

FEATURE_SET_VERSION = "1"


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "texture_features")


def _split_of(spark, tables_dir):
    return split.written_split(silver(spark, tables_dir), scratch_dir(spark, "gold-data"))


# ------------------------------------------------------------ columns and split

def feature_columns(spark, tables_dir):
    cols = split.feature_columns(silver(spark, tables_dir))
    return spark.createDataFrame([(k + 1, c) for k, c in enumerate(cols)], "position int, name string")


def assemble_features(spark, tables_dir, names: list[str] | None = None):
    """Chosen features (default: all, sorted by name) as one array per row; null and NaN kept."""
    table = silver(spark, tables_dir)
    cols = split.feature_columns(table)
    names = sorted(cols) if names is None else list(names)
    unknown = [n for n in names if n not in table.columns]
    if unknown:
        raise ValueError(f"unknown feature names: {unknown}")
    return table.select("image_id", "label", F.array(*[F.col(n).cast("double") for n in names]).alias("features"))


def split_train_test(spark, tables_dir):
    out = scratch_dir(spark, "gold-data")
    split.written_split(silver(spark, tables_dir), out)
    return split.split_counts(spark.read.parquet(out))


def cv_fold_assignment(spark, tables_dir):
    train, _test = _split_of(spark, tables_dir)
    return split.assign_folds(train).groupBy("label", "fold").agg(F.count(F.lit(1)).alias("rows"))


def variance_threshold(spark, tables_dir):
    table = silver(spark, tables_dir)
    found = selection.variance_table(table, split.feature_columns(table)).select("feature", "position", "variance", "kept")
    rows = found.collect()  # one for each column of the table
    if not any(r["kept"] for r in rows):
        raise ValueError("no feature has positive variance")
    return spark.createDataFrame(rows, found.schema)


def feature_correlations(spark, tables_dir):
    """How alike the silver features are, to find those that add nothing to others."""
    table = silver(spark, tables_dir)
    return correlation.feature_correlations(table, split.feature_columns(table))


def clean_silver_table(spark, tables_dir):
    """Make the silver table fit for training; the clean and the doubtful rows are written to folders of their own."""
    table, out = silver(spark, tables_dir), scratch_dir(spark, "clean-silver")
    return cleaning.clean_table(table, split.feature_columns(table), f"{out}/clean", f"{out}/quarantine")


def run_summary(spark, tables_dir):
    """Input figures of a training run, appended with its duration to the run metrics table.

    The table lives under the checkpoint folder and grows by one row per
    run; the job returns this run's row.
    """
    t0 = time.perf_counter()
    table = silver(spark, tables_dir)
    n_features = len(split.feature_columns(table))
    row = table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("image_id").alias("images"),
                    F.sum((F.col("label") == 1).cast("long")).alias("positives"))
    test = F.expr("(rows + 4) div 5")  # ceil(0.2 * rows) in integers
    out = row.select("rows", "images", F.lit(n_features).alias("num_features"),
                     F.coalesce("positives", F.lit(0)).alias("positives"),
                     (F.col("rows") - test).alias("num_train"), test.alias("num_test"))
    out = spark.createDataFrame([out.first()], out.schema)
    seconds = time.perf_counter() - t0
    run_id = uuid.uuid4().hex
    path = f"{checkpoint_root(spark)}/texspark-tables/run_metrics"
    (out.withColumn("run_id", F.lit(run_id)).withColumn("tables_dir", F.lit(tables_dir))
     .withColumn("duration_seconds", F.lit(seconds))
     .withColumn("recorded_ts", F.current_timestamp()).write.mode("append").parquet(path))
    return (spark.read.parquet(path).where(F.col("run_id") == run_id)
            .select("rows", "images", "num_features", "positives", "num_train", "num_test"))


# ------------------------------------------------------------ forests

def fit_random_forest(spark, tables_dir, trees: int = 100, features: list[str] | None = None):
    train, test = _split_of(spark, tables_dir)
    feats = features or split.feature_columns(train)
    model = forest.fit_forest(train, feats, trees)
    return forest.predict(model, test, feats, ["image_id", "label"])


def cross_validate_accuracy(spark, tables_dir, features: list[str] | None = None, trees: int = 120):
    train, _test = _split_of(spark, tables_dir)
    feats = features or split.feature_columns(train)
    folded = split.assign_folds(train.select("label", *[c for c in train.columns if c in feats]))
    res = forest.cross_validate(folded, feats, 3, trees)
    mean = sum(a for _k, _n, a in res) / len(res)
    rows = [(k, n, a) for k, n, a in res] + [(-1, sum(n for _k, n, _a in res), mean)]
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def ga_selection(spark, tables_dir, cfg: selection.GAConfig | None = None):
    """Per-generation best masks of the search over the training part."""
    train, _test = _split_of(spark, tables_dir)
    result = selection.ga_selection(train, split.feature_columns(train), cfg)
    return spark.createDataFrame(
        [(h["generation"], h["features"], h["num_features"], h["best_fitness"], h["evaluations"])
         for h in result.history],
        "generation int, features array<string>, num_features int, best_fitness double, evaluations bigint")


def baseline_selection(spark, tables_dir):
    train, _test = _split_of(spark, tables_dir)
    fit, valid = selection.inner_split(train)
    base = selection.baseline_selection(fit, valid, split.feature_columns(train))
    out = scratch_dir(spark, "gold-metrics")
    artifacts.write_json_doc(spark, {"baseline_selected_features": base["features"]}, f"{out}/selection")
    artifacts.write_json_doc(spark, {"baseline_accuracy": base["accuracy"],
                                     "baseline_num_features": base["num_features"]}, f"{out}/baseline_metrics")
    return spark.createDataFrame([(base["features"], base["num_features"], base["accuracy"])],
                                 "features array<string>, num_features int, accuracy double")


def write_selection(spark: SparkSession, result: dict, out_dir: str) -> None:
    base, ga = result["baseline"], result["ga"]
    artifacts.write_json_doc(spark, {"selected_features": ga["features"],
                                     "baseline_selected_features": base["features"]}, f"{out_dir}/selection")
    artifacts.write_json_doc(spark, {"baseline_accuracy": base["accuracy"],
                                     "baseline_num_features": base["num_features"]}, f"{out_dir}/baseline_metrics")
    artifacts.write_json_doc(spark, {"ga_accuracy": ga["accuracy"], "ga_num_features": ga["num_features"],
                                     "ga_runtime_seconds": ga["runtime_seconds"]}, f"{out_dir}/ga_metrics")


def select_features(spark, tables_dir, cfg: selection.GAConfig | None = None):
    """Baseline and GA lists of the gold run (whose selection documents are written with it)."""
    _out, res = trained_gold(spark, tables_dir, cfg)
    return _selection_rows(spark, res["selection"])


def _selection_rows(spark, result: dict) -> DataFrame:
    base, ga = result["baseline"], result["ga"]
    return spark.createDataFrame(
        [("baseline", base["features"], base["num_features"], base["accuracy"], None),
         ("ga", ga["features"], ga["num_features"], ga["accuracy"], ga["runtime_seconds"])],
        "method string, features array<string>, num_features int, accuracy double, runtime_seconds double")


def train_and_evaluate(train: DataFrame, test: DataFrame, features: list[str], model_dir: str, metrics_dir: str,
                       trees: int = 200, feature_set_version: str = FEATURE_SET_VERSION) -> dict:
    """Fit the final forest, score the test part, save the model bundle and the metrics document."""
    spark = train.sparkSession
    t0 = time.perf_counter()
    model = forest.fit_forest(train, features, trees)
    if model is None:
        raise ValueError("no training row has all selected features; nothing to train on")
    train_time = time.perf_counter() - t0
    trained_at = dt.datetime.now(dt.timezone.utc)
    artifacts.save_model_bundle(spark, model, model_dir, features, feature_set_version, "silver", trained_at)
    pred = forest.predict(model, test, features, ["label"])
    cells = {(r[0], r[1]): r[2] for r in pred.groupBy("label", "prediction").count().collect()}
    classes = sorted({c for pair in cells for c in pair})
    confusion = [[int(cells.get((t, p), 0)) for p in classes] for t in classes]
    n_test = sum(sum(row) for row in confusion)
    correct = sum(confusion[i][i] for i in range(len(classes)))
    n_train = forest.valid_rows(train, features).count()
    report = [r.asDict() for r in metrics.classification_report(pred, "label", "prediction").collect()]
    doc = {"accuracy": correct / n_test if n_test else 0.0, "train_time_seconds": train_time,
           "confusion_matrix": confusion, "classes": classes, "classification_report": report,
           "num_train_samples": n_train, "num_test_samples": n_test, "num_features": len(features),
           "selected_features": list(features), "training_timestamp_utc": trained_at.isoformat(),
           "feature_set_version": feature_set_version}
    artifacts.write_json_doc(spark, doc, metrics_dir)
    return doc


def _final_row(spark, doc: dict) -> DataFrame:
    return spark.createDataFrame(
        [(doc["accuracy"], doc["num_train_samples"], doc["num_test_samples"], doc["num_features"],
          doc["confusion_matrix"], doc["train_time_seconds"], doc["feature_set_version"])],
        "accuracy double, num_train_samples int, num_test_samples int, num_features int, "
        "confusion array<array<bigint>>, train_time_seconds double, feature_set_version string")


def gold_run(table: DataFrame, out_dir: str, cfg: selection.GAConfig | None = None) -> dict:
    """Split, select and train end to end; every step reads the previous step's written output."""
    spark = table.sparkSession
    train, test = split.written_split(table, f"{out_dir}/data")
    selected = selection.select_features(train, cfg=cfg)
    write_selection(spark, selected, f"{out_dir}/metrics")
    ga_features = artifacts.read_json_doc(spark, f"{out_dir}/metrics/selection")["selected_features"]
    final = train_and_evaluate(train, test, ga_features, f"{out_dir}/model", f"{out_dir}/metrics/final")
    return {"num_train_rows": train.count(), "num_test_rows": test.count(), "selection": selected, "final": final}


def trained_gold(spark: SparkSession, tables_dir: str, cfg: selection.GAConfig | None = None) -> tuple[str, dict]:
    """Train on a silver table; returns the run's output folder (split, selection, metrics, model bundle) and figures."""
    out = scratch_dir(spark, "gold")
    return out, gold_run(silver(spark, tables_dir), out, cfg)


def trained_on_images(spark: SparkSession, tables_dir: str,
                      cfg: selection.GAConfig | None = None) -> tuple[str, dict]:
    """Train on features of the listed class image files; returns the run's output folder and figures.

    The folder also holds the silver table and the files set aside because
    they don't decode.  Fails when there is no image or a class has no folder.
    """
    listing = image_jobs.image_files(spark, tables_dir)
    root = image_jobs.COLLECTIONS_ROOT
    found = {r[0] for r in files.scan_image_folders(listing, root).select("label_dir").distinct().collect()}
    if missing := sorted(set(files.CLASS_DIRS) - found):
        raise ValueError(f"no folder {' or '.join(missing)} under {root}")
    out = scratch_dir(spark, "image-model")
    features = image_jobs.write_silver(listing, root, f"{out}/silver")
    images = files.class_files(listing, root)
    image_jobs.quarantine(images, features.withColumnRenamed("origin", "path")).write.parquet(f"{out}/quarantine")
    figures = {"class_files": images.count(), "silver_rows": features.count()}
    return out, figures | gold_run(features.drop("origin"), out, cfg)


def image_training_run(spark, tables_dir, cfg: selection.GAConfig | None = None):
    """From labelled image files to a tested and saved classifier."""
    _out, res = trained_on_images(spark, tables_dir, cfg)
    return spark.createDataFrame(
        [(res["class_files"], res["silver_rows"], res["num_train_rows"], res["num_test_rows"],
          res["final"]["num_features"], res["final"]["accuracy"])],
        "class_files bigint, silver_rows bigint, num_train_rows bigint, num_test_rows bigint, num_features int, "
        "test_accuracy double")


def train_evaluate_model(spark, tables_dir, cfg: selection.GAConfig | None = None):
    _out, res = trained_gold(spark, tables_dir, cfg)
    return _final_row(spark, res["final"])


def gold_training_run(spark, tables_dir, cfg: selection.GAConfig | None = None):
    _out, res = trained_gold(spark, tables_dir, cfg)
    sel = res["selection"]
    return spark.createDataFrame(
        [(res["num_train_rows"], res["num_test_rows"], sel["baseline"]["num_features"], sel["baseline"]["accuracy"],
          sel["ga"]["num_features"], sel["ga"]["accuracy"], res["final"]["accuracy"])],
        "num_train_rows bigint, num_test_rows bigint, baseline_num_features int, baseline_accuracy double, "
        "ga_num_features int, ga_accuracy double, test_accuracy double")


def feature_importance(spark, tables_dir, cfg: selection.GAConfig | None = None, repeats: int = 5, seed: int = 42):
    """What the saved final model loses on the test part without each of its features."""
    out, _res = trained_gold(spark, tables_dir, cfg)
    model, meta = artifacts.load_model_bundle(spark, f"{out}/model")
    _train, test = split.read_split(spark, f"{out}/data")
    return importance.permutation_importance(model, test, meta["selected_features"], "label", repeats, seed)


def predict_with_probability(spark, tables_dir, model_dir: str | None = None, cfg: selection.GAConfig | None = None):
    """Test rows scored by the saved final model (trained first when no bundle is given)."""
    if model_dir is None:
        out, _res = trained_gold(spark, tables_dir, cfg)
        model_dir = f"{out}/model"
        _train, test = split.read_split(spark, f"{out}/data")
    else:
        _train, test = _split_of(spark, tables_dir)
    model, meta = artifacts.load_model_bundle(spark, model_dir)
    return forest.predict(model, test, meta["selected_features"], ["image_id", "label"])


# ------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of the split and fold sizes and the table figures;
# tests compare the jobs with them.

_CLASS_QUOTAS_SQL = """
WITH c AS (SELECT label, count(*) AS n_c FROM texture_features GROUP BY label),
t AS (SELECT sum(n_c) AS n, sum(n_c) - (sum(n_c) + 4) // 5 AS n_train FROM c),
q AS (SELECT c.label, c.n_c, (c.n_c * t.n_train) // t.n AS base, (c.n_c * t.n_train) % t.n AS rem, t.n_train
      FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS rk, n_train - sum(base) OVER () AS leftover FROM q)
SELECT label, n_c, CAST(base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_train_c FROM r
"""

SPLIT_TRAIN_TEST_SQL = f"""
WITH f AS ({_CLASS_QUOTAS_SQL})
SELECT label, 'train' AS side, n_train_c AS rows FROM f
UNION ALL
SELECT label, 'test' AS side, CAST(n_c - n_train_c AS BIGINT) AS rows FROM f
"""

CV_FOLD_ASSIGNMENT_SQL = f"""
WITH f AS ({_CLASS_QUOTAS_SQL}),
o AS (SELECT label, n_train_c, CAST(sum(n_train_c) OVER (ORDER BY label) - n_train_c AS BIGINT) AS first_pos FROM f),
p AS (SELECT label, unnest(range(first_pos, CAST(first_pos + n_train_c AS BIGINT))) AS pos FROM o)
SELECT label, CAST(pos % 3 AS INTEGER) AS fold, count(*) AS rows FROM p GROUP BY label, pos % 3
"""

RUN_SUMMARY_SQL = """
SELECT count(*) AS rows, count(DISTINCT image_id) AS images,
       CAST((SELECT count(*) FROM information_schema.columns
             WHERE table_name = 'texture_features' AND column_name NOT IN ('image_id', 'label')) AS INTEGER)
         AS num_features,
       CAST(coalesce(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS positives,
       count(*) - (count(*) + 4) // 5 AS num_train, (count(*) + 4) // 5 AS num_test
FROM texture_features
"""

FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INTEGER) AS position, column_name AS name
FROM information_schema.columns
WHERE table_name = 'texture_features' AND column_name NOT IN ('image_id', 'label')
"""

VARIANCE_THRESHOLD_SQL = """
WITH cols AS (
  SELECT column_name AS feature, row_number() OVER (ORDER BY ordinal_position) AS position
  FROM information_schema.columns
  WHERE table_name = 'texture_features' AND column_name NOT IN ('image_id', 'label')),
v AS (UNPIVOT texture_features ON COLUMNS(* EXCLUDE (image_id, label)) INTO NAME feature VALUE value),
s AS (SELECT feature, var_pop(value) AS variance, min(value) AS lo, max(value) AS hi
      FROM v WHERE NOT isnan(value) GROUP BY feature)
SELECT c.feature, CAST(c.position AS INTEGER) AS position, s.variance,
       coalesce(s.variance > 0 AND s.hi > s.lo, false) AS kept
FROM cols c LEFT JOIN s ON s.feature = c.feature
"""


def _assemble_sql() -> str:
    from texspark.operators.features import silver_columns

    items = ", ".join(f'CAST("{c}" AS DOUBLE)' for c in sorted(silver_columns()))
    return f"SELECT image_id, label, [{items}] AS features FROM texture_features"


# Every silver feature, sorted by name, as one list per row.
ASSEMBLE_FEATURES_SQL = _assemble_sql()

FEATURE_CORRELATIONS_SQL = """
WITH cols AS (
  SELECT column_name AS feature, ordinal_position AS position FROM information_schema.columns
  WHERE table_name = 'texture_features' AND column_name NOT IN ('image_id', 'label')),
cells AS (UNPIVOT (SELECT row_number() OVER () AS row, * EXCLUDE (image_id, label) FROM texture_features)
          ON COLUMNS(* EXCLUDE (row)) INTO NAME feature VALUE value),
v AS (SELECT row, position, value FROM cells JOIN cols USING (feature) WHERE isfinite(value)),
sums AS (SELECT a.position AS a, b.position AS b, count(*) AS n,
                CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
         FROM v a JOIN v b ON a.row = b.row AND a.position < b.position GROUP BY ALL)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS rows, r
FROM cols a JOIN cols b ON a.position < b.position LEFT JOIN sums ON sums.a = a.position AND sums.b = b.position
"""

CLEAN_SILVER_TABLE_SQL = """
WITH copies AS (SELECT *, count(*) AS copies FROM texture_features GROUP BY ALL),
cells AS (FROM (SELECT * EXCLUDE (label, copies) FROM copies)
          UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (image_id))))),
missing AS (SELECT image_id, bool_or(value IS NULL OR isnan(value)) AS missing FROM cells GROUP BY image_id),
images AS (SELECT image_id, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, count(DISTINCT label) AS labels
           FROM copies GROUP BY image_id)
SELECT image_id, rows, distinct_rows,
       CASE WHEN labels > 1 THEN 'conflicting_labels' WHEN distinct_rows > 1 THEN 'conflicting_features'
            WHEN missing THEN 'missing_features' END AS reason
FROM images JOIN missing USING (image_id)
"""
