"""Feature-store bookkeeping: conformance, backfill windows, status history, labels.

The declared feature set is a frozen description (key, timestamp, typed
features); its offline store is a Parquet table partitioned by UTC day, so a
backfill replaces exactly the days it materialises and readers prune by day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window, functions as F

from texspark.functions.labels import annotation_value
from texspark.operators.features import store_columns
from texspark.operators.metrics import utc_day

BACKFILL_START = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
BACKFILL_LAG = dt.timedelta(hours=1)
STATUS_MATERIALISE = ("None", "Incomplete")


@dataclass(frozen=True)
class FeatureSetSpec:
    """A keyed, typed, versioned feature list."""

    name: str = "image_texture"
    version: str = "1"
    key: str = "image_id"
    timestamp: str = "event_ts"
    features: tuple[str, ...] = field(default_factory=lambda: tuple(store_columns()))
    feature_type: str = "float"


def conform_report(source: DataFrame, spec: FeatureSetSpec = FeatureSetSpec()) -> DataFrame:
    """One row: rows, missing and extra columns, null keys, duplicate keys and cast failures."""
    cols = source.columns
    missing = [c for c in spec.features if c not in cols]
    extra = sorted(c for c in cols if c not in (spec.key, spec.timestamp) and c not in spec.features)
    present = [c for c in spec.features if c in cols]
    key_cols = [c for c in (spec.key, spec.timestamp) if c in cols]
    null_key = F.lit(False)
    for c in (spec.key, spec.timestamp):
        null_key = null_key | (F.col(c).isNull() if c in cols else F.lit(True))
    # One counter per feature, added after the aggregate (a single summed
    # expression over 112 columns would nest too deeply for the analyser).
    fail_counts = [F.count(F.when(F.col(c).isNotNull() & F.col(c).try_cast(spec.feature_type).isNull(), 1))
                   .alias(f"_f{k}") for k, c in enumerate(present)]
    base = source.agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum(null_key.cast("long")), F.lit(0)).alias("null_keys"),
                      *fail_counts)
    base = base.select("rows", "null_keys",
                       F.aggregate(F.array(*[F.col(f"_f{k}") for k in range(len(present))], F.lit(0).cast("long")),
                                   F.lit(0).cast("long"), lambda acc, x: acc + x).alias("cast_failures")
                       if present else F.lit(0).cast("long").alias("cast_failures"))
    if key_cols:
        dups = (source.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .agg(F.count(F.lit(1)).alias("duplicate_keys")))
    else:
        dups = source.sparkSession.range(1).select(F.lit(0).cast("long").alias("duplicate_keys"))
    # Both sides are single-row aggregates joined on a constant key.
    return (base.withColumn("_one", F.lit(1)).join(dups.withColumn("_one", F.lit(1)), "_one")
            .select("rows",
                    F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
                    F.array(*[F.lit(c) for c in extra]).cast("array<string>").alias("extra_columns"),
                    "null_keys", "duplicate_keys", "cast_failures"))


def conformed_table(source: DataFrame, spec: FeatureSetSpec = FeatureSetSpec()) -> DataFrame:
    """Key, timestamp and every declared feature cast to its type, in declared order (absent ones null)."""
    cols = set(source.columns)
    feats = [(F.col(c).try_cast(spec.feature_type) if c in cols else F.lit(None).cast(spec.feature_type)).alias(c)
             for c in spec.features]
    return source.select(F.col(spec.key), F.col(spec.timestamp), *feats)


def current_status(runs: DataFrame) -> DataFrame:
    """Latest status row of every (feature_set, version, window_start), with its update count."""
    latest = F.max_by(F.struct("window_end", "status", "updated_ts"), "updated_ts")
    return (runs.groupBy("feature_set", "version", "window_start")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("updates"))
            .select("feature_set", "version", "window_start", "_l.window_end", "_l.status", "_l.updated_ts",
                    "updates"))


def backfill_window_end(now: dt.datetime) -> dt.datetime:
    return now - BACKFILL_LAG


def plan_backfill(snapshots: DataFrame, history: DataFrame, now: dt.datetime,
                  spec: FeatureSetSpec = FeatureSetSpec()) -> DataFrame:
    """Rows to materialise, with ``day``: rows inside [start, now - 1 h) on days marked None or Incomplete.

    Exact repeated rows count once.  A day's status is its latest row in
    ``history`` for this set and version, or ``None`` without one.  History
    rows written by a backfill carry ``materialized_until``; a day left
    Incomplete up to the same window end is not planned again, so a rerun
    with the same ``now`` adds nothing.
    """
    end = backfill_window_end(now)
    ts = F.col(spec.timestamp)
    inside = snapshots.where((ts >= F.lit(BACKFILL_START)) & (ts < F.lit(end))).dropDuplicates()
    inside = inside.withColumn("day", utc_day(ts))
    if "materialized_until" not in history.columns:
        history = history.withColumn("materialized_until", F.lit(None).cast("timestamp"))
    mine = history.where((F.col("feature_set") == spec.name) & (F.col("version") == spec.version))
    latest = F.max_by(F.struct("status", "materialized_until"), "updated_ts")
    status = (mine.groupBy(utc_day(F.col("window_start")).alias("day")).agg(latest.alias("_l"))
              .select("day", F.col("_l.status").alias("_status"), F.col("_l.materialized_until").alias("_until")))
    eligible = (F.coalesce(F.col("_status"), F.lit("None")).isin(*STATUS_MATERIALISE)
                & ~F.coalesce(F.col("_until") >= F.lit(end), F.lit(False)))
    return inside.join(status, "day", "left").where(eligible).drop("_status", "_until")


def status_rows(summary: DataFrame, now: dt.datetime, spec: FeatureSetSpec = FeatureSetSpec()) -> DataFrame:
    """History rows recording the status each materialised day earned."""
    return summary.select(
        F.lit(spec.name).alias("feature_set"), F.lit(spec.version).alias("version"),
        F.timestamp_seconds(F.unix_date("day").cast("long") * 86400).alias("window_start"),
        F.timestamp_seconds((F.unix_date("day").cast("long") + 1) * 86400).alias("window_end"),
        F.col("new_status").alias("status"), F.current_timestamp().alias("updated_ts"),
        F.lit(backfill_window_end(now)).alias("materialized_until"))


def backfill_summary(planned: DataFrame, now: dt.datetime, spec: FeatureSetSpec = FeatureSetSpec()) -> DataFrame:
    """Per planned day: rows, distinct images and the status it earns."""
    end = backfill_window_end(now)
    day_end_micros = (F.unix_date("day").cast("long") + 1) * 86_400_000_000
    complete = day_end_micros <= F.lit(int(end.timestamp() * 1_000_000))
    return (planned.groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.key).alias("images"))
            .select("day", "rows", "images",
                    F.when(complete, F.lit("Complete")).otherwise(F.lit("Incomplete")).alias("new_status")))


def latest_labels(labels: DataFrame) -> DataFrame:
    """Current class of every image from its latest usable label event.

    ``label_value`` is null when events at the latest instant disagree;
    ``relabelled`` marks images whose usable events carry both values.
    """
    usable = (labels.dropDuplicates()
              .withColumn("value", annotation_value(F.col("label")))
              .where(F.col("value").isNotNull()))
    agg = usable.groupBy("image_id").agg(
        F.max(F.struct("labelled_ts", "value")).alias("_hi"),
        F.max(F.struct(F.col("labelled_ts"), (-F.col("value")).alias("neg"))).alias("_lo"),
        F.count(F.lit(1)).alias("events"),
        F.min("value").alias("_vmin"), F.max("value").alias("_vmax"))
    return agg.select(
        "image_id", F.col("_hi.labelled_ts").alias("labelled_ts"),
        F.when(F.col("_hi.value") == -F.col("_lo.neg"), F.col("_hi.value")).cast("int").alias("label_value"),
        "events", (F.col("_vmin") != F.col("_vmax")).alias("relabelled"))


def retrieve_features(labels: DataFrame, snapshots: DataFrame, key: str = "image_id",
                      label_ts: str = "labelled_ts", feature_ts: str = "event_ts",
                      features: list[str] | None = None) -> DataFrame:
    """Attach to every label event the latest feature row at or before its time (a point-in-time join).

    Labels and feature rows are unioned into one time line per key and the
    last feature row seen is carried forward with ``last(..., ignorenulls)``
    over a window, so no row is paired with every other row of its key.  A
    feature row at the same instant as a label counts as before it.  Label
    events without an earlier feature row keep null features.
    """
    features = features or [c for c in snapshots.columns if c not in (key, feature_ts, "created_ts")]
    feat_struct = F.struct(F.col(feature_ts).alias("_fts"), *[F.col(c) for c in features])
    lab_cols = [c for c in labels.columns if c != key]
    side_feats = snapshots.select(
        F.col(key), F.col(feature_ts).alias("_ts"), F.lit(0).alias("_kind"), feat_struct.alias("_f"),
        *[F.lit(None).cast(labels.schema[c].dataType).alias(c) for c in lab_cols])
    side_labels = labels.select(
        F.col(key), F.col(label_ts).alias("_ts"), F.lit(1).alias("_kind"),
        F.lit(None).cast(snapshots.select(feat_struct.alias("_f")).schema["_f"].dataType).alias("_f"),
        *[F.col(c) for c in lab_cols])
    timeline = side_feats.unionByName(side_labels)
    w = (Window.partitionBy(key).orderBy("_ts", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = timeline.withColumn("_last", F.last("_f", ignorenulls=True).over(w))
    return (carried.where(F.col("_kind") == 1)
            .select(F.col(key), *[F.col(c) for c in lab_cols],
                    F.col("_last._fts").alias(feature_ts), *[F.col(f"_last.{c}").alias(c) for c in features]))
