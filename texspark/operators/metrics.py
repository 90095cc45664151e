"""Classifier evaluation over prediction tables and scoring logs.

Inputs are tables with a truth column and a prediction column (strings or
numbers).  Everything is a Spark aggregation with partial aggregation, so no
group is funnelled whole into one task: exact percentiles use a
range-partitioned ranking instead of collecting a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from texspark.operators.ranking import running_sums

UNKNOWN = "unknown"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def log_lines(log: DataFrame, need_truth: bool = True) -> DataFrame:
    """Scoring-log lines counted once per ``log_id``; a missing prediction becomes ``unknown``.

    Lines sharing a ``log_id`` are copies, so the truth filter runs before
    de-duplication and reaches the scan; only kept lines are shuffled.
    """
    if need_truth:
        log = log.where(F.col("true_label").isNotNull())
    lines = log.dropDuplicates(["log_id"])
    return lines.withColumn("prediction", F.coalesce(F.col("prediction"), F.lit(UNKNOWN)))


def accuracy(pred: DataFrame, truth: str = "true_label", predicted: str = "prediction") -> DataFrame:
    """rows, correct and accuracy (0.0 without rows)."""
    hit = F.col(truth).cast("string").eqNullSafe(F.col(predicted).cast("string")).cast("long")
    agg = pred.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    return agg.select("rows", "correct",
                      F.when(F.col("rows") == 0, F.lit(0.0))
                       .otherwise(F.col("correct") / F.col("rows")).alias("accuracy"))


def _cells(pred: DataFrame, truth: str, predicted: str) -> DataFrame:
    return (pred.select(F.col(truth).cast("string").alias("t"), F.col(predicted).cast("string").alias("p"))
            .groupBy("t", "p").agg(F.count(F.lit(1)).alias("rows")))


def confusion_matrix(pred: DataFrame, truth: str = "true_label", predicted: str = "prediction") -> DataFrame:
    """Counts per (true, predicted) class pair over the sorted union of classes, zero cells kept.

    The class list is the distinct labels seen (a handful), so the grid is
    built by exploding that one small array rather than by a join.
    """
    cells = _cells(pred, truth, predicted)
    classes = (cells.select(F.col("t").alias("c")).union(cells.select(F.col("p").alias("c")))
               .agg(F.array_sort(F.collect_set("c")).alias("classes")))
    grid = (classes.select(F.explode("classes").alias("true_label"), "classes")
            .select("true_label", F.explode("classes").alias("predicted")))
    return (grid.join(cells.withColumnRenamed("t", "true_label").withColumnRenamed("p", "predicted"),
                      ["true_label", "predicted"], "left")
            .select("true_label", "predicted", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_report(pred: DataFrame, truth: str = "true_label", predicted: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages."""
    cells = _cells(pred, truth, predicted)
    as_true = cells.groupBy(F.col("t").alias("class")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("t") == F.col("p"), F.col("rows")).otherwise(0)).alias("tp"))
    as_pred = cells.groupBy(F.col("p").alias("class")).agg(F.sum("rows").alias("predicted"))
    per = (as_true.join(as_pred, "class", "full")
           .select("class", F.coalesce("support", F.lit(0)).alias("support"),
                   F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("predicted", F.lit(0)).alias("predicted")))
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    per = per.select("class", p.alias("precision"), r.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0))
                         .otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))))
    tot = per.agg(F.sum("support").alias("n"), F.sum("tp").alias("tp"), F.count(F.lit(1)).alias("k"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    n = F.col("n")
    summary = tot.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _ratio(F.col("tp"), n).alias("f1"),
                 n.alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), _ratio(F.col("wp"), n).alias("precision"),
                 _ratio(F.col("wr"), n).alias("recall"), _ratio(F.col("wf"), n).alias("f1"),
                 n.alias("support")),
    )).alias("s")).select("s.*")
    return (per.select("class", "precision", "recall", "f1", F.col("support").cast("long"))
            .unionByName(summary.select("class", "precision", "recall", "f1", F.col("support").cast("long"))))


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str, shares: dict[str, float]) -> DataFrame:
    """Linearly interpolated percentiles of the non-null values of each group; ``shares`` maps column names to q.

    With n sorted values x_0..x_(n-1) and h = q (n - 1), the result is
    x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)).  Equal values are
    counted before they are sorted, so a common one, such as a timeout, is
    one row, and a group holding most rows is still split across tasks.
    Groups without values are absent.
    """
    counts = (df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_n")))
    ranked = running_sums(counts, group_cols, "_v", ["_n"])

    def value_at(place: Column) -> Column:
        here = (F.col("_n_before") <= place) & (place < F.col("_n_before") + F.col("_n"))
        return F.max(F.when(here, F.col("_v")))

    bounds, results = [], []
    for name, q in shares.items():
        h = F.lit(q) * (F.col("_n_total") - 1)
        bounds += [value_at(F.floor(h)).alias(f"_lo_{name}"), value_at(F.ceil(h)).alias(f"_hi_{name}"),
                   F.max(h - F.floor(h)).alias(f"_part_{name}")]
        low = F.col(f"_lo_{name}")
        results.append((low + F.col(f"_part_{name}") * (F.col(f"_hi_{name}") - low)).alias(name))
    return ranked.groupBy(*group_cols).agg(*bounds).select(*group_cols, *results)


def scoring_summary(lines: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """samples, accuracy, mean and exact p95 latency per group (or overall).

    ``lines`` are already de-duplicated, with true labels present.
    """
    group_cols = group_cols or []
    hit = (F.col("prediction") == F.col("true_label")).cast("long")
    base = lines.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(hit).alias("_correct"),
        F.avg("latency_ms").alias("mean_latency_ms"))
    if group_cols:
        p95 = exact_percentiles(lines, group_cols, "latency_ms", {"p95_latency_ms": 0.95})
        p95 = p95.select(*[F.col(g).alias(f"_p_{g}") for g in group_cols], "p95_latency_ms")
        cond = [F.col(g).eqNullSafe(F.col(f"_p_{g}")) for g in group_cols]
        out = base.join(p95, cond, "left").select(*group_cols, "samples", "_correct",
                                                   "mean_latency_ms", "p95_latency_ms")
    else:
        keyed = lines.withColumn("_all", F.lit(1))
        p95 = exact_percentiles(keyed, ["_all"], "latency_ms", {"p95_latency_ms": 0.95})
        # A global aggregate always yields one row, even for an empty log.
        out = (base.withColumn("_all", F.lit(1)).join(p95, "_all", "left")
               .select("samples", "_correct", "mean_latency_ms", "p95_latency_ms"))
    acc = F.when(F.col("samples") == 0, F.lit(0.0)).otherwise(F.col("_correct") / F.col("samples"))
    return out.select(*group_cols, "samples", acc.alias("accuracy"), "mean_latency_ms", "p95_latency_ms")


def daily_scoring_summary(log: DataFrame) -> DataFrame:
    """Per deployment and UTC day of ``logged_ts``: samples, accuracy, mean and p95 latency."""
    lines = log_lines(log).withColumn("day", utc_day(F.col("logged_ts")))
    return scoring_summary(lines, ["deployment", "day"])


def approx_latency_percentiles(log: DataFrame, relative_rank_error: float = 0.001) -> DataFrame:
    """p50, p95 and p99 latency per deployment from mergeable quantile sketches.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group that is
    merged across partitions, so no group is sorted; its rank error is at
    most ``relative_rank_error`` times the group's count.
    """
    accuracy_param = int(round(1.0 / relative_rank_error))
    lines = log.dropDuplicates(["log_id"])
    est = F.percentile_approx(F.col("latency_ms").cast("double"), [0.5, 0.95, 0.99], accuracy_param)
    return (lines.groupBy("deployment")
            .agg(F.count("latency_ms").alias("lines"), est.alias("_q"))
            .select("deployment", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def hourly_latency(lines: DataFrame) -> DataFrame:
    """Lines and exact latency percentiles per deployment and UTC hour; ``lines`` are counted once already."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("logged_ts") / F.lit(3_600_000_000)) * 3_600_000_000)
    timed = lines.withColumn("hour", hour)
    latency = exact_percentiles(timed, ["deployment", "hour"], "latency_ms",
                                {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    return (timed.groupBy("deployment", "hour").agg(F.count(F.lit(1)).alias("lines"))
            .join(latency, ["deployment", "hour"], "left"))


def tumor_roc_auc(log: DataFrame) -> DataFrame:
    """Per deployment, the share of tumor and non-tumor pairs in which the tumor image scores higher.

    Equal scores count one half.  No pair is formed: lines are counted by
    score, and every score's tumors are set against the non-tumors below it.
    """
    classes = ("tumor", "no_tumor")
    usable = log.where(F.col("true_label").isin(*classes) & F.col("prediction").isin(*classes)
                       & F.col("probability").isNotNull() & ~F.isnan("probability")).dropDuplicates(["log_id"])
    score = F.when(F.col("prediction") == "tumor", F.col("probability")).otherwise(1 - F.col("probability"))
    is_tumor = (F.col("true_label") == "tumor").cast("long")
    counts = usable.groupBy("deployment", score.alias("score")).agg(
        F.sum(is_tumor).alias("tumors"), F.sum(1 - is_tumor).alias("non_tumors"))
    won = F.col("tumors") * (F.col("non_tumors_before") + F.col("non_tumors") / 2)
    return (running_sums(counts, ["deployment"], "score", ["tumors", "non_tumors"])
            .groupBy("deployment").agg(F.sum("tumors").alias("tumors"), F.sum("non_tumors").alias("non_tumors"),
                                       F.sum(won).alias("_won"))
            .select("deployment", "tumors", "non_tumors",
                    (F.col("_won") / F.nullif(F.col("tumors").cast("double") * F.col("non_tumors"), F.lit(0.0)))
                    .alias("auc")))


def probability_calibration(log: DataFrame) -> DataFrame:
    """Mean reported probability and share of right predictions per deployment and tenth of probability."""
    p = F.col("probability")
    usable = log.where(F.col("true_label").isNotNull() & F.col("prediction").isNotNull()
                       & p.between(0.0, 1.0)).dropDuplicates(["log_id"])
    # The bounds are tenths as doubles, so that 0.3 and its like fall into the band they start.
    band = sum((p >= F.lit(b / 10)).cast("int") for b in range(1, 10))
    right = (F.col("prediction") == F.col("true_label")).cast("double")
    return usable.groupBy("deployment", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), F.avg("probability").alias("mean_probability"), F.avg(right).alias("accuracy"))
