"""Which features a trained classifier relies on: the accuracy that it loses when one feature's values change places."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, functions as F

from texspark.operators import forest
from texspark.operators.ranking import exact_row_number
from texspark.operators.split import row_hash
from texspark.session import scratch_dir


def permutation_importance(model: PipelineModel, rows: DataFrame, features: list[str], label: str = "label", repeats: int = 5,
                           seed: int = 42) -> DataFrame:
    """``feature, accuracy, shuffled_accuracy, importance`` for each of the model's features; the model is not refit.

    Only rows with all features are scored.  ``shuffled_accuracy`` is the mean
    over ``repeats`` random orders of one feature's values among all scored rows;
    ``importance`` is what is lost by it, and may be negative.

    Rows are numbered by content.  Every feature's values are then sorted by a
    seeded hash of these numbers, and the k-th value goes to row k, so one
    distributed sort shuffles all features, and all shuffled rows are scored in
    one pass.  The result depends on neither row order nor partitions.
    """
    spark, path = rows.sparkSession, scratch_dir(rows.sparkSession, "scored-rows")
    classifier = model.stages[-1]  # the stage before it only puts the features side by side
    scored = forest.valid_rows(rows, features).select(
        F.col(label).alias("truth"), F.array(*[F.col(f"`{c}`").cast("double") for c in features]).alias("values"))
    exact_row_number(scored.withColumn("hash", row_hash(scored, seed)), [], ["hash"], "place").drop("hash").write.parquet(path)
    scored = spark.read.parquet(path)

    def hits(df: DataFrame) -> DataFrame:
        found = classifier.transform(df.select("feature", "truth", array_to_vector("values").alias("features")))
        return found.select("feature", (F.col("prediction") == F.col("truth")).cast("long").alias("hit"))

    plain = hits(scored.withColumn("feature", F.lit(-1))).agg(F.count("*").alias("n"), F.avg("hit").alias("accuracy")).first()
    names = spark.createDataFrame(list(enumerate(features)), "feature int, name string")
    if not plain.n:
        return names.select(F.col("name").alias("feature"), *[F.lit(0.0).alias(c) for c in ("accuracy", "shuffled_accuracy", "importance")])
    cells = scored.select("place", F.posexplode("values").alias("feature", "value")).withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(repeats))))
    draw = F.xxhash64(F.lit(seed), "repeat", "feature", "place")
    moved = exact_row_number(cells.select("repeat", "feature", "value", draw.alias("draw"), F.col("place").alias("old")),
                             ["repeat", "feature"], ["draw", "old"], "place").select("place", "feature", "value")
    swapped = F.transform("values", lambda x, k: F.when(k == F.col("feature"), F.col("value")).otherwise(x))
    lost = (hits(moved.join(scored, "place").select("feature", "truth", swapped.alias("values")))
            .groupBy("feature").agg(F.avg("hit").alias("shuffled_accuracy")))
    return names.join(lost, "feature").select(
        F.col("name").alias("feature"), F.lit(plain.accuracy).alias("accuracy"), "shuffled_accuracy",
        (F.lit(plain.accuracy) - F.col("shuffled_accuracy")).alias("importance"))
