"""Exact stratified splits and cross-validation folds.

Rows are ordered inside their class by a seeded hash of the whole row, so the
assignment does not depend on how the input is partitioned.  Identical rows
share a hash and are interchangeable.  A split needs the hash at one rank of
each class only, which counts find; folds need all ranks, which come from a
range-partitioned ranking that spreads a dominant class over many tasks.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from texspark.operators.ranking import exact_row_number
from texspark.session import checkpoint_root

#: Copies of one row that are made in one go.
COPIES = 100_000
#: Times are hashed in full, so that rows with the same hash are the same.
TIME_FORMATS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def feature_columns(df: DataFrame, label: str = "label", key: str = "image_id") -> list[str]:
    """Every column except the key and the label, in table order; the label must exist."""
    if label not in df.columns:
        raise ValueError(f"feature table has no {label!r} column")
    return [c for c in df.columns if c not in (label, key)]


def row_hash(df: DataFrame, seed: int) -> F.Column:
    """Seeded 128-bit hash of the whole row (nulls and NaN included)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), TIME_FORMATS)))


def class_counts(df: DataFrame, label: str = "label") -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def train_quotas(counts: dict, test_fraction: float = 0.2) -> dict:
    """Train rows per class: floor shares, leftovers to the largest remainders (ties to the smaller label).

    Raises when a class has fewer than two rows or a side would hold fewer
    rows than there are classes.
    """
    if None in counts:
        raise ValueError("label has null values")
    n = sum(counts.values())
    k = len(counts)
    small = [c for c, m in counts.items() if m < 2]
    if small:
        raise ValueError(f"classes {sorted(small)} have fewer than 2 rows")
    frac = Fraction(str(test_fraction))
    n_test = -((-n * frac.numerator) // frac.denominator)
    n_train = n - n_test
    if n_train < k or n_test < k:
        raise ValueError(f"a split of {n} rows into {n_train}/{n_test} cannot hold all {k} classes")
    quotas = {c: (m * n_train) // n for c, m in counts.items()}
    left = n_train - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def _quota_lookup(quotas: dict, label: str) -> F.Column:
    expr = None
    for c, q in quotas.items():
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, F.lit(q)) if expr is None else expr.when(cond, F.lit(q))
    return expr


def _class_cuts(keys: DataFrame, quotas: dict, label: str) -> dict:
    """For each class the hash at which its quota is met, how many rows of that hash it still takes, and how many there are.

    Rows are counted by the leading digits of their hash, then again inside the
    digits that the cut falls into, so the driver sees at most 4,096 counts a class.
    """
    cuts, inside, left = {}, {c: "" for c, q in quotas.items() if q}, dict(quotas)
    for digits in range(3, 36, 3):
        if not inside:
            break
        near = reduce(or_, [(F.col(label) == F.lit(c)) & F.col("_h").startswith(start) for c, start in inside.items()])
        counted = (keys.where(near).groupBy(label, F.substring("_h", 1, digits).alias("start"))
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("_h").alias("low"), F.max("_h").alias("high")).collect())
        for r in sorted(counted, key=lambda r: r["start"]):
            c = r[label]
            if c not in inside or not r["start"].startswith(inside[c]):
                continue
            if r["rows"] < left[c]:
                left[c] -= r["rows"]
            elif r["low"] == r["high"]:
                cuts[c] = (r["low"], left[c], r["rows"])
                del inside[c]
            else:
                inside[c] = r["start"]
    return cuts


def _copies(row: DataFrame, sizes: F.Column) -> DataFrame:
    """Each row once for every unit of the ``sizes`` of its sides; many copies are made by many tasks."""
    some = F.expr(f"sequence(0L, (part.rows - 1) div {COPIES})")
    return (row.select("row", F.explode(sizes).alias("part")).select("row", "part", F.explode(some).alias("_k"))
            .repartition("_k").select("row.*", "part.side", F.explode(F.expr(
                f"sequence(1L, least({COPIES}L, part.rows - _k * {COPIES}))")).alias("_k")).drop("_k"))


def stratified_split(df: DataFrame, label: str = "label", seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """The input with a ``side`` column, ``train`` or ``test``, by exact class quotas.

    A row's side follows from its own hash and its class's cut, so rows are
    neither sorted nor moved; only hashes are stored to find the cuts.  Where
    repeated rows lie on a cut, the quota says how many of them go to each side.
    Every action works the sides out again, with the same result as long as
    the table stays the same; use ``written_split`` to read the sides often.
    """
    if label not in df.columns:
        raise ValueError(f"feature table has no {label!r} column")
    checkpoint_root(df.sparkSession)
    hashed = df.withColumn("_h", row_hash(df, seed))
    keys = hashed.select(label, "_h").checkpoint()
    cuts = _class_cuts(keys, train_quotas(class_counts(keys, label), test_fraction), label)
    cut = _quota_lookup({c: h for c, (h, _, _) in cuts.items()}, label)
    side = F.when(F.col("_h") <= cut, F.lit("train")).otherwise(F.lit("test"))
    shared = {c: found for c, found in cuts.items() if found[1] < found[2]}
    if not shared:
        return hashed.withColumn("side", side).drop("_h")
    on_cut = F.coalesce(F.col("_h") == _quota_lookup({c: h for c, (h, _, _) in shared.items()}, label), F.lit(False))
    one = hashed.where(on_cut).groupBy(label, "_h").agg(F.first(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"))
    sizes = _quota_lookup({c: F.array(*[F.struct(F.lit(s).alias("side"), F.lit(n).cast("long").alias("rows")) for s, n in (
        ("train", taken), ("test", rows - taken))]) for c, (_, taken, rows) in shared.items()}, label)
    return hashed.where(~on_cut).withColumn("side", side).drop("_h").unionByName(_copies(one.withColumn("sizes", sizes), F.col("sizes")))


def written_split(df: DataFrame, folder: str, label: str = "label", seed: int = 42,
                  test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Write the train and test parts below ``folder`` in one pass, and read them back."""
    stratified_split(df, label, seed, test_fraction).write.partitionBy("side").parquet(folder)
    return read_split(df.sparkSession, folder, df.schema)


def read_split(spark: SparkSession, folder: str, schema: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """The train and test parts that ``written_split`` wrote below ``folder``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return tuple(reader.parquet(f"{folder}/side={side}") for side in ("train", "test"))


def split_counts(split: DataFrame, label: str = "label") -> DataFrame:
    return split.groupBy(label, "side").agg(F.count(F.lit(1)).alias("rows"))


def assign_folds(train: DataFrame, label: str = "label", folds: int = 3, seed: int = 42) -> DataFrame:
    """Deal rows into ``folds`` stratified folds: sort by label, number positions p, fold = p mod folds.

    Inside a class the order is the seeded row hash; a class's first
    position is the number of rows with a smaller label.
    """
    counts = class_counts(train, label)
    offsets, acc = {}, 0
    for c in sorted(counts):
        offsets[c] = acc
        acc += counts[c]
    hashed = train.withColumn("_h", row_hash(train, seed + 1))
    ranked = exact_row_number(hashed, [label], ["_h"], "_rank")
    pos = _quota_lookup(offsets, label) + F.col("_rank") - 1
    return ranked.withColumn("fold", (pos % folds).cast("int")).drop("_h", "_rank")
