"""Exact row numbers within groups that stay balanced when one group is huge.

``row_number() over (partition by g order by k)`` sends each group to one
task, so a group holding a third of the rows becomes one straggler.  Here
rows are range-partitioned on ``(g, k)`` instead, which splits a hot group
across many tasks; each task numbers its rows locally, a small table of
per-(partition, group) counts gives every partition its offset inside the
group, and a join adds the offsets back.  The order keys must make rows
unique (or the tied rows must be interchangeable) for a stable result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from texspark.session import checkpoint_root


def exact_row_number(df: DataFrame, group_cols: list[str], order_cols: list[str],
                     out_col: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position of each row inside its group, ordered by ``order_cols``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # Cut the lineage so both uses below see the same numbering, even if a
    # task is retried: the checkpoint lives in the shared checkpoint folder.
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    first = (ranged.groupBy("_pid", *group_cols)
             .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")))
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    off = offsets.select(F.col("_pid").alias("_opid"),
                         *[F.col(g).alias(f"_o_{g}") for g in group_cols], "_first", "_before")
    cond = [ranged["_pid"] == off["_opid"]] + [ranged[g].eqNullSafe(off[f"_o_{g}"]) for g in group_cols]
    joined = ranged.join(off, on=cond, how="inner")
    return (joined.withColumn(out_col, F.col("_before") + F.col("_pos") - F.col("_first") + 1)
            .drop("_pid", "_pos", "_first", "_before", "_opid", *[f"_o_{g}" for g in group_cols]))


def running_sums(df: DataFrame, group_cols: list[str], order_col: str, values: list[str]) -> DataFrame:
    """Add ``<value>_before`` and ``<value>_total``: sums over a group's earlier rows and over all of them.

    ``order_col`` must tell the rows of a group apart.  Rows are split by
    ranges of group and order, so a group of any size is summed by many
    tasks; one row per range and group carries the sums from range to range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.select(*group_cols, order_col, *values)
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *group_cols, order_col)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    parts = ranged.groupBy("_part", *group_cols).agg(*[F.sum(v).alias(v) for v in values])
    offsets = parts.select(
        F.col("_part").alias("_o_part"), *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values],
        *[F.sum(v).over(whole).alias(f"{v}_total") for v in values])
    same = [F.col("_part") == F.col("_o_part")] + [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group_cols]
    here = Window.partitionBy("_part", *group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(offsets, same).select(
        *group_cols, order_col, *values,
        *[(F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(here), F.lit(0))).alias(f"{v}_before") for v in values],
        *[f"{v}_total" for v in values])
