"""Connected components of a large graph, by repeatedly hanging nodes under their smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from texspark.llm.common import written


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("child", "parent"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b`` (long, in any direction, repeats and
    self links allowed).  Returns ``node, root`` for every node with a link to
    another one; an empty graph gives no rows.

    Each pass first hangs a node's larger neighbours under its smallest
    neighbour, then its smaller ones.  Paths shorten by a constant factor, so
    the number of passes grows with the logarithm of the longest path.  Only
    minima are aggregated: a node's neighbours never meet in one task.
    """
    edges = written(
        links.filter("a <> b").select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")).distinct(),
        "component-edges")
    before = None
    while (now := _summary(edges)) != before:
        before = now
        both = edges.union(edges.select("parent", "child")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        larger = (both.filter("other > node").join(least, "node")
                  .select(F.col("other").alias("child"), F.col("low").alias("parent")).distinct())
        low = larger.groupBy("child").agg(F.min("parent").alias("low"))
        smaller = larger.join(low, "child").select(
            F.explode(F.array(F.struct("child", F.col("low").alias("parent")),
                              F.struct(F.col("parent").alias("child"), F.col("low").alias("parent")))).alias("e"))
        edges = written(smaller.select("e.*").filter("child <> parent").distinct(), "component-edges")
    return (edges.select(F.col("child").alias("node"), F.col("parent").alias("root"))
            .union(edges.select("parent", "parent")).distinct())
