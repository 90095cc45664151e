"""Splitting a corpus into shards of equal bytes with a k-d tree over document metadata."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from texspark.llm.common import numbered_columns, written
from texspark.session import read_table

#: Bins in which a node's bytes are counted along a dimension.
BINS = 2048
#: Rows of a shard are numbered in this many parts at once.
SLOT_PARTS = 512
#: A cut is close enough if it misses its place by this share of a shard.
TOLERANCE = 0.002


#: A node's cut: up to three steps, each a dimension and the bin (low to high) in which the weight is halved.
CUT = "node int, " + ", ".join(f"d{k} int, low{k} double, high{k} double" for k in range(3))


def _descend(points: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move every row of a cut node to one of its two children; ``at`` holds the row's place in all dimensions."""
    low, inside = F.lit(False), F.lit(True)
    for k in range(3):
        x = F.element_at("at", F.col(f"d{k}") + 1)
        low |= inside & F.coalesce(x < F.col(f"low{k}"), F.lit(False))
        inside &= F.coalesce((x >= F.col(f"low{k}")) & (x < F.col(f"high{k}")), F.lit(False))
    child = F.when(F.col("d0").isNull(), F.col("node")).otherwise(F.col("node") * 2 + F.when(low, 1).otherwise(2))
    return (points.join(F.broadcast(cuts), "node", "left").withColumn("node", child)
            .drop(*[c for c in cuts.columns if c != "node"]))


def _halve(placed: DataFrame, goals: dict[int, float], widest: dict[int, int], ranges: dict, ties: list[int],
           tolerance: float) -> list[tuple]:
    """For each node, where to cut so that ``goals`` of its weight lie below.

    Weight is counted in bins along the widest dimension.  If the bin that the
    cut falls into is too heavy, as many values are equal there, it is counted
    again along the first of ``ties``, then the next.
    """
    spark, goals = placed.sparkSession, dict(goals)
    steps: dict[int, list] = {n: [] for n in goals}
    for dimension in [None, *ties]:
        if not goals:
            break
        look = []
        for n in goals:
            d = widest[n] if dimension is None else dimension
            low, high = next((s[1:] for s in reversed(steps[n]) if s[0] == d), ranges[n][d])
            look.append((n, *[x for s in steps[n] for x in s], *[None] * (9 - 3 * len(steps[n])), d, low, (high - low) / BINS or 1.0))
        inside = F.lit(True)
        for k in range(2):
            x = F.element_at("at", F.col(f"d{k}") + 1)
            inside &= F.col(f"d{k}").isNull() | ((x >= F.col(f"low{k}")) & (x < F.col(f"high{k}")))
        bins = F.floor((F.element_at("at", F.col("d") + 1) - F.col("from")) / F.col("width"))
        counted = defaultdict(list)
        for r in (placed.join(F.broadcast(spark.createDataFrame(look, CUT + ", d int, from double, width double")), "node")
                  .filter(inside).groupBy("node", F.greatest(F.lit(0), F.least(bins, F.lit(BINS - 1))).alias("bin"))
                  .agg(F.sum("weight").alias("weight")).collect()):
            counted[r["node"]].append((r["bin"], r["weight"]))
        for n, *_, d, low, width in look:
            below = 0
            for cut, weight in sorted(counted[n]):
                if below + weight > goals[n]:
                    break
                below += weight
            start = float("-inf") if cut == 0 else low + cut * width
            end = float("inf") if cut == BINS - 1 else low + (cut + 1) * width
            goals[n] -= below
            if weight <= tolerance or d == ties[-1]:
                edge = end if goals[n] * 2 >= weight else start
                steps[n].append((d, edge, edge))
                del goals[n]
            else:
                steps[n].append((d, max(start, low), min(end, low + (BINS + 0.5) * width)))
    return [(n, *[x for s in found for x in s], *[None] * (9 - 3 * len(found))) for n, found in steps.items()]


def kd_tree(points: DataFrame, dimensions: int, ties: list[int], shards: int) -> tuple[list[DataFrame], dict[int, int]]:
    """Split weighted points until each leaf holds one shard's share of the weight.

    ``points`` has ``at`` (array of coordinates) and ``weight``.  Each node is
    cut along the widest of the first ``dimensions`` coordinates at its
    weighted median, or at the matching share where its halves hold unequal
    numbers of shards.  All nodes of a level are counted together, and the
    driver receives at most ``BINS`` sums per node.  Returns the cuts of each
    level, and the shard of every leaf.
    """
    spark, levels, leaves = points.sparkSession, [], {0: (0, shards)}
    placed = points.withColumn("node", F.lit(0))
    size = points.agg(F.size(F.first("at"))).first()[0]
    while nodes := {n: s for n, s in leaves.items() if s[1] > 1}:
        edges = placed.groupBy("node").agg(F.sum("weight").alias("weight"), *[
            f(F.col("at")[d]).alias(f"{name}{d}") for d in range(size or 0) for name, f in (("min", F.min), ("max", F.max))]).collect()
        ranges = {r["node"]: [(r[f"min{d}"], r[f"max{d}"]) for d in range(size)] for r in edges if r["node"] in nodes}
        goals = {r["node"]: r["weight"] * (nodes[r["node"]][1] // 2) / nodes[r["node"]][1] for r in edges if r["node"] in nodes}
        widest = {n: max(range(dimensions), key=lambda d: x[d][1] - x[d][0]) for n, x in ranges.items()}
        tolerance = TOLERANCE * sum(r["weight"] for r in edges) / shards
        cuts = spark.createDataFrame(_halve(placed, goals, widest, ranges, ties, tolerance), CUT)
        levels.append(cuts)
        placed = _descend(placed, cuts)
        for n, (first, held) in nodes.items():
            del leaves[n]
            leaves |= {2 * n + 1: (first, held // 2), 2 * n + 2: (first + held // 2, held - held // 2)}
    return levels, {n: first for n, (first, _) in leaves.items()}


def shard(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes, with a gapless ``slot`` in its shard.

    A document weighs its UTF-8 bytes plus 8.  The tree's dimensions describe
    the text: its length on a logarithmic scale and its checksum.  So documents
    of like length lie together, and equal texts stay in one shard unless their
    group is too large for that; then it is divided by id.

    Adds the columns ``size``, ``text_crc32``, ``shard`` and ``slot``,
    replacing any of these names; all others stay.  Null texts are empty, null
    ids are allowed, and repeated rows get slots of their own.
    """
    added = ("size", "text_crc32", "shard", "slot")
    names = numbered_columns([c for c in docs.columns if c not in added])
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()], F.octet_length(text).cast("long").alias("_bytes"),
                       F.crc32(text).alias("_crc"), F.xxhash64(F.col(f"`{id_col}`")).alias("_id"))
    rows = rows.withColumn("at", F.array(F.log2(F.col("_bytes") + 8) / 32, F.col("_crc") / F.lit(2.0 ** 32),
                                         F.col("_id") / F.lit(2.0 ** 64)))
    points = written(rows.select("at", (F.col("_bytes") + 8).alias("weight")), "shard-points")
    levels, leaves = kd_tree(points, dimensions=2, ties=[1, 2], shards=shards)
    part = F.pmod(F.xxhash64("_id", "_crc"), F.lit(SLOT_PARTS)).cast("int")
    placed = rows.withColumn("node", F.lit(0)).withColumn("_part", part)
    for cuts in levels:
        placed = _descend(placed, cuts)
    number = F.create_map(*[F.lit(x) for pair in leaves.items() for x in pair])
    placed = placed.withColumn("_shard", F.element_at(number, F.col("node")))
    counts = written(placed.groupBy("_shard", "_part").agg(F.count("*").alias("_rows")), "shard-parts")
    before = F.coalesce(F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_shard", "_part", before.alias("_start"))  # at most shards * SLOT_PARTS rows
    slot = F.row_number().over(Window.partitionBy("_shard", "_part").orderBy("_id", "_crc")) - 1 + F.col("_start")
    return placed.join(F.broadcast(starts), ["_shard", "_part"]).select(
        *[F.col(n).alias(c) for c, n in names.items()], (F.col("_bytes") + 8).alias("size"), F.col("_crc").alias("text_crc32"),
        F.col("_shard").alias("shard"), slot.cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for every document, so that training workers read equal amounts."""
    placed = shard(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
