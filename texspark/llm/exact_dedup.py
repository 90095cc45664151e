"""Exact duplicates by merging sorted runs of text digests in a tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm.common import written
from texspark.session import read_table, ship_package

#: Runs that partitions begin with, as a power of two, and the power of two of runs that meet in a merge.
RUN_BITS, MERGE_BITS = 8, 4
#: Digest ranges; each has its own tree, so that no merge ever holds the whole corpus.
RANGE_BITS = 10
#: Texts that more than one in so many rows have are common; there can't be more of them than this.
COMMON = 1000
ENTRY = ["digest", "n_bytes", "sha"]


def merge_runs(runs: DataFrame, keep: str) -> DataFrame:
    """Merge runs of sorted entries that share ``range`` and ``run`` into one run each.

    Every task walks through its sorted entries once; equal ones stand side by
    side and become one, with the better id and the sum of their rows.
    """
    place = ["range", "run", *ENTRY]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table]).combine_chunks()
            if not len(table):
                continue
            new = np.zeros(len(table), bool)
            for name in place:
                column = table.column(name)
                new[1:] |= pc.not_equal(column.slice(1), column.slice(0, len(table) - 1)).to_numpy()
            groups = table.append_column("group", pa.array(np.cumsum(new)))
            best = groups.group_by("group", use_threads=False).aggregate([("keep_id", {"smallest": "min", "largest": "max"}[keep]), ("group_size", "sum")])
            first = table.take(np.concatenate([[0], np.flatnonzero(new)])).select(place)
            done = first.append_column("keep_id", best.column(1)).append_column("group_size", best.column(2)).cast(table.schema)
            held = done.slice(len(done) - 1)  # the last entry may go on in the next batch
            yield from done.slice(0, len(done) - 1).to_batches()
        if held is not None:
            yield from held.to_batches()

    return runs.repartition("range", "run").sortWithinPartitions(*place).mapInArrow(merge, runs.schema)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise=lambda text: text) -> DataFrame:
    """Name for every document the one that stays of those with an equal text.

    Each partition first forms runs of (digest, best id, rows).  In every round
    16 neighbouring runs of a digest range are dealt to one task, sorted and
    merged in order, until one run is left for each range.  An entry is 100 bytes or so
    and an entry for a text stands once in a run, so a text that fills a third
    of the table weighs no more than any other.  Entries meet by a short digest
    and merge only if byte length and SHA-256 agree as well.

    ``keep`` is ``smallest`` or ``largest``, by id.  Null texts count as empty;
    null ids stay only if the group has no other.  Repeated rows share their
    decision.  Returns one row per document: id, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text: Column = normalise(F.coalesce(F.col(text_col), F.lit("")))
    own = written(docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("sha"), F.octet_length(text).alias("n_bytes"),
                              F.xxhash64(text).alias("digest"),
                              F.spark_partition_id().bitwiseAND((1 << RUN_BITS) - 1).alias("run")), "text-digests")
    ship_package(docs.sparkSession)
    runs = (own.withColumn("range", F.shiftrightunsigned("digest", 64 - RANGE_BITS))
            .groupBy("range", "run", *ENTRY).agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
            .select("range", "run", *ENTRY, "keep_id", "group_size"))
    for _ in range(0, RUN_BITS, MERGE_BITS):
        runs = merge_runs(runs.withColumn("run", F.shiftright("run", MERGE_BITS)), keep)
    groups, rows = written(runs.select(*ENTRY, "keep_id", "group_size"), "text-groups"), own.count()
    common = F.broadcast(groups.filter(F.col("group_size") * COMMON > rows))  # so that no task gets all copies of one text
    found = own.join(common, ENTRY).unionByName(
        own.join(common, ENTRY, "left_anti").join(groups.filter(F.col("group_size") * COMMON <= rows), ENTRY))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays: the newest, that with the largest id."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"), keep="largest")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
