"""Helpers shared by the corpus operators: raw text buffers, row keys and written intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.session import scratch_dir

WHITE_SPACE = re.compile(rb"[ \t-\r]")
#: Bytes of text that an Arrow task works on at once.
SLICE_BYTES = 2_000_000
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table into the shared checkpoint folder and read it back.

    Later steps then read files that survive a lost executor instead of
    computing the table again.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, size: int = 8_000_000) -> None:
    """Send rows to Python in batches of about ``size`` bytes from now on, unless the session has a limit of its own.

    Spark and the Python worker each hold a batch more than once, in every task.
    """
    if not spark.conf.get(BATCH_LIMIT, None):
        spark.conf.set(BATCH_LIMIT, size)


def numbered_columns(columns: list[str]) -> dict[str, str]:
    """Plain names for a table's columns, so that helper columns never clash with them."""
    return {c: f"c{k}" for k, c in enumerate(columns)}


def row_key(*columns: Column) -> Column:
    """A 64-bit key of a row's content, equal for repeated rows and defined for nulls."""
    return F.xxhash64(*[part for c in columns for part in (c, c.isNull())])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as runs of UTF-8 bytes with offsets, cut between texts so that a run stays near ``limit`` bytes.

    Null texts count as empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts):
        return
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        part = offsets[first:last + 1]
        yield data[part[0]:part[-1]], part - part[0]
        first = last


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The white-space separated words of a text, in lists that cover about ``size`` bytes each."""
    at = 0
    while at < len(text):
        end = at + size
        if end < len(text):
            gap = WHITE_SPACE.search(text, end)
            end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end
