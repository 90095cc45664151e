"""Pearson correlations of all pairs of feature columns, each pair over its own complete rows, in one pass."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from texspark.session import ship_package

#: What is known of a pair (a, b) from some rows: their number, both means, both sums of squares around them, the sum of
#: products around them, and both ranges.
N, MEAN_A, MEAN_B, SQUARES_A, SQUARES_B, PRODUCTS, LOW_A, HIGH_A, LOW_B, HIGH_B = range(10)
#: Pairs that travel together, and how many tasks' sums meet in one merge.
CHUNK, FAN_IN = 2048, 256


def no_rows(pairs: int) -> np.ndarray:
    state = np.zeros((10, pairs))
    state[[LOW_A, LOW_B]], state[[HIGH_A, HIGH_B]] = np.inf, -np.inf
    return state


def merge(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """What is known of pairs from two sets of rows taken together."""
    out = x + y
    weight = np.divide(y[N], out[N], out=np.zeros_like(y[N]), where=out[N] > 0)
    shift_a, shift_b, both = y[MEAN_A] - x[MEAN_A], y[MEAN_B] - x[MEAN_B], x[N] * weight
    out[MEAN_A], out[MEAN_B] = x[MEAN_A] + shift_a * weight, x[MEAN_B] + shift_b * weight
    out[SQUARES_A] += shift_a * shift_a * both
    out[SQUARES_B] += shift_b * shift_b * both
    out[PRODUCTS] += shift_a * shift_b * both
    for low, high in ((LOW_A, HIGH_A), (LOW_B, HIGH_B)):
        out[low], out[high] = np.minimum(x[low], y[low]), np.maximum(x[high], y[high])
    return out


def pair_sums(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of the column pairs ``a, b`` of a matrix; a row counts for a pair if both of its values are finite.

    Rows that are finite in the same columns are summed with one matrix product.
    """
    finite = np.isfinite(values)
    kinds, kind = np.unique(np.packbits(finite, axis=1), axis=0, return_inverse=True)
    total = no_rows(len(a))
    for k in range(len(kinds)):
        rows = values[kind.ravel() == k]
        there = finite[np.argmax(kind.ravel() == k)]
        rows = np.where(there, rows, 0)
        mean = rows.mean(axis=0)
        products = (rows - mean).T @ (rows - mean)
        squares, low, high = np.diag(products), rows.min(axis=0), rows.max(axis=0)
        own = no_rows(len(a))
        used = there[a] & there[b]
        i, j = a[used], b[used]
        own[:, used] = [np.full(len(i), len(rows)), mean[i], mean[j], squares[i], squares[j], products[i, j], low[i], high[i], low[j], high[j]]
        total = merge(total, own)
    return total


def correlations(state: np.ndarray) -> np.ndarray:
    """Pearson's r of each pair; NaN below two rows or if either column has one distinct value."""
    varied = (state[N] > 1) & (state[LOW_A] < state[HIGH_A]) & (state[LOW_B] < state[HIGH_B])
    spread = np.sqrt(state[SQUARES_A]) * np.sqrt(state[SQUARES_B])
    return np.clip(np.divide(state[PRODUCTS], spread, out=np.full(state.shape[1], np.nan), where=varied & (spread > 0)), -1, 1)


def feature_correlations(table: DataFrame, features: list[str]) -> DataFrame:
    """Correlation of every pair of features: ``feature_a``, ``feature_b`` (in list order), ``rows`` and ``r``.

    Rows in which either value is null, NaN or infinite don't count for the
    pair.  ``r`` is null below two rows or if a feature has a single value in
    them.  Each task reduces its rows to one set of sums a pair; these are
    merged in rounds of at most ``FAN_IN``, so neither rows nor sums gather in
    one place, however many tasks there are.
    """
    ship_package(table.sparkSession)
    a, b = np.triu_indices(len(features), 1)
    schema = "chunk int, task int, state binary"

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, task = no_rows(len(a)), 0
        for batch in batches:
            if batch.num_rows:
                task = batch.column(0)[0].as_py()
                total = merge(total, pair_sums(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]).astype(float), a, b))
        chunks = range(-(-len(a) // CHUNK))
        yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int32()), pa.array([task] * len(chunks), pa.int32()), pa.array(
            [total[:, k * CHUNK:(k + 1) * CHUNK].tobytes() for k in chunks], pa.binary())], ["chunk", "task", "state"])

    def merged(parts: pa.Table) -> np.ndarray:
        return reduce(merge, (np.frombuffer(s).reshape(10, -1) for s in parts.column("state").to_pylist()))

    def merge_some(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        return pa.table([pa.array([k.as_py()], pa.int32()) for k in key] + [pa.array([merged(parts).tobytes()])], ["chunk", "task", "state"])

    def finish(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        state, first = merged(parts), key[0].as_py() * CHUNK
        names = [pa.array([features[k] for k in side[first:first + CHUNK]]) for side in (a, b)]
        return pa.table([*names, pa.array(state[N].astype(np.int64)), pa.array(correlations(state), from_pandas=True)],
                        ["feature_a", "feature_b", "rows", "r"])

    rows = table.select(F.spark_partition_id().alias("_task"), *[F.col(f"`{c}`").cast("double").alias(f"c{k}") for k, c in enumerate(features)])
    tasks = rows.rdd.getNumPartitions()
    sums = rows.mapInArrow(reduce_rows, schema)
    while tasks > FAN_IN:
        sums = sums.withColumn("task", F.expr(f"task div {FAN_IN}").cast("int")).groupBy("chunk", "task").applyInArrow(merge_some, schema)
        tasks = -(-tasks // FAN_IN)
    return sums.groupBy("chunk").applyInArrow(finish, "feature_a string, feature_b string, rows long, r double")
