"""Arrays that tasks write into the shared folder and map into memory, and counts of keys merged part by part."""

from __future__ import annotations

import io
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from texspark.llm.common import SLICE_BYTES, text_slices
from texspark.session import scratch_dir

#: Keys that a task gathers before it counts them and sends them on.
GATHERED = 3_000_000
#: Bytes of text for each part of a counted table.
PART_BYTES = 16_000_000


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """The URI of a new folder that all executors reach."""
    path = scratch_dir(spark, purpose)
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def save_array(uri: str, array: np.ndarray) -> None:
    """Write an array as one file, which appears once it is whole, so that a task may be run twice."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    fs, path = pafs.FileSystem.from_uri(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(part) as out:
        out.write(buffer.getbuffer())
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        fs.move(part, path)


@lru_cache(4096)
def load_array(uri: str) -> np.ndarray:
    """Map a saved array; one in a store that can't be mapped is read."""
    fs, path = pafs.FileSystem.from_uri(uri)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with fs.open_input_file(path) as file:
        return np.load(io.BytesIO(file.readall()))


def parts_for(texts: DataFrame, text_col: str = "text") -> int:
    """Into how many parts to count a table of texts; it grows with the texts, so that a part fits into a task."""
    return 1 + (texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // PART_BYTES


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest one needs, after that width."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return bytes([small.itemsize]) + small.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.uint64)


def merged(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def count_keys(texts: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
               save: Callable[[int, np.ndarray, np.ndarray], dict], schema: str, text_col: str = "text",
               slice_bytes: int = SLICE_BYTES) -> list:
    """Count keys over all texts and save them part by part; returns one row of ``schema`` for each part.

    ``keys_of`` gives part and key of everything to count in a slice of texts.
    Tasks count the keys of many texts before they send them on as blocks of
    distinct keys for each part, so a frequent key weighs little.  ``save`` gets a
    part's distinct keys in order and their counts.  Only its rows reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def blocks() -> pa.RecordBatch:
            parts, keys = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(parts, kind="stable")
            parts, keys = parts[order], keys[order]
            first = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[:len(parts)]).tolist()
            rows: list[tuple] = []
            for a, b in zip(first, [*first[1:], len(parts)]):
                own, n = np.unique(keys[a:b], return_counts=True)
                rows.append((int(parts[a]), packed(np.diff(own, prepend=own.dtype.type(0))), packed(n)))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))],
                                              ["part", "keys", "counts"])

        size = 0
        for batch in batches:
            for data, offsets in text_slices(batch.column(0), slice_bytes):
                held.append(keys_of(data, offsets))
                size += len(held[-1][1])
                if size > GATHERED:
                    yield blocks()
                    size = 0
        if size:
            yield blocks()

    def merge(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(unpacked(x), dtype=np.uint64) for x in blocks.column("keys").to_pylist()])
        counts = np.concatenate([unpacked(x) for x in blocks.column("counts").to_pylist()]).astype(np.int64)
        return pa.Table.from_pylist([save(key[0].as_py(), *merged(keys, counts))])

    return (texts.select(text_col).mapInArrow(count, "part long, keys binary, counts binary")
            .groupBy("part").applyInArrow(merge, schema).collect())


def save_first(folder: str, parts: int, rows: list) -> int:
    """Save where each part begins in the numbering over all parts; returns the number of all keys."""
    sizes = np.zeros(parts + 1, np.int64)
    for r in rows:
        sizes[r.part + 1] = r.size
    save_array(f"{folder}/first.npy", np.cumsum(sizes))
    return int(sizes.sum())


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of ranges that are given by their first place and size, one range after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


class MappedRows:
    """A table of numbers and byte strings in mapped parts, for tasks to look up by a 64-bit key without a shuffle.

    Keys must be spread evenly, as hashes are; each key's rows fit into a task.
    """

    def __init__(self, rows: DataFrame, key: str, purpose: str, part_rows: int = 1_000_000):
        self.key, self.folder, self.parts = key, shared_folder(rows.sparkSession, purpose), 1 + rows.count() // part_rows
        folder = self.folder

        def save(part: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.drop_columns("_part").sort_by(key)
            for name, column in zip(rows.column_names, rows.columns):
                uri = f"{folder}/{part[0].as_py()}-{name}"
                if pa.types.is_binary(column.type):
                    data = column.to_pylist()
                    save_array(f"{uri}-ends.npy", np.cumsum([0, *map(len, data)]))
                    save_array(f"{uri}.npy", np.frombuffer(b"".join(data), np.uint8))
                else:
                    save_array(f"{uri}.npy", column.to_numpy())
            return pa.table({"part": pa.array([part[0].as_py()], pa.int64())})

        high = F.shiftrightunsigned(key, 33)
        self.filled = frozenset(r.part for r in rows.withColumn("_part", F.shiftright(high * self.parts, 31))
                                .groupBy("_part").applyInArrow(save, "part long").collect())

    def look_up(self, keys: np.ndarray, columns: list[str]) -> tuple[np.ndarray, dict[str, list | np.ndarray]]:
        """Rows of the given keys: which key each belongs to, and the columns asked for."""
        part = ((keys.view(np.uint64) >> np.uint64(33)) * np.uint64(self.parts) >> np.uint64(31)).astype(np.int64)
        owner, found = [np.zeros(0, np.int64)], {c: [] for c in columns}
        for p in np.unique(part).tolist():
            if p not in self.filled:
                continue
            own, load = np.flatnonzero(part == p), lambda name, p=p: load_array(f"{self.folder}/{p}-{name}.npy")
            first, end = (np.searchsorted(load(self.key), keys[own], side) for side in ("left", "right"))
            at = ranges(first, end - first)
            owner.append(np.repeat(own, end - first))
            for c in columns:
                found[c].append((p, at))
        return np.concatenate(owner), {c: self._column(c, parts) for c, parts in found.items()}

    def _column(self, name: str, parts: list[tuple[int, np.ndarray]]) -> list | np.ndarray:
        """Byte strings as a list, numbers as an array."""
        out: list = []
        for p, at in parts:
            data = load_array(f"{self.folder}/{p}-{name}.npy")
            if data.dtype == np.uint8:
                ends = load_array(f"{self.folder}/{p}-{name}-ends.npy")
                out += [data[a:b].tobytes() for a, b in zip(ends[at].tolist(), ends[at + 1].tolist())]
            else:
                out.append(data[at])
        return np.concatenate(out) if out and isinstance(out[0], np.ndarray) else out
