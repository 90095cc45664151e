"""Building Arrow output batches from per-image results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Output rows are flushed once this many array values are buffered, which
# bounds the Python worker's memory on large images.
MAX_BUFFERED_VALUES = 4_000_000


def list_array(values: list, value_type: pa.DataType) -> pa.Array:
    """A list array from NumPy arrays, with None for null lists."""
    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    mask = np.zeros(len(values), dtype=bool)
    chunks = []
    pos = 0
    for k, v in enumerate(values):
        if v is None:
            mask[k] = True
        else:
            flat = np.asarray(v).ravel()
            chunks.append(flat)
            pos += flat.size
        offsets[k + 1] = pos
    flat_values = np.concatenate(chunks) if chunks else np.zeros(0)
    flat_arr = pa.array(flat_values.astype(value_type.to_pandas_dtype()), type=value_type)
    off = pa.array(offsets, type=pa.int32())
    return pa.ListArray.from_arrays(off, flat_arr, mask=pa.array(mask) if mask.any() else None)


class BatchBuilder:
    """Collects output rows column by column and emits Arrow record batches."""

    def __init__(self, schema: pa.Schema):
        self.schema = schema
        self.columns: dict[str, list] = {f.name: [] for f in schema}
        self.buffered = 0
        self.rows = 0

    def add(self, row: dict, size: int = 1) -> None:
        for name, col in self.columns.items():
            col.append(row[name])
        self.buffered += size
        self.rows += 1

    def full(self) -> bool:
        return self.buffered >= MAX_BUFFERED_VALUES

    def emit(self) -> pa.RecordBatch:
        arrays = []
        for f in self.schema:
            vals = self.columns[f.name]
            if pa.types.is_list(f.type):
                arrays.append(list_array(vals, f.type.value_type))
            else:
                arrays.append(pa.array(vals, type=f.type))
        batch = pa.RecordBatch.from_arrays(arrays, schema=self.schema)
        self.columns = {f.name: [] for f in self.schema}
        self.buffered = 0
        self.rows = 0
        return batch


def run_rows(batches: Iterable[pa.RecordBatch], schema: pa.Schema,
             row_fn: Callable[[dict], Iterable[tuple[dict, int]]]) -> Iterator[pa.RecordBatch]:
    """Apply ``row_fn`` to every input row and stream the output rows as batches.

    ``row_fn`` yields ``(output_row, size)`` pairs, where ``size`` counts
    buffered values for flushing.
    """
    out = BatchBuilder(schema)
    for batch in batches:
        for row in batch.to_pylist():
            for out_row, size in row_fn(row):
                out.add(out_row, size)
                if out.full():
                    yield out.emit()
    if out.rows:
        yield out.emit()
