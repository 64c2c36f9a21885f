"""Keeping what a Python task holds at once small, whatever the size of Spark's Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 1 << 20


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", most_bytes: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``most_bytes`` of ``column``; a longer text has a slice of its own.

    An empty batch is passed on.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        if not batch.num_rows:
            yield batch
