"""Work through Arrow batches in slices, so that a task's Python objects stay few."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are turned into Python objects at a time; a longer single text makes a slice of its own.
SLICE_BYTES = 1 << 20


def slices(batches: Iterator[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices that hold about ``size`` bytes of the given column."""
    for batch in batches:
        if not len(batch):
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        piece = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64) // size
        starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(batch)]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)
