"""NumPy and Arrow helpers for vectorized, bounded-memory document processing within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads small integers across the 64-bit range.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, start + 1, ...` of all spans."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


class RaggedArray:
    """Variable-length rows stored in a single flat array."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values = values
        self.lengths = np.asarray(lengths, np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths)])

    @classmethod
    def of_bytes(
        cls, column: pa.Array, dtype: np.typing.DTypeLike = np.uint8
    ) -> RaggedArray:
        """Build a ragged array from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, np.diff(bounds) // values.itemsize)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each entry of `row_values` once per element of the corresponding row."""
        return np.repeat(row_values, self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each element within its row."""
        return span_indices(0, self.lengths)

    def sums(self, element_values: np.ndarray) -> np.ndarray:
        """Sum `element_values` by row. For boolean input, count the true values."""
        dtype = np.int64 if element_values.dtype == bool else element_values.dtype
        totals = np.zeros((len(self), *element_values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            element_values, self.bounds[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[row_indices]
        return RaggedArray(
            self.values[span_indices(self.bounds[row_indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], self.sums(mask))

    def distinct(self) -> RaggedArray:
        """Return a copy with the values in each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.lengths)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted arrays of unique values."""
    merged = np.sort(np.concatenate([first, second]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def split_batches(
    batches: Iterable, max_bytes: int = 2**20, max_rows: int = 2**14
) -> Iterator:
    """Recursively halve Arrow batches or arrays until each fits the limits or has one row. Skip empty batches."""
    for batch in batches:
        if len(batch) > 1 and (batch.nbytes > max_bytes or len(batch) > max_rows):
            half = len(batch) // 2
            yield from split_batches(
                [batch.slice(0, half), batch.slice(half)], max_bytes, max_rows
            )
        elif len(batch):
            yield batch


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that rows with the same key share a batch. Input batches must be non-empty and sorted by `key`."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
