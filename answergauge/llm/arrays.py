"""NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Bytes of text that a task processes at a time. Its working arrays use a few dozen times as much memory.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array: one variable-length list per row, stored contiguously."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, treating null lists as empty."""
        return cls(pc.list_flatten(lists).to_numpy(), list_lengths(lists))

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each list, followed by the end offset of the last."""
        return lengths_to_offsets(self.lengths)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Return per-row sums of the integer ``amounts``, which must be aligned with ``values``."""
        return np.diff(lengths_to_offsets(amounts)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving all rows."""
        positions = np.flatnonzero(mask)
        return Ragged(
            self.values[positions], np.diff(np.searchsorted(positions, self.offsets))
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the lists at the given row indices."""
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)], lengths
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return to_list_array(self.values, self.lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows equal in all columns, followed by the end index of the last."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def text_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's bytes. The input must not contain nulls."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, offsets, data = texts.buffers()
    start = np.frombuffer(offsets, np.int32)[texts.offset]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[start : start + lengths.sum()], lengths
    )


def iter_text_slices(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``max_bytes`` of ``text`` each, not counting the slice's first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(find_run_boundaries(end_offsets // max_bytes)):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Batches, key: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key`` to about ``target_bytes``, never splitting a key across batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        rows_per_slice = max(1, len(batch) * target_bytes // max(batch.nbytes, 1))
        start = 0
        while start < len(batch):
            if (
                buffered_bytes >= target_bytes
                and buffer[-1][key][-1].as_py() != keys[start]
            ):
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            stop = np.searchsorted(
                keys, keys[min(start + rows_per_slice, len(batch)) - 1], side="right"
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += buffer[-1].nbytes
            start = stop
    if buffer:
        yield pa.concat_batches(buffer)
