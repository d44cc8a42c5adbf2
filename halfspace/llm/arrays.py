"""NumPy and Arrow helpers for code that runs on executors.

Variable-length lists are stored as one flat array plus ``offsets``: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Limits memory use, as intermediate arrays can be up to 50 times the size of the text.
SLICE_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index for each element of a flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list, returning zero for empty lists. Each sum is bit-for-bit independent of the other lists."""
    sums = np.zeros(
        (len(offsets) - 1, *flat.shape[1:]),
        np.int64 if flat.dtype == bool else flat.dtype,
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(
        flat, offsets[:-1][non_empty], axis=0, dtype=sums.dtype
    )
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``counts`` per key, or occurrence counts if ``counts`` is None."""
    order = None if counts is None else np.argsort(keys)
    sorted_keys = np.sort(keys) if counts is None else keys[order]
    offsets = run_offsets(sorted_keys)
    return sorted_keys[offsets[:-1]], (
        np.diff(offsets) if counts is None else list_sums(counts[order], offsets)
    )


def look_up(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray, missing: float = 0
) -> np.ndarray:
    """Return the value for each of ``lookup_keys``, or ``missing`` if the key is not found."""
    indices = pc.index_in(pa.array(lookup_keys), value_set=pa.array(keys)).fill_null(
        len(keys)
    )
    return np.append(values, values.dtype.type(missing))[indices.to_numpy()]


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of a string or binary column, and its offsets."""
    column = whole(column).cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode lists as a binary column, the inverse of :func:`unpack`. Spark transfers binary much faster than numeric arrays."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` in the ``text`` column."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start_row, end_row in pairwise(run_offsets(starts // SLICE_BYTES)):
            yield batch.slice(start_row, end_row - start_row)
