"""Arrow batches that are bounded by bytes, and views of their buffers as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.toolkit.batches import limit_batch_bytes as limit_batch_bytes

SLICE_BYTES = 1 << 20


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and each would keep its highest mark."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The UTF-8 length of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges whose sizes add up to at most `limit`. A larger item has a range to itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `limit` bytes of `text`, small enough for the processor's cache."""
    for batch in batches:
        for rows in split_ranges_by_size(byte_lengths(batch["text"]), limit):
            yield batch[rows]
    release_memory()


def apply_in_slices(
    compute: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Make a function of texts work through them a slice at a time."""

    def sliced(texts: pa.Array) -> pa.Array:
        results = [
            compute(texts[rows])
            for rows in split_ranges_by_size(byte_lengths(texts), SLICE_BYTES)
        ]
        return pa.concat_arrays(results or [compute(texts)])

    sliced.__name__ = compute.__name__
    return sliced


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """For columns sorted together, whether each row differs from the one before."""
    starts = np.ones(len(columns[0]), dtype=bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of the values between each offset and the next; 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, dtype=dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the offsets between them. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, dtype=np.int64, count=len(values) + 1, offset=8 * values.offset
    )
    return (
        np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for the items between each offset and the next."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_object_array(values: pa.Array) -> np.ndarray:
    """Strings or binaries as Python objects."""
    return values.to_numpy(zero_copy_only=False)
