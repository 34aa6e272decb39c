"""Executor-side array helpers. Ragged arrays are represented as flat values plus offsets."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20


class Memo(dict):
    """A memoization cache that is cleared when a new entry would exceed ``max_size``."""

    def __init__(self, func: Callable, max_size: int):
        self._function, self._limit = func, max_size

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        self[key] = value = self._function(key)
        return value


def release_memory() -> None:
    """Release unused memory to the OS. Allocators would otherwise keep a worker at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flat value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values[run_offsets(sorted_values)[:-1]]


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``targets`` found in a sorted array, and the indices of the matches."""
    if not len(sorted_values):
        return np.zeros(len(targets), bool), np.zeros(0, np.int64)
    indices = np.searchsorted(sorted_values, targets)
    found = sorted_values.take(indices, mode="clip") == targets
    return found, indices[found]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a read-only byte view of the strings and their offsets. Input must have no nulls."""
    _, offsets, data = (large_binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_at_mask(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split strings before each flagged byte; return the parts and per-string offsets into them."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, part_offsets), np.searchsorted(part_offsets, offsets)


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def spans(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``max_bytes`` of text each.

    A text that exceeds the limit gets its own slice and is never split.
    """
    offsets, start = flatten_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in size-limited slices to bound a task's memory usage."""
    for texts in batches:
        for span in spans(texts, max_bytes):
            yield texts[span]


def iter_row_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice record batches by the size of their ``text`` column, like :func:`iter_text_slices`."""
    for batch in batches:
        for span in spans(batch["text"], max_bytes):
            yield batch[span]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace; return all words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, list_offsets(word_lists)
    return (
        words.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[list_offsets(word_lists)],
    )
