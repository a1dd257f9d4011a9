"""Arrow and NumPy helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    most_bytes: int,
    row_bytes: int = 16,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``most_bytes`` of text, each row counting ``row_bytes`` more.

    Working memory so follows the slice and the longest text, and not the partition.
    """
    rest = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*rest, batch])
        sizes = pc.binary_length(rows[column]).fill_null(0).to_numpy() + row_bytes
        starts, _ = find_runs(lengths_to_offsets(sizes)[:-1] // most_bytes)
        for start, stop in pairwise(starts):
            yield rows.slice(start, stop - start)
        rest = [rows.slice(starts[-1])]
    yield from rest
    # The worker lives on beside later tasks, which may need the memory in the JVM.
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` in a row, and the ``bounds`` of each text in them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal values."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    starts, counts = find_runs(ordered)
    return ordered[starts], counts


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the given spans, one span after another."""
    edges = lengths_to_offsets(lengths)
    return np.repeat(starts - edges[:-1], lengths) + np.arange(edges[-1])
