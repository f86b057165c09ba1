"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_slices(
    batches: Iterable[pa.Array], max_bytes: int = 2**21
) -> Iterator[pa.Array]:
    """Split text batches into size-limited slices so that memory usage does not depend on Spark's batch size."""
    for texts in batches:
        for chunk in chunk_by_size(byte_sizes(texts), max_bytes):
            yield texts[chunk]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indexes at which any column differs from the previous row, starting with 0."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
