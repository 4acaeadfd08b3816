"""Helpers for functions that work on Arrow columns of texts."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in slices of about this many bytes, so that a batch
#: of very long texts doesn't fill a worker's memory.
SLICE_BYTES = 2 << 20


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, cut between rows into slices of about ``max_bytes``.
    A single longer text makes a slice of its own.

    After each slice, Arrow's unused memory is given back: Spark keeps its workers, and those of earlier jobs would hold on to all they ever needed."""
    ends = np.concatenate([[0], np.cumsum(byte_lengths(texts))])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield texts.slice(first, last - first)
        pa.default_memory_pool().release_unused()
        first = last


def give_back() -> None:
    """Returns the memory that this process no longer uses to the system, as far as the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches``, and when the last is done and all it took is free, its memory is given back. Spark's workers wait for
    further tasks while the executor needs the memory for other work."""
    yield from batches
    give_back()


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of every text; 0 for NULL."""
    return np.asarray(pc.fill_null(pc.binary_length(texts), 0))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after the other, and the n + 1 offsets of the
    texts within them. NULL counts as empty."""
    raw = b"".join(texts.cast(pa.binary()).fill_null(b"").to_pylist())
    return np.frombuffer(raw, np.uint8), np.concatenate([[0], np.cumsum(byte_lengths(texts))]).astype(np.int64)


class Memo(dict):
    """Remembers what ``make`` returned for a word, for at most ``size`` words at a time."""

    def __init__(self, make: Callable, size: int = 100_000):
        super().__init__()
        self.make, self.size = make, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        value = self[key] = self.make(key)
        return value
