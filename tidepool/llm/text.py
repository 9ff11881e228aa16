"""Texts as byte arrays: shared numpy helpers of the operators that run in Arrow batches.

A batch of texts becomes one byte array in which every text is followed by line
breaks, so words and lines never reach across two texts. Null texts are empty.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: space, tab, line feed, vertical tab, form feed, carriage return
BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def return_memory() -> None:
    """Gives memory that earlier work of this process has freed back to the system.

    Workers are used again and again, and several of them share the memory of one executor.
    """
    _powers.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def returning_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` of a task on its batches, after which the worker keeps no memory while it waits for the next task."""
    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        return_memory()
    return run


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Slices of about ``limit`` bytes; a text longer than that comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) if len(texts) else []
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def as_bytes(texts: pa.Array, breaks: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by ``breaks`` line feeds, and the n + 1 offsets of the texts."""
    kind = pa.large_string()
    ended = pc.binary_join_element_wise(pc.fill_null(texts.cast(kind), ""), pa.scalar("", kind),
                                        pa.scalar("\n" * breaks, kind))
    _, offsets, data = ended.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(ended) + 1, ended.offset * 8) if len(ended) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and len(ended) else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _ODD, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    for _ in range(2):
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
    return h


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every run of non-blank bytes."""
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = (data == 32) | (data - np.uint8(9) < 5)  # as in BLANKS; bytes below 9 wrap around
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _powers(1 << max(21, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    total[1:] = data
    total[1:] += np.uint64(1)
    total[1:] *= up[:len(data)]
    np.cumsum(total, out=total)
    return start, end, mix((total[end] - total[start]) * down[start])
