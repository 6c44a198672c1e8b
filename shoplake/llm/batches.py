"""Arrow helpers shared by the operators that work on batches inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    """A 64-bit code per byte value; A-Z share the codes of a-z, separators are 0."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[_SEPARATORS] = 0
    return codes


_SEPARATORS = [0x20, *range(0x09, 0x0E)]
_IS_SEPARATOR = np.isin(np.arange(256), _SEPARATORS)
_CODES = _byte_codes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SEGMENT), _powers(pow(_BASE, -1, 1 << 64), _SEGMENT)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string array, nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(offsets or b"", dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if len(ends) == 0:
        ends = np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def _segments(raw: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces of about a megabyte, each beginning at a separator."""
    at = 0
    while at < len(raw):
        end = min(at + _SEGMENT, len(raw))
        if end < len(raw):
            back = np.flatnonzero(_IS_SEPARATOR[raw[max(at + 1, end - 4096) : end]])
            if len(back):
                end = max(at + 1, end - 4096) + int(back[-1])
            else:
                while end < len(raw) and not _IS_SEPARATOR[raw[end]]:
                    end += 1
        yield at, end
        at = end


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words ``[^\\x20\\x09-\\x0D]+`` of every text, A-Z lower-cased.

    Returns the hashes of all words and, per text, where its words begin: the
    words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.  The whole batch is
    hashed with a few array operations per megabyte.
    """
    raw, ends = text_buffers(texts)
    hashes, starts = [], []
    for a, b in _segments(raw):
        part = raw[a:b]
        n = b - a
        up, down = (_UP, _DOWN) if n <= _SEGMENT else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
        gap = _IS_SEPARATOR[part]
        begins = np.empty(n, dtype=bool)
        begins[0] = True
        begins[1:] = gap[:-1]
        borders = ends[np.searchsorted(ends, a) : np.searchsorted(ends, b)] - a
        begins[borders] = True
        begins &= ~gap
        at = np.flatnonzero(begins)
        if len(at):
            hashes.append(mix(np.add.reduceat(_CODES[part] * up[:n], at) * down[at]))
            starts.append(at + a)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(ends), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), ends)


def release_memory() -> None:
    """Return the process's freed memory to the system: Arrow's and, with the GNU C library, all other."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(
    run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give unused memory back when a task ends, since the worker process stays for later tasks."""

    def wrapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            release_memory()

    return wrapped


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Group a sorted stream of batches into one table per run of equal ``key``; nulls are equal."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key)
        differ = pc.fill_null(pc.not_equal(values[1:], values[:-1]), False)
        differ = pc.or_(differ, pc.not_equal(values[1:].is_null(), values[:-1].is_null()))
        changes = np.flatnonzero(np.asarray(differ)) + 1
        cuts = [0, *(int(c) for c in changes), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            now = values[a].as_py()
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)
