"""Texts of an Arrow batch as one byte buffer, and span hashes over it.

The operators that look at every byte work on slices of a few hundred
documents at a time: numpy handles a slice in a few vector operations, and
the memory of a task does not depend on how many rows a partition has.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staylens.llm.rows import NO_ID

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: dict[int, np.ndarray] = {}
_kept: dict = {}


def kept_between_tasks(make: Callable) -> Callable:
    """Keep the last result of ``make`` for the next task of the same worker process.

    Workers serve one operator after another, so only one result is kept of
    all functions with this decorator.
    """

    @functools.wraps(make)
    def get(*args):
        key = (make.__qualname__, *args)
        if key not in _kept:
            _kept.clear()
            _kept[key] = make(*args)
        return _kept[key]

    return get


def forget_kept() -> None:
    """Free what earlier operators have kept in this worker process."""
    _kept.clear()


@dataclass
class TextSlice:
    """Some consecutive rows of a batch; ``offsets[i]:offsets[i + 1]`` of ``data`` is row i's text."""

    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    rows: pa.RecordBatch

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def texts(self) -> Iterator[bytes]:
        whole, cuts = self.data.tobytes(), self.offsets.tolist()
        return (whole[a:b] for a, b in zip(cuts, cuts[1:]))


def text_slices(batches, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut batches with columns ``doc_id`` and ``text`` into slices of about ``size`` bytes.

    A text is never cut: a slice holds one row at least. Null texts are empty,
    and null ids the smallest number there is.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column(batch.schema.get_field_index("text"))
        text = text.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        ids = batch.column(batch.schema.get_field_index("doc_id")).cast(pa.int64()).fill_null(NO_ID).to_numpy()
        at = 0
        while at < len(ids):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            end = min(end, len(ids))
            yield TextSlice(
                ids[at:end], data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at],
                batch.slice(at, end - at),
            )
            at = end
        del text, offsets, data, ids, batch
    pa.default_memory_pool().release_unused()


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; tables up to the usual slice size are kept."""
    table = _powers.get(int(base))
    if table is None or len(table) < n:
        table = np.full(max(n, 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[int(base)] = table
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many spans that may overlap.

    Prefix sums of a polynomial modulo 2**64 give each span's value in
    constant time, whatever its length.
    """
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n), out=sums[1:])
    value = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts]
    return mix(value + (ends - starts).astype(np.uint64) * _MIX)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of ``start .. start + count - 1`` for each pair, one after another."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    first = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) + np.repeat(starts - first, counts)


def squeeze(*columns: np.ndarray) -> bytes:
    """Equally long integer columns as one compressed value.

    Bytes of the same weight stand together, so the leading bytes of sorted or
    small numbers take almost no room.
    """
    planes = b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in map(np.ascontiguousarray, columns))
    return len(columns[0]).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def expand(value: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns that ``squeeze`` was given, whose dtypes are ``kinds``."""
    n, sizes = int.from_bytes(value[:8], "little"), [np.dtype(k).itemsize for k in kinds]
    planes = pa.decompress(value[8:], n * sum(sizes), "zstd", asbytes=True) if n else b""
    out, at = [], 0
    for kind, size in zip(kinds, sizes):
        out.append(np.frombuffer(planes, np.uint8, n * size, at).reshape(size, n).T.copy().view(kind).reshape(n))
        at += n * size
    return out


def split_by(bucket: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that sorts ``bucket`` and keeps ties as they are, and (bucket, start, end) of each run in it."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    return order, list(zip(found.tolist(), starts.tolist(), [*starts[1:].tolist(), len(bucket)]))
