"""Byte-pair encoding of many pieces at once in padded numpy matrices.

Pieces are sorted into matrices by length. In each round every row of a
matrix looks up the rank of all its neighbouring pairs in a hash table,
merges its leftmost pair of least rank and closes the gap; rows that have
nothing left to merge leave the matrix. Pieces longer than ``WIDEST`` bytes,
where rounds over the whole row would cost its length squared, merge the
same pairs in the same order from a heap.

The vocabularies are files of public tokenizers. Their content is read once
and travels with the task, so executors need no copy of the files.
"""

from __future__ import annotations

import base64
import functools
import heapq
import json

import numpy as np

from staylens.llm.buffers import ranges

WIDEST = 64
_ID, _PAD = (1 << 31) - 1, (1 << 31) - 1
_NEVER = np.int64((1 << 62) - 1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_HASH = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Open-addressing hash table of the pairs that merge, probed in vector operations.

    A pair's value is its rank times 2**31 plus the merged id, so the least
    value belongs to the pair of least rank.
    """

    def __init__(self, left, right, rank, merged):
        keys = (np.asarray(left, np.uint64) << np.uint64(32)) | np.asarray(right, np.uint64)
        bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 2.5))))
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY, np.uint64)
        self.values = np.full(1 << bits, _NEVER, np.int64)
        slot, todo = self._slot(keys), np.arange(len(keys))
        values = (np.asarray(rank, np.int64) << 31) | np.asarray(merged, np.int64)
        while len(todo):
            free = todo[self.keys[slot[todo]] == _EMPTY]
            won = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[won]], self.values[slot[won]] = keys[won], values[won]
            left_over = np.ones(len(keys), bool)
            left_over[won] = False
            todo = todo[left_over[todo]]
            slot[todo] = (slot[todo] + 1) & self.mask

    def _slot(self, keys):
        return ((keys * _HASH) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The value of each pair, ``_NEVER`` if it never merges."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = self.values[slot]
        missed = found != keys
        out[missed] = _NEVER
        open_ = np.flatnonzero(missed & (found != _EMPTY))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found != _EMPTY)]
        return out


class BytePairEncoder:
    """Encodes many pieces that stand one after another in one array, with one first id for each byte."""

    def __init__(self, left, right, rank, merged):
        self.pairs = PairTable(left, right, rank, merged)
        self.by_pair = None
        self._merges = (left, right, rank, merged)

    def encode_texts(self, texts: list[str], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`encode` for texts; ``first`` has the first id of each byte."""
        pieces = [t.encode() for t in texts]
        return self.encode(first[np.frombuffer(b"".join(pieces), np.uint8)], np.fromiter(map(len, pieces), np.int64, len(pieces)))

    def encode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces after all merges, and how many each piece has."""
        starts, counts, out = np.cumsum(lengths) - lengths, lengths.copy(), ids.astype(np.uint32)
        for i in np.flatnonzero(lengths > WIDEST).tolist():
            merged = self._long(ids[starts[i] : starts[i] + lengths[i]])
            out[starts[i] : starts[i] + len(merged)], counts[i] = merged, len(merged)
        order = np.argsort(lengths, kind="stable")
        cuts = np.searchsorted(lengths[order], [2, 5, 9, 13, 17, 25, 33, WIDEST + 1])
        for a, b in zip(cuts, cuts[1:]):
            for at in range(a, b, 20_000):
                self._matrix(order[at : min(b, at + 20_000)], starts, counts, out)
        place = np.arange(len(ids)) - np.repeat(starts, lengths)
        return out[place < np.repeat(counts, lengths)], counts

    def _matrix(self, rows, starts, counts, out) -> None:
        """Merge the pieces ``rows``, each in its place of ``out``, and set their ``counts``."""
        lengths = counts[rows]
        ids = np.full((len(rows), int(lengths.max())), _PAD, np.int32)
        inside = np.arange(ids.shape[1]) < lengths[:, None]
        ids[inside] = out[ranges(starts[rows], lengths)]
        merges = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), -1)
        while True:
            each = np.arange(len(rows))
            at = merges.argmin(axis=1) if merges.shape[1] else np.zeros(len(rows), np.int64)
            best = merges[each, at] if merges.shape[1] else np.full(len(rows), _NEVER)
            done = best == _NEVER
            if done.any():
                counts[rows[done]] = n = lengths[done]
                out[ranges(starts[rows[done]], n)] = ids[done][np.arange(ids.shape[1]) < n[:, None]]
                going = ~done
                rows, lengths, ids, merges, at, best = (x[going] for x in (rows, lengths, ids, merges, at, best))
                each = np.arange(len(rows))
                if not len(rows):
                    return
            # Close the gap, then look up the two pairs that the new id stands in.
            width = ids.shape[1]
            ids = ids[np.arange(width) != at[:, None] + 1].reshape(len(rows), width - 1)
            merges = merges[np.arange(width - 1) != at[:, None]].reshape(len(rows), width - 2)
            ids[each, at] = best & _ID
            lengths -= 1
            for first in (at - 1, at):
                ok = np.flatnonzero((first >= 0) & (first < width - 2))
                merges[ok, first[ok]] = self.pairs.find(ids[ok, first[ok]], ids[ok, first[ok] + 1])

    def _long(self, piece: np.ndarray) -> np.ndarray:
        if self.by_pair is None:
            left, right, rank, merged = self._merges
            self.by_pair = dict(zip(zip(map(int, left), map(int, right)), zip(map(int, rank), map(int, merged))))
        find, ids, n = self.by_pair.get, piece.tolist(), len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(m[0], i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := find((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = find((a, b))[1], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (m := find((ids[k], ids[after[k]]))):
                    heapq.heappush(heap, (m[0], k, ids[k], ids[after[k]]))
        return np.array([x for x in ids if x >= 0], np.uint32)


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def rank_encoder(content: bytes) -> tuple[BytePairEncoder, np.ndarray, dict[bytes, int]]:
    """Encoder, first id of each byte, and ids by bytes, of a rank file (base64 token and rank a line).

    Any two neighbours merge if their joined bytes are a token; its rank
    decides the order. So each token gives one pair for every way to split it.
    """
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
    found = [
        (a, b, rank, rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None
    ]
    return BytePairEncoder(*zip(*found)), np.array([ranks[bytes([b])] for b in range(256)]), ranks


@functools.lru_cache(maxsize=2)
def merge_encoder(content: bytes) -> tuple[BytePairEncoder, np.ndarray, np.ndarray, dict]:
    """Encoder, first id of each byte, the same for a piece's last byte, and the JSON of a byte-level tokenizer file."""
    spec = json.loads(content)
    vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    found = [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)]
    inner = np.array([vocab[c] for c in byte_characters()])
    return BytePairEncoder(*zip(*found)), inner, np.array([vocab[c + suffix] for c in byte_characters()]), spec
