"""Packing token pieces into sequences of a fixed length.

How pieces combine depends on their lengths only, and there are at most as
many lengths as a sequence has tokens. So the plan is made from the counts
per length, a table that does not grow with the corpus: a longest piece is
completed by a single piece, a pair or a triple whose lengths add up to
exactly what is missing, as often as the counts allow; where no such sum
exists, the largest piece that fits goes in and the rest of the gap is tried
again. Pieces then find their place by their rank among pieces of their
length.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylens.llm.bpe import read_file
from staylens.llm.buffers import text_slices
from staylens.llm.rows import documents, with_missing_ids
from staylens.llm.segments import make_room, word_memory
from staylens.operators.ranking import global_rank
from staylens.plans.session import reliable_checkpoint

# A capital before a character from U+0300 on, where marks that combine with letters begin.
_MARKED_CAPITAL = re.compile(rb"[A-Z][\xcc-\xf4]")


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each text and ``end_id``, cut only where they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A null
    or empty text is one piece that holds ``end_id``.
    """
    content, end, step = read_file(tokenizer_file), np.uint32(end_id).tobytes(), 4 * capacity

    def tasks(batches):
        memory = word_memory(content)
        for part in text_slices(batches):
            # The tokenizer ignores case, but for its special tokens and for
            # marked capitals: it composes them first, and some have no composed
            # form while their small letters have one.
            texts = [(t if b"<" in t or not t.isascii() and _MARKED_CAPITAL.search(t) else t.lower()).split() for t in part.texts()]
            make_room(memory)
            rows = []
            for doc, words in zip(part.doc_ids.tolist(), texts):
                ids = b"".join(map(memory.__getitem__, words)) + end
                rows += [(doc, k, k * capacity, len(cut) // 4, cut) for k, at in enumerate(range(0, len(ids), step)) if (cut := ids[at : at + step])]
            columns = zip(*rows)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids"])

    return with_missing_ids(documents(docs).mapInArrow(tasks, "doc_id long, piece int, start long, length long, ids binary"))


class _Complements:
    """Which lengths add up to a gap, by the lengths still available.

    The index of pair sums is built once. Lengths only run out, so an entry
    can be outdated but never missing; it is struck out when a search fails.
    """

    def __init__(self, counts: np.ndarray):
        there = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(there, there)[: len(counts)] > 0
        self.triples = np.convolve(self.pairs.astype(np.int64), there)[: len(counts)] > 0

    def fill(self, gap: int, left: np.ndarray) -> list[int]:
        """One to three lengths that sum to ``gap``, the smallest as large as possible; [] if there are none."""
        if left[gap] > 0:
            return [gap]
        if self.pairs[gap]:
            if pair := self._pair(gap, left, 1):
                return pair
            self.pairs[gap] = False
        if self.triples[gap]:
            small = np.arange(gap // 3, 0, -1)
            small = small[(left[small] > 0) & self.pairs[gap - small]]
            for a in small.tolist():
                left[a] -= 1
                pair = self._pair(gap - a, left, a)
                left[a] += 1
                if pair:
                    return [a, *pair]
            self.triples[gap] = False
        return []

    @staticmethod
    def _pair(total: int, left: np.ndarray, least: int) -> list[int]:
        a = np.arange(total // 2, least - 1, -1)
        ok = np.flatnonzero((left[a] > 0) & (left[total - a] > (a * 2 == total)))
        return [int(a[ok[0]]), total - int(a[ok[0]])] if len(ok) else []


def plan(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Contents of the sequences as (pieces by length, number of such sequences)."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    sums, patterns = _Complements(left), []
    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            inside, gap = Counter({longest: 1}), capacity - longest
            left[longest] -= 1
            while gap:
                found = sums.fill(gap, left)
                if not found:
                    fitting = np.flatnonzero(left[1 : gap + 1] > 0)
                    if not len(fitting):
                        break
                    found = [int(fitting[-1]) + 1]
                for length in found:
                    inside[length] += 1
                    left[length] -= 1
                    gap -= length
            more = min(int(left[length]) // n for length, n in inside.items())
            for length, n in inside.items():
                left[length] -= more * n
            patterns.append((dict(inside), more + 1))
    return patterns


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (``doc_id``, ``piece``, ``length`` and any other columns) with ``sequence_id`` and ``offset``.

    Lengths are 1 to ``capacity``. The pieces of a sequence follow one another
    from offset 0 without gaps.
    """
    pieces = reliable_checkpoint(pieces)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    lengths = sorted(counts)
    at = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist()))
    places, sequence = [], 0
    for inside, times in plan(counts, capacity):
        offset = 0
        for length, n in sorted(inside.items(), reverse=True):
            places.append((at[length], n, sequence, offset, length))
            at[length] += n * times
            offset += n * length
        sequence += times
    first, each, base, offset, length = np.array(sorted(places), np.int64).reshape(-1, 5).T

    def tasks(batches):
        for batch in batches:
            rank = batch.column(batch.schema.get_field_index("_rank")).to_numpy() - 1
            k = np.searchsorted(first, rank, "right") - 1
            nth = rank - first[k]
            yield pa.record_batch(
                [*batch.columns, pa.array(base[k] + nth // each[k]), pa.array(offset[k] + nth % each[k] * length[k])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    ranked = global_rank(pieces, [F.col("length").asc(), F.col("doc_id").asc(), F.col("piece").asc()])
    schema = StructType([*ranked.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(tasks, schema).select(*pieces.columns, "sequence_id", "offset")
