"""Which tokens of two tokenizers stand for the same bytes.

Every token covers some bytes of its text. Where tokens of both tokenizers
end at the same byte, the text falls into groups that either tokenizer can
express; within a group, tokens that share a byte are linked. How often two
token ids are linked in the whole corpus tells which id of one vocabulary best
translates an id of the other.

Tasks work on Arrow lists of token ids: the lists are flattened beside their
parents' indices, lengths add up to end positions within each document, and a
full outer hash join on these positions finds the common ends. Each task
counts its pairs of ids; Spark adds the counts up. They come back to the
documents by a table of frequent pairs, which is small by construction, and
by a join for all others.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.bpe import byte_characters, read_file
from staylens.llm.buffers import expand, kept_between_tasks, squeeze, text_slices
from staylens.llm.rows import documents, with_missing_ids
from staylens.llm.segments import REMEMBERED, SPLIT_PATTERN, spaced_segments
from staylens.plans.session import reliable_checkpoint

FREQUENT_PAIRS = 1 << 20  # most pairs that are sent to every task
_BLOCK = 200_000  # segments aligned at once
_END_BITS, _PAIR_BITS = 32, 40

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
_COUNTED = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
    "groups_sha256 string, rest array<struct<pair:long,times:long>>"
)


class _Side:
    """One tokenizer's vocabulary as bytes and decimal ids, and the tokens of the segments seen so far."""

    def __init__(self, tokens: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.tokens, self.encode = tokens, encode
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.numbers = pa.array(map(str, range(len(tokens))), pa.string())
        self.ids, self.ends = array("i"), array("q", [0, 0])

    def learn(self, segments: list[str]) -> list[list[int]]:
        """Add the tokens of these segments."""
        found = self.encode(segments)
        self.ids.extend(chain.from_iterable(found))
        ends = np.fromiter(map(len, found), np.int64, len(found)).cumsum() + self.ends[-1]
        self.ends.frombytes(ends.tobytes())
        return found

    def forget(self, number: int) -> None:
        """Drop all segments from this number on."""
        del self.ids[self.ends[number] :], self.ends[number + 1 :]

    def lists(self) -> pa.LargeListArray:
        return pa.LargeListArray.from_arrays(pa.array(np.array(self.ends)), pa.array(np.array(self.ids)))


def _byte_level(content: bytes) -> _Side:
    """The tokenizer of a byte-level BPE file; strings of special tokens inside a text are plain text.

    Ids have to be in the order of the merges that make them, as in all files
    of this kind that were trained and not edited.
    """
    from tiktoken import Encoding

    spec, value = json.loads(content), {c: b for b, c in enumerate(byte_characters())}
    special, vocab = {t["content"] for t in spec["added_tokens"]}, spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary are not in the order of its merges")
    ranks = {bytes(map(value.__getitem__, t)): i for t, i in vocab.items() if t not in special}
    tokens = [b""] * (max(vocab.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encode = Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return _Side(tokens, lambda segments: [encode(" " + s) for s in segments])


def _pieces(content: bytes) -> _Side:
    """The tokenizer of a sentencepiece model, which puts a space before a text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    tokens = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]
    return _Side(tokens, lambda segments: model.encode(segments, num_threads=1))


class _Segments(dict):
    """The number of each segment known to both tokenizers; segments that do not keep their bytes have number 0."""

    def __init__(self, first: bytes, second: bytes):
        super().__init__()
        self.a, self.b = _byte_level(first), _pieces(second)

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure that all segments are known until the next call. A full memory first forgets its newer half."""
        if len(self) > REMEMBERED or len(self.a.ids) > 8 * REMEMBERED:
            half = len(self) // 2
            for segment in list(islice(self, half, None)):
                del self[segment]
            for side in (self.a, self.b):
                side.forget(half + 1)
        new, known = list(set(chain.from_iterable(texts)).difference(self)), len(self) + 1
        self.a.learn(new)
        found, tokens = self.b.learn(new), self.b.tokens.__getitem__
        self.update(zip(new, range(known, known + len(new))))
        if b"".join(map(tokens, chain.from_iterable(found))) != "".join([" " + s for s in new]).encode():
            self.update((s, 0) for s, ids in zip(new, found) if b"".join(map(tokens, ids)) != b" " + s.encode())


@kept_between_tasks
def _segments(first: bytes, second: bytes) -> _Segments:
    return _Segments(first, second)


def _by_end(tokens: pa.LargeListArray, side: _Side, name: str) -> pa.Table:
    """Ids of the tokens of each list by list and end position, which make one key."""
    ids, parent = tokens.flatten(), pc.list_parent_indices(tokens).to_numpy()
    total = np.concatenate([[0], np.cumsum(side.lengths[ids.to_numpy()])])
    end = total[1:] - total[tokens.offsets.to_numpy()[parent]]
    return pa.table({"end": (parent << _END_BITS) | end, name: ids})


def _joined(values: pa.Array, offsets: np.ndarray, by: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), by)


def _align(codes: np.ndarray, offsets: np.ndarray, known: _Segments) -> tuple[list[np.ndarray], list[str], np.ndarray]:
    """For texts made of ``codes[offsets[i]:offsets[i + 1]]``: four counts each, their groups, and all links.

    The counts are of A's tokens, B's tokens, groups and links. A link is the
    text's index and its pair of ids.
    """
    sides = []
    for side in (known.a, known.b):
        taken = side.lists().take(pa.array(codes))
        sides.append(pa.LargeListArray.from_arrays(taken.offsets.take(pa.array(offsets)), taken.values))
    tables = [_by_end(t, side, name) for t, side, name in zip(sides, (known.a, known.b), "ab")]
    ends = tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    has_a, has_b = (np.asarray(ends[c].is_valid()) for c in "ab")
    common, text = has_a & has_b, ends["end"].to_numpy() >> _END_BITS
    groups = np.bincount(text[common], minlength=len(offsets) - 1)
    written = []
    for table, side, name, has in zip(tables, (known.a, known.b), "ab", (has_a, has_b)):
        numbers = side.numbers.take(table[name].combine_chunks())
        written.append(_joined(numbers, np.concatenate([[0], np.cumsum(has)[common]]), ","))
    each = pc.binary_join_element_wise(*written, "|")
    shown = _joined(each, np.concatenate([[0], np.cumsum(groups)]), ";").to_pylist()
    # Between two ends, the tokens that end next on either side share the bytes.
    a, b = (pc.fill_null_backward(ends[c]).to_numpy().astype(np.int64) for c in "ab")
    links = (text << _PAIR_BITS) | (a * len(known.b.tokens) + b)
    counts = [t.value_lengths().to_numpy() for t in sides]
    return [*counts, groups, np.bincount(text, minlength=len(offsets) - 1)], shown, links


def _blocks(texts: list[list[str]]) -> list[list[list[str]]]:
    """The texts at once, or a lone long text in parts; tokens end wherever segments do."""
    if len(texts) > 1 or len(texts[0]) <= _BLOCK:
        return [texts]
    return [[texts[0][i : i + _BLOCK]] for i in range(0, len(texts[0]), _BLOCK)]


def _aligned_slice(part, known: _Segments) -> pa.RecordBatch:
    n = len(part.doc_ids)
    texts = [spaced_segments(t.decode()) if t else [] for t in part.texts()]
    for own in texts:
        if own:
            own[0] = own[0][0]
    totals, digests, pairs, lossy = np.zeros((4, n), np.int64), [None] * n, [[] for _ in range(n)], np.zeros(n, bool)
    for block in _blocks(texts):
        known.learn(block)
        codes = np.fromiter(map(known.__getitem__, chain.from_iterable(block)), np.int64)
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, block), np.int64, len(block)))])
        text = np.repeat(np.arange(len(block)), np.diff(offsets))
        lossy[text[codes == 0]] = True
        if lossy.any():
            keep = ~lossy[text]
            codes, offsets = codes[keep], np.concatenate([[0], np.cumsum(np.bincount(text[keep], minlength=len(block)))])
        if not len(codes):
            continue
        counts, shown, links = _align(codes, offsets, known)
        totals += counts
        for i, groups in enumerate(shown):
            if groups and digests[i]:
                digests[i].update(f";{groups}".encode())
            elif groups:
                digests[i] = hashlib.sha256(groups.encode())
        link, times = np.unique(links, return_counts=True)
        cuts = np.searchsorted(link, np.arange(len(block) + 1) << _PAIR_BITS)
        link = link & ((1 << _PAIR_BITS) - 1)
        for own, a, b in zip(pairs, cuts.tolist(), cuts[1:].tolist()):
            own.append((link[a:b], times[a:b]))
    totals[:, lossy] = 0
    packed = [
        squeeze(*map(np.concatenate, zip(*own))) if own and not lost else None for own, lost in zip(pairs, lossy.tolist())
    ]
    shas = ["" if lost or d is None else d.hexdigest() for d, lost in zip(digests, lossy.tolist())]
    columns = [pa.array(part.doc_ids), *map(pa.array, totals), pa.array(shas), pa.array(packed, pa.binary())]
    return pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])


def align_tokens(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """``doc_id``, counts of tokens, groups and links, ``groups_sha256``, and the linked ``pairs`` of every text.

    A is the byte-level BPE tokenizer of a JSON file, B the sentencepiece model;
    both read the text with a space before it. A pair is A's id times B's
    vocabulary size plus B's id; ``pairs`` holds each pair and how often it is
    linked in the text, squeezed. ``groups_sha256`` is the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts and texts whose bytes
    one tokenizer does not keep have no tokens: zeros and an empty digest.
    """
    first, second = read_file(byte_level_file), read_file(pieces_file)

    def tasks(batches):
        for part in text_slices(batches):
            yield _aligned_slice(part, _segments(first, second))

    return documents(docs).mapInArrow(tasks, _ALIGNED)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, how many links of the corpus have it."""

    def tasks(batches):
        for batch in batches:
            found = [expand(v, np.int64, np.int64) for v in batch.column("pairs").drop_null().to_pylist()]
            if found:
                pair, times = map(np.concatenate, zip(*found))
                counts = pa.table({"pair": pair, "n": times}).group_by("pair", use_threads=False).aggregate([("n", "sum")])
                yield from counts.rename_columns(["pair", "n"]).to_batches()

    return aligned.select("pairs").mapInArrow(tasks, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _most_frequent(pairs: DataFrame, most: int) -> pa.Table:
    """All pairs that occur at least 2**k times, for the least k at which they are no more than ``most``."""
    bits = F.length(F.bin("n"))
    sizes = dict(pairs.groupBy(bits.alias("bits")).count().collect())
    least, total = 64, 0
    while least > 0 and total + sizes.get(least - 1, 0) <= most:
        least -= 1
        total += sizes.get(least, 0)
    return pairs.where(bits >= least).toArrow().sort_by("pair")


def token_alignment(docs: DataFrame, byte_level_file: str, pieces_file: str, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers match in each text, and how usual its links are in the corpus.

    Besides the counts and the digest of :func:`align_tokens`: ``n_best``, the
    links whose pair is the most frequent one of its B id, ties included, and
    ``count_sum``, the corpus-wide counts of all links added up. Repeated rows
    count as often as they stand in the table.
    """
    aligned = reliable_checkpoint(align_tokens(docs, byte_level_file, pieces_file))
    width = len(_pieces(read_file(pieces_file)).tokens)
    counts = reliable_checkpoint(_pair_counts(aligned).withColumn("b", F.col("pair") % width))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    pairs = reliable_checkpoint(counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
    frequent = _most_frequent(pairs, frequent_pairs)
    sent = docs.sparkSession.sparkContext.broadcast(
        (frequent["pair"].to_numpy(), frequent["n"].to_numpy(), np.asarray(frequent["best"]).astype(bool))
    )

    def tasks(batches):
        known, n, best = sent.value
        for batch in batches:
            rows = []
            for row in batch.select(["row", "pairs"]).to_pylist():
                pair, times = expand(row["pairs"], np.int64, np.int64) if row["pairs"] else np.zeros((2, 0), np.int64)
                at = np.searchsorted(known, pair)
                there = at < len(known)
                there[there] = known[at[there]] == pair[there]
                own, at = times[there], at[there]
                rest = [{"pair": p, "times": t} for p, t in zip(pair[~there].tolist(), times[~there].tolist())]
                rows.append((int(own[best[at]].sum()), int((own * n[at]).sum()), rest))
            found = [pa.array(c) for c in zip(*rows)] if rows else [[], [], []]
            columns = [batch.column(c) for c in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
            kind = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
            yield pa.record_batch(
                [*columns, *found[:2], batch.column("groups_sha256"), pa.array([r[2] for r in rows], kind)],
                ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rest"],
            )

    # Documents without rare pairs get keys of their own, so that they do not meet in one partition.
    known = aligned.withColumn("row", F.monotonically_increasing_id()).mapInArrow(tasks, _COUNTED)
    rest = known.select("*", F.explode_outer("rest").alias("rare")).withColumn("pair", F.coalesce("rare.pair", -1 - F.col("row")))
    own = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    summed = rest.join(pairs, "pair", "left").groupBy("row").agg(
        *[F.first(c).alias(c) for c in [*own, "n_best", "count_sum"]],
        F.coalesce(F.sum(F.when(F.col("best"), F.col("rare.times"))), F.lit(0)).alias("rare_best"),
        F.coalesce(F.sum(F.col("rare.times") * F.col("n")), F.lit(0)).alias("rare_sum"),
    )
    result = summed.select(
        *own[:5], (F.col("n_best") + F.col("rare_best")).alias("n_best"), (F.col("count_sum") + F.col("rare_sum")).alias("count_sum"), own[5]
    )
    return with_missing_ids(result)
