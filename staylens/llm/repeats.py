"""Passages that repeat across documents, found by a depth-limited radix sort.

Two suffixes share a passage of ``threshold`` bytes exactly if they agree on
their first ``threshold`` bytes, so suffixes are ordered to that depth only
and equal groups are the repeated windows. The most significant digits do
most of the work, and a suffix leaves the sort as soon as its group lies in
one document:

1. The first digit of a window is its least hash of ``GRAM`` bytes. It depends
   on the window's content alone, and neighbouring windows mostly share it, so
   whole runs of windows are dealt out by it at the cost of one small row.
2. The next digit is a hash of the run's bytes. Runs equal in it hold the same
   windows: the copies in documents with larger ids are repeats. Tasks settle
   what they can before the shuffle, so a passage that a third of all documents
   share arrives once per task.
3. Only where one first digit has different runs, at the ends of passages and at
   edits, do the windows' own bytes decide, eight at a time.

Of texts only what the last step asks for is sent; the rest are hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import TextSlice, expand, forget_kept, hash_spans, mix, ranges, split_by, squeeze, text_slices
from staylens.llm.rows import NO_ID, documents, free_name, with_missing_ids
from staylens.plans.session import reliable_checkpoint

GRAM = 20
_HELD_RUNS = 1_000_000
_BUCKET_BYTES = 64 << 20  # of text that one task reads together
_SORTED_WINDOWS = 1 << 19  # sorted at once, or as many as share a first digit
_U = np.uint64
_RUN = (np.uint32, np.uint64, np.int64, np.uint32, np.uint32)  # first digit, second digit, document, start, windows
_ASKED = (np.uint32, np.int64, np.uint32, np.uint32)  # first digit, document, start, windows
_SPAN = (np.int64, np.uint32, np.uint32)  # document, start, length


def _document_buckets(ids: np.ndarray, buckets: int) -> np.ndarray:
    """``pmod(xxhash64(doc_id), buckets)`` as Spark computes it."""
    turn = lambda x, n: (x << _U(n)) | (x >> _U(64 - n))
    one, two, three = _U(0x9E3779B185EBCA87), _U(0xC2B2AE3D27D4EB4F), _U(0x165667B19E3779F9)
    four, five = _U(0x85EBCA77C2B2AE63), _U(0x27D4EB2F165667C5)
    value = (five + _U(42 + 8)) ^ (turn(ids.astype(np.int64).view(np.uint64) * two, 31) * one)
    value = turn(value, 27) * one + four
    value = (value ^ (value >> _U(33))) * two
    value = (value ^ (value >> _U(29))) * three
    return (value ^ (value >> _U(32))).view(np.int64) % buckets


def _runs(part: TextSlice, threshold: int) -> list[np.ndarray]:
    """All windows of a slice as runs that share their first digit."""
    data, offsets, n = part.data, part.offsets, len(part.data)
    low, high = offsets[:-1], offsets[1:] - threshold + 1
    fits = high > low
    if not fits.any():
        return [np.zeros(0, kind) for kind in _RUN]
    gram = min(GRAM, threshold)
    padded = np.append(data, np.zeros(GRAM, np.uint8))
    word = lambda at: np.ndarray(n, "<u8", padded, at, (1,))
    value = word(0) * _U(0x9E3779B97F4A7C15) + word(max(0, min(8, gram - 8))) * _U(0xC2B2AE3D27D4EB4F) + word(max(0, gram - 8)) * _U(0x165667B19E3779F9)
    least = (mix(value) >> _U(32)).astype(np.uint32)
    width, span = threshold - gram + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    least = least[: n - threshold + 1]
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = least[1:] != least[:-1]
    new[low[fits]] = new[high[fits]] = True
    cuts = np.flatnonzero(new)
    start, end = cuts[:-1], cuts[1:]
    document = np.searchsorted(offsets, start, "right") - 1
    inside = start < high[document]
    start, end, document = start[inside], end[inside], document[inside]
    content = hash_spans(data, start, end + threshold - 1) >> _U(8)
    return [least[start], content, part.doc_ids[document].astype(np.int64), (start - offsets[document]).astype(np.uint32), (end - start).astype(np.uint32)]


def _settle(runs: list[np.ndarray], threshold: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Runs of the first document that holds each content; and spans of all others, which are repeats."""
    digit, content, document, start, windows = runs
    order = np.lexsort((document, content))
    digit, content, document, start, windows = (c[order] for c in runs)
    new = np.ones(len(content), bool)
    new[1:] = (content[1:] != content[:-1]) | (digit[1:] != digit[:-1])
    first = document[np.flatnonzero(new)][np.cumsum(new) - 1] if len(new) else document
    repeat = document > first
    spans = [document[repeat], start[repeat], windows[repeat] + np.uint32(threshold - 1)]
    return [c[~repeat] for c in (digit, content, document, start, windows)], spans


def _by_digit(digit: np.ndarray, windows: np.ndarray) -> list[np.ndarray]:
    """Indexes of the runs in parts that are small and never separate runs with the same first digit."""
    order = np.argsort(digit, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(digit[order]) != 0))
    before = np.cumsum(windows[order], dtype=np.int64) - windows[order]
    part = before[starts] // _SORTED_WINDOWS
    return np.split(order, starts[1:][part[1:] != part[:-1]])


def _joined(blobs: Iterator[bytes], kinds: tuple) -> list[np.ndarray]:
    parts = [expand(b, *kinds) for b in blobs if b]
    return [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, k) for k in kinds]


def _dealt(columns: list[np.ndarray], to: np.ndarray) -> dict[int, bytes]:
    order, found = split_by(to)
    return {k: squeeze(*(c[order[a:b]] for c in columns)) for k, a, b in found}


def _repeated_windows(text: np.ndarray, at: np.ndarray, document: np.ndarray, threshold: int) -> np.ndarray:
    """Which windows, starting ``at`` in ``text``, equal one of a document with a smaller id."""
    text = np.append(text, np.zeros(8, np.uint8))
    word = np.ndarray(len(text) - 7, "<u8", text, 0, (1,))
    left, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for digit in [*range(0, threshold - 8, 8), max(0, threshold - 8)]:
        value = word[at[left] + digit]
        if threshold < 8:
            value = value & _U((1 << 8 * threshold) - 1)
        order = np.lexsort((document[left], value, group))
        left, group, value = left[order], group[order], value[order]
        new = np.ones(len(left), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        starts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        ends = np.append(starts[1:], len(left)) - 1
        shared = (document[left[starts]] != document[left[ends]])[group] if len(left) else new
        left, group = left[shared], group[shared]
    repeated = np.zeros(len(at), bool)
    if len(left):
        firsts = document[left[np.append(0, np.flatnonzero(np.diff(group)) + 1)]]
        repeated[left] = document[left] > firsts[np.unique(group, return_inverse=True)[1]]
    return repeated


def _rows_of(part: TextSlice, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, row) of each ``document[i]`` and the rows of the slice that have its id, one as a rule."""
    by_id = np.argsort(part.doc_ids, kind="stable")
    ids = part.doc_ids[by_id]
    low, high = np.searchsorted(ids, document), np.searchsorted(ids, document, "right")
    return np.repeat(np.arange(len(document)), high - low), by_id[ranges(low, high - low)]


def _by_bucket(docs: DataFrame, name: str, buckets: int) -> DataFrame:
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.withColumn(name, F.pmod(F.xxhash64(ids), F.lit(buckets)).cast("int"))


def _bucket_count(docs: DataFrame) -> int:
    """Enough buckets for the corpus that the texts of one fit into a task; two for each shuffle partition at least."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // _BUCKET_BYTES + 1)


def _found_spans(docs: DataFrame, threshold: int, buckets: int) -> DataFrame:
    """The repeated spans of each bucket's documents as squeezed columns."""
    shards, docs = buckets, documents(docs)

    def shard_of(digit: np.ndarray) -> np.ndarray:
        return (mix(digit.astype(np.uint64)) % _U(shards)).astype(np.int64)

    def deal(batches):
        forget_kept()
        held, size = [], 0

        def send():
            runs, spans = _settle([np.concatenate(c) for c in zip(*held)], threshold)
            open_ = _dealt(runs, shard_of(runs[0]))
            done = _dealt(spans, _document_buckets(spans[0], buckets))
            rows = [(k, v, None, None) for k, v in open_.items()] + [(k % shards, None, k, v) for k, v in done.items()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.int32(), pa.binary()))], ["shard", "runs", "bucket", "spans"])

        for part in text_slices(batches):
            found = _runs(part, threshold)
            size += len(found[0])
            if len(found[0]):
                held.append(found)
            if size > _HELD_RUNS:
                yield send()
                held.clear()
                size = 0
        if held:
            yield send()

    def compare(batches):
        runs = []
        for batch in batches:
            done = batch.filter(batch["spans"].is_valid())
            if len(done):
                yield pa.record_batch([done["bucket"], done["spans"], pa.nulls(len(done), pa.binary())], ["_bucket", "spans", "asked"])
            runs += [v for v in batch["runs"].to_pylist() if v]
        open_, spans = _settle(_joined(runs, _RUN), threshold)
        digit, content, document, start, windows = (c[np.lexsort((open_[1], open_[0]))] for c in open_)
        new = np.append(True, digit[1:] != digit[:-1])[: len(digit)]
        group, at = np.cumsum(new) - 1, np.flatnonzero(new)
        varied = np.zeros(len(at), bool)
        if len(at):
            varied = np.minimum.reduceat(document, at) != np.maximum.reduceat(document, at)
        asking = varied[group]
        asked = [c[asking] for c in (digit, document, start, windows)]
        found, wanted = _dealt(spans, _document_buckets(spans[0], buckets)), _dealt(asked, _document_buckets(asked[1], buckets))
        keys = sorted({*found, *wanted})
        yield pa.record_batch(
            [pa.array(keys, pa.int32()), pa.array([found.get(k) for k in keys], pa.binary()), pa.array([wanted.get(k) for k in keys], pa.binary())],
            ["_bucket", "spans", "asked"],
        )

    def read(own: pa.Table, asked: pa.Table) -> pa.Table:
        """The bytes of the runs that are asked for."""
        columns = _joined(asked["asked"].to_pylist(), _ASKED)
        digit, document, start, windows = columns
        rows: list[tuple] = []
        for part in text_slices(own.to_batches(), 1 << 62):
            here, row = _rows_of(part, document)
            inside = part.offsets[row] + start[here] + windows[here] + threshold - 1 <= part.offsets[row + 1]
            here, row = here[inside], row[inside]
            mine, begin = [c[here] for c in columns], part.offsets[row] + start[here]
            order, found = split_by(shard_of(digit[here]))
            for k, a, b in found:
                some = order[a:b]
                size = mine[3][some].astype(np.int64) + threshold - 1
                text = part.data[ranges(begin[some], size)].tobytes()
                rows.append((k, squeeze(*(c[some] for c in mine)), len(text), pa.compress(text, "zstd", asbytes=True)))
        found = list(zip(*rows)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(found, (pa.int32(), pa.binary(), pa.int64(), pa.binary()))], ["shard", "runs", "size", "bytes"])

    def sort(batches):
        rows = [r for b in batches for r in zip(*(b[c].to_pylist() for c in ("runs", "size", "bytes")))]
        if not rows:
            return
        digit, document, start, windows = _joined((r[0] for r in rows), _ASKED)
        text = np.frombuffer(b"".join(pa.decompress(v, n, "zstd", asbytes=True) for _, n, v in rows), np.uint8)
        size = windows.astype(np.int64) + threshold - 1
        place = np.cumsum(size) - size
        spans = [np.zeros((0, 3), np.int64)]
        for some in _by_digit(digit, windows):
            own, count = text[ranges(place[some], size[some])], windows[some].astype(np.int64)
            begin = np.cumsum(size[some]) - size[some]
            run, at = np.repeat(np.arange(len(some)), count), ranges(begin, count)
            hit = np.flatnonzero(_repeated_windows(own, at, document[some][run], threshold))
            if not len(hit):
                continue
            # Neighbouring windows of a run make one span.
            new = np.append(True, (np.diff(hit) != 1) | (np.diff(run[hit]) != 0))
            first, last = hit[new], hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)]
            of = some[run[first]]
            spans.append(np.stack([document[of], start[of] + at[first] - begin[run[first]], last - first + threshold], axis=1))
        found = [c.astype(kind) for c, kind in zip(np.concatenate(spans).T, _SPAN)]
        dealt = _dealt(found, _document_buckets(found[0], buckets))
        yield pa.record_batch([pa.array(list(dealt), pa.int32()), pa.array(list(dealt.values()), pa.binary())], ["_bucket", "spans"])

    by_digit = docs.mapInArrow(deal, "shard int, runs binary, bucket int, spans binary")
    compared = reliable_checkpoint(
        by_digit.repartitionById(shards, F.col("shard")).mapInArrow(compare, "_bucket int, spans binary, asked binary")
    )
    asked = compared.where("asked IS NOT NULL").select("_bucket", "asked")
    runs = _by_bucket(docs, "_bucket", buckets).groupBy("_bucket").cogroup(asked.groupBy("_bucket")).applyInArrow(
        read, "shard int, runs binary, size long, bytes binary"
    )
    sorted_ = runs.repartitionById(shards, F.col("shard")).mapInArrow(sort, "_bucket int, spans binary")
    return compared.where("spans IS NOT NULL").select("_bucket", "spans").unionByName(sorted_)


def _cover(part: TextSlice, spans: list[np.ndarray]) -> np.ndarray:
    """True for every byte of the slice that a span covers; none where different texts share an id."""
    document, start, length = spans
    ids, times = np.unique(part.doc_ids, return_counts=True)
    unlike = [d for d in ids[times > 1] if len({part.text(k) for k in np.flatnonzero(part.doc_ids == d)}) > 1]
    i, row = _rows_of(part, document)
    known = ~np.isin(document[i], unlike)
    i, row = i[known], row[known]
    covered = np.zeros(len(part.data), bool)
    for a, n in zip((part.offsets[row] + start[i]).tolist(), length[i].tolist()):
        covered[a : a + n] = True
    return covered


def repeated_passages(docs: DataFrame, threshold: int = 50) -> DataFrame:
    """What is left of each text without passages that documents with smaller ids hold too.

    A byte is removed if it lies in a string of ``threshold`` bytes that also
    starts in a document with a smaller id; all texts are judged as given.
    Returns ``doc_id``, ``n_bytes``, ``spans`` (start and end of each maximal
    removed run, in bytes) and ``kept`` (the remaining bytes). Null texts are
    empty; repeats within one document stay. Copies of a row get equal results;
    different texts that share an id stay whole.
    """
    buckets = _bucket_count(docs)
    spans = _found_spans(docs, threshold, buckets)

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        for part in text_slices(own.combine_chunks().to_batches(), 1 << 62):
            covered = _cover(part, _joined(found["spans"].to_pylist(), _SPAN))
            for doc, a, b in zip(part.doc_ids.tolist(), part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
                edge = np.flatnonzero(np.diff(np.concatenate([[False], covered[a:b], [False]]).astype(np.int8))).reshape(-1, 2)
                rows.append((doc, b - a, edge.tolist(), part.data[a:b][~covered[a:b]].tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "n_bytes", "spans", "kept"])

    texts = _by_bucket(documents(docs), "_bucket", buckets)
    found = texts.groupBy("_bucket").cogroup(spans.groupBy("_bucket")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<array<long>>, kept binary"
    )
    return with_missing_ids(found)


def without_repeats(docs: DataFrame, threshold: int = 100) -> DataFrame:
    """``docs`` with all their columns, repeated passages taken out of ``text``.

    Only whole characters are removed. Documents of which nothing but white
    space is left are dropped.
    """
    buckets = _bucket_count(docs)
    spans, names, bucket = _found_spans(docs, threshold, buckets), docs.columns, free_name(docs, "_bucket")

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        own = own.combine_chunks()
        kept = []
        for part in text_slices(own.to_batches(), 1 << 62):
            covered = _cover(part, _joined(found["spans"].to_pylist(), _SPAN))
            # A character goes only if all its bytes do.
            opens = np.flatnonzero((part.data & 0xC0) != 0x80)
            if len(opens):
                whole = np.logical_and.reduceat(covered, opens)
                covered = np.repeat(whole, np.diff(np.append(opens, len(part.data))))
            kept += [part.data[a:b][~covered[a:b]].tobytes().decode() for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())]
        own = own.select(names)
        own = own.set_column(names.index("text"), "text", pa.array(kept, own.schema.field("text").type))
        return own.filter(pa.array([not t.isspace() and t != "" for t in kept], pa.bool_()))

    texts = _by_bucket(docs, bucket, buckets)
    return texts.groupBy(bucket).cogroup(spans.groupBy("_bucket")).applyInArrow(cut, docs.schema)
