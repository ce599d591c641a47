"""Document fingerprints from content-defined chunks.

A gear hash rolls over the bytes of a text and cuts it where the hash has
certain bits zero, so the cuts depend on nearby content only and find each
other again after an insertion or deletion. Cutting is normalised: below the
usual chunk length more bits must be zero, above it fewer, which keeps chunk
lengths close together. The fingerprint is the set of chunk digests with the
chunks' lengths; how much of one text another contains is the summed length
of the chunks they share.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import hash_spans, mix, text_slices
from staylens.llm.rows import documents, with_missing_ids

# Shortest, usual and longest chunk in bytes. The gear hash sees 32 bytes, no more than the shortest chunk.
SHORTEST, USUAL, LONGEST = 32, 64, 256
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
_HEX = 12  # hexadecimal digits of a chunk: ten of its digest, two of its length less one


def _gear_hash(data: np.ndarray) -> np.ndarray:
    """hash[i] = sum of gear[data[i - j]] << j over j < 32, by doubling the span."""
    value = _GEAR[data]
    for span in (1, 2, 4, 8, 16):
        if len(value) > span:
            longer = value.copy()
            longer[span:] += value[:-span] << np.uint32(span)
            value = longer
    return value


def _cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all chunks, and the number of chunks of each text."""
    value = _gear_hash(data)
    loose = np.flatnonzero((value & LOOSE) == 0)
    strict = loose[(value[loose] & STRICT) == 0].tolist()
    loose = loose.tolist()
    ends: list[int] = []
    counts = []
    n_strict, n_loose = len(strict), len(loose)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(ends)
        while end - start > SHORTEST:
            usual = start + USUAL
            k = bisect_left(strict, start + SHORTEST - 1)
            if k < n_strict and strict[k] < usual and strict[k] < end:
                start = strict[k] + 1
            else:
                k = bisect_left(loose, usual)
                cut = min(end, start + LONGEST)
                start = min(loose[k] + 1, cut) if k < n_loose else cut
            ends.append(start)
        if start < end:
            ends.append(end)
        counts.append(len(ends) - before)
    return np.array(ends, np.int64), np.array(counts, np.int64)


def chunk_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each text the sorted set of its chunks, each as digest * 256 + length - 1."""
    ends, counts = _cuts(data, offsets)
    if not len(ends):
        return [np.zeros(0, np.uint64)] * len(counts)
    starts = np.concatenate([[0], ends[:-1]])
    chunks = (hash_spans(data, starts, ends) >> np.uint64(24) << np.uint64(8)) | (ends - starts - 1).astype(np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((chunks, text))
    chunks, text = chunks[order], text[order]
    new = np.ones(len(chunks), bool)
    new[1:] = (chunks[1:] != chunks[:-1]) | (text[1:] != text[:-1])
    return np.split(chunks[new], np.cumsum(np.bincount(text[new], minlength=len(counts)))[:-1])


def to_string(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _HEX // 2 :].tobytes().hex()


def _length(chunks: np.ndarray) -> int:
    return int((chunks & np.uint64(255)).sum()) + len(chunks)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shorter text's chunks, by length, that the other has; two empty texts are alike."""
    shorter = min(_length(a), _length(b))
    if not shorter:
        return float(len(a) == len(b))
    return _length(np.intersect1d(a, b, assume_unique=True)) / shorter


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal; empty for a null or empty text)."""

    def tasks(batches):
        for part in text_slices(batches):
            found = [to_string(c) for c in chunk_sets(part.data, part.offsets)]
            yield pa.record_batch({"doc_id": pa.array(part.doc_ids), "fingerprint": pa.array(found, pa.string())})

    return with_missing_ids(documents(docs).mapInArrow(tasks, "doc_id long, fingerprint string"))


def _in_descending_ranges(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in ``parts`` ranges of descending id, each followed by the first document of the next range.

    Only ids are read to find the ranges. The last range is followed by the
    very first document. Rows with the same id follow each other by text.
    """
    spark = docs.sparkSession
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    splits = [float("-inf"), *sorted({*cuts, 0.0}), float("inf")]
    by_range = Bucketizer(splits=splits, inputCol="_at", outputCol="_range")
    ranged = by_range.transform(docs.withColumn("_at", F.col("doc_id").cast("double"))).drop("_at")
    ranged = ranged.withColumn("_range", F.col("_range").cast("int"))
    tops = [tuple(r) for r in ranged.groupBy("_range").agg(F.max("doc_id")).orderBy("_range").collect()]
    follows = [(tops[i - 1][1], tops[i][0]) for i in range(len(tops))]
    lent = spark.createDataFrame(follows, "_lent long, _to int")
    lent = ranged.join(F.broadcast(lent), F.col("doc_id") == F.col("_lent"))
    lent = lent.groupBy("doc_id", F.col("_to").alias("_range")).agg(F.min("text").alias("text"))
    rows = ranged.withColumn("_follows", F.lit(False)).unionByName(lent.withColumn("_follows", F.lit(True)))
    return rows.repartitionById(len(splits) - 1, F.col("_range")).sortWithinPartitions("_follows", F.desc("doc_id"), "text")


EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How fingerprints hold when half of a text is replaced.

    The last half of each text gives way to the start of the next document
    (by descending id; the first follows the last). ``near_edited`` tells how
    much the fingerprints of text and edited text share, ``near_next`` the same
    for the next document. The edited text comes as ``edited``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def tasks(batches):
        last = None
        for part in text_slices(batches):
            texts, own = [t.decode() for t in part.texts()], chunk_sets(part.data, part.offsets)
            ids = part.doc_ids.tolist()
            if last:
                ids, texts, own = [last[0], *ids], [last[1], *texts], [last[2], *own]
            last = ids[-1], texts[-1], own[-1]
            half = [len(t) // 2 for t in texts]
            edited = [t[: len(t) - n] + after[:n] for t, n, after in zip(texts, half, texts[1:])]
            raw = [t.encode() for t in edited]
            new = chunk_sets(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])) if raw else []
            yield pa.record_batch([
                pa.array(ids[:-1], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()), pa.array(edited, pa.string()),
                pa.array(map(to_string, own[:-1]), pa.string()), pa.array(map(to_string, new), pa.string()),
                pa.array(map(containment, own, new), pa.float64()), pa.array(map(containment, own, own[1:]), pa.float64()),
            ], EDIT_NAMES)

    ranges = _in_descending_ranges(documents(docs), parts)
    return with_missing_ids(ranges.select("doc_id", "text").mapInArrow(tasks, EDIT_SCHEMA))


EDIT_NAMES = [column.split()[0] for column in EDIT_SCHEMA.split(", ")]
