"""Phrases whose words stand together more often than those words alone explain.

Only the longest window is counted at each word: the word and those after it
in the same piece of text, padded where the piece ends. Every shorter phrase
starts some window, so ROLLUP over the window's columns, summing over its last
words first, gives the counts of all lengths from one table.

A phrase cannot occur more often than any shorter run of words in it. So windows
also end where a run of words is too rare for any phrase in question. Which
runs are frequent is told by bitmaps of their hashes, of the same size for any
corpus: where hashes meet, a window is longer than it need be, and no count
changes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.buffers import TextSlice, hash_spans, mix, text_slices
from staylens.plans.session import reliable_checkpoint

UNKNOWN_LANGUAGE = "und"
_CELLS = 1 << 26  # bits of a bitmap of frequent runs
_HASH = np.uint64((1 << 48) - 1)
_BITMAP_BITS = 32_768  # of one value of Spark's bitmap functions
_SLICE_BYTES = 4 << 20
_PARTS = 64

_SPACES, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_KIND = np.zeros(256, np.uint8)
_KIND[list(_SPACES)], _KIND[list(_BREAKS)] = 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class _Words:
    """The words of a slice of texts, and whether each stands in one piece with the next."""

    def __init__(self, part: TextSlice):
        self.data = _LOWER[part.data]
        kind = _KIND[self.data]
        inside, edge = kind == 0, np.zeros(len(kind) + 1, bool)
        edge[part.offsets] = True
        self.starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
        self.ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
        self.row = np.searchsorted(part.offsets, self.starts, "right") - 1
        piece = np.cumsum(kind == 2)[self.starts] if len(self.starts) else self.starts
        self.joined = np.zeros(len(self.starts), bool)
        self.joined[:-1] = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        self.languages = part.rows.column("lang").dictionary_encode()

    def frequent_runs(self, bitmaps: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Where runs of 2, 3, ... words start that are frequent by a bitmap each, and what may come next.

        That is, where runs one word longer start whose own parts are all
        frequent, and the hashes of these runs.
        """
        salt = np.array([zlib.crc32(x.encode()) for x in self.languages.dictionary.to_pylist()], np.uint64)
        words = hash_spans(self.data, self.starts, self.ends)
        run = words + salt[self.languages.indices.to_numpy()[self.row]]
        frequent, possible = [], self.joined
        for length in range(2, len(bitmaps) + 3):
            run = mix(run + mix(np.roll(words, 1 - length)))
            if length < len(bitmaps) + 2:
                cell = (run & np.uint64(_CELLS - 1)).astype(np.int64)
                found = (bitmaps[length - 2][cell >> 3] >> (cell & 7).astype(np.uint8)) & 1
                frequent.append(possible & found.astype(bool))
                possible = frequent[-1] & np.roll(frequent[-1], -1)
        return frequent, possible, run & _HASH

    def texts(self) -> pa.DictionaryArray:
        """The words themselves, each different one once."""
        inside = np.zeros(len(self.data) + 1, np.int8)
        np.add.at(inside, self.starts, 1)
        np.add.at(inside, self.ends, -1)
        letters = self.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        words = pa.LargeStringArray.from_buffers(len(self.starts), pa.py_buffer(offsets), pa.py_buffer(letters))
        return words.dictionary_encode()


def _frequent_runs(texts: DataFrame, min_count: int, shorter: list) -> np.ndarray:
    """A bit for each cell that a run of words with at least ``min_count`` occurrences falls into.

    The runs are one word longer than those of the last bitmap in ``shorter``.
    """

    def tasks(batches):
        for part in text_slices(batches, _SLICE_BYTES):
            _, possible, runs = _Words(part).frequent_runs([b.value for b in shorter])
            run, n = np.unique(runs[possible], return_counts=True)
            yield pa.record_batch({"run": run.view(np.int64), "n": n.astype(np.int64)})

    counts = texts.mapInArrow(tasks, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    cell = F.col("run").bitwiseAND(_CELLS - 1) + 1
    blocks = counts.where(F.col("n") >= min_count).groupBy(F.bitmap_bucket_number(cell).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")
    )
    bitmap = np.zeros((_CELLS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in blocks.collect():
        bitmap[row.block - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def phrase_counts(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` for each phrase of up to ``longest`` words with ``min_count`` occurrences.

    The empty phrase has the number of all words. Texts are in lower case (A to
    Z only). Phrases lie within the pieces between ``. , ; : ! ?`` and line ends.
    """
    texts = docs.select(
        F.lit(0).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
    )
    bitmaps: list = []
    for _ in range(2, longest):
        bitmaps.append(docs.sparkSession.sparkContext.broadcast(_frequent_runs(texts, min_count, bitmaps)))
    columns = [f"word{i}" for i in range(longest)]

    def tasks(batches):
        for part in text_slices(batches, _SLICE_BYTES):
            words = _Words(part)
            if not len(words.starts):
                continue
            frequent, possible, _ = words.frequent_runs([b.value for b in bitmaps])
            texts, window = words.texts(), {"lang": words.languages.indices.take(pa.array(words.row))}
            lead = texts.indices.to_numpy()
            for i, (column, reaches) in enumerate(zip(columns, [True, *frequent, possible])):
                window[column] = np.where(reaches, np.roll(lead, -i), -1)
            counts = pa.table(window).group_by(["lang", *columns], use_threads=False).aggregate([([], "count_all")])
            shown = pa.concat_arrays([texts.dictionary.cast(pa.string()), pa.array([""])])
            found = {"lang": words.languages.dictionary.take(counts["lang"].combine_chunks())}
            for column in columns:
                index = counts[column].to_numpy()
                found[column] = shown.take(pa.array(np.where(index < 0, len(shown) - 1, index)))
            yield pa.record_batch({**found, "n": counts["count_all"].combine_chunks()})

    schema = ", ".join(["lang string", *[f"{c} string" for c in columns], "n long"])
    windows = texts.mapInArrow(tasks, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    phrase = F.concat_ws(" ", *columns)  # ends in a space where the window was padded
    return (
        windows.rollup("lang", *columns).agg(F.sum("n").alias("n"))
        .select("lang", phrase.alias("phrase"), "n")
        .where(F.col("lang").isNotNull() & ~F.col("phrase").endswith(" "))
        .where((F.col("n") >= min_count) | (F.col("phrase") == ""))
    )


def collocations(
    docs: DataFrame, min_count: int = 30, longest: int = 4, within_percent: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    ``docs`` has ``text`` and ``lang``; a missing language is ``und``, a missing
    text empty. A phrase of 2 to ``longest`` words with ``a`` >= ``min_count``
    occurrences is cut in two where that gives the lowest score ``2000000 a /
    (l + r)``, rounded down, ``l`` and ``r`` being the occurrences of the parts;
    the earliest such cut counts. Phrases go that mostly (``within_percent``)
    occur inside one longer phrase. ``n`` is the number of all words of the
    language. Languages without such phrases have no rows.
    """
    counts = reliable_checkpoint(phrase_counts(docs, min_count, longest))
    words = F.split("phrase", " ")
    candidates = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    part = F.expr("transform(sequence(1, size(words) - 1), k -> struct(k,"
                  " array_join(slice(words, 1, k), ' ') AS first, array_join(slice(words, k + 1, size(words)), ' ') AS rest))")
    lefts, rights = (counts.select("lang", F.col("phrase").alias(p), F.col("n").alias(n)) for p, n in (("first", "l"), ("rest", "r")))
    score = F.expr("(CAST(a AS DECIMAL(19)) * 2000000) div (CAST(l AS DECIMAL(19)) + r)")
    scored = (
        candidates.select("lang", "phrase", "a", F.inline(part)).join(lefts, ["lang", "first"]).join(rights, ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m ->"
                   " transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    longer = (
        candidates.where(F.size("words") > 2).select("lang", "a", F.explode(inner).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    covered = F.expr(f"CAST(longer AS DECIMAL(19)) * 100 >= CAST(a AS DECIMAL(19)) * {within_percent}")
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    # Each part of a language ranks its own phrases first, so that few are left to rank together.
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    by_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))).orderBy(*best)
    first = kept.withColumn("rank", F.row_number().over(by_part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    total = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score")
    )
