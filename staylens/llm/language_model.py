"""A bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the bigrams: tasks add up their own texts first, then counts
meet by the hash of the first word and again by the hash of the second, which
gives the number of different words before each word. The model stays in the
shared folder as arrays sorted by hash, one pair of files per shard, and
workers that score texts map those files into memory instead of loading them;
its size follows the corpus. Only a handful of totals reaches the driver.

    p(w | v) = (max(c(v w) - D, 0) + m(v) p(w)) / c(v)
    p(w)     = (max(n(w) - E, 0) + m / (V + 1)) / n

where n(w) is the number of different words before w, D and E depend on the
count being 1, 2 or more, m is the mass that the discounts free, and unknown
words together take one place beside the V known ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import TextSlice, expand, hash_spans, mix, split_by, squeeze, text_slices
from staylens.llm.rows import documents, with_missing_ids
from staylens.plans.session import output_dir

END, START = np.uint64(1), np.uint64(2)
_COUNT = np.uint64(0xFFFF)
_LONG = 256  # bytes from which words can be made up whose span hashes meet
_HELD_TOKENS = 3_000_000  # counted together in a task before they are sent
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# What is known of a word: times seen, different words before it, and how many words follow it once, twice, more often.
KNOWN = np.dtype([("count", "<u8"), ("before", "<u8"), ("once", "<u8"), ("twice", "<u8"), ("more", "<u8")])
# Pairs whose count does not fit beside their hash.
OFTEN = np.dtype([("pair", "<u8"), ("count", "<u8")])


def tokens(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, each text closed by ``END``; and where each text's tokens end."""
    data, offsets = _LOWER[part.data], part.offsets
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first[inner], last[inner - 1] = word[inner], word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    of = np.searchsorted(offsets, starts, "right") - 1
    closing = np.cumsum(np.bincount(of, minlength=len(offsets) - 1) + 1)
    found = np.full(closing[-1], END)
    words = hash_spans(data, starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG).tolist():
        words[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    found[np.arange(len(starts)) + of] = words >> np.uint64(8) | np.uint64(4)
    return found, closing


def _previous(found: np.ndarray, closing: np.ndarray) -> np.ndarray:
    previous = np.empty_like(found)
    previous[1:] = found[:-1]
    previous[0] = START
    previous[closing[:-1]] = START
    return previous


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """48-bit hashes of word pairs, in the upper bits; the lower ones hold the count, or all ones if it is in the file of frequent pairs."""
    return _pair_hashes(first, second) & ~_COUNT


def _add_up(first: np.ndarray, second: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row for each pair of words."""
    order = np.argsort(_pair_hashes(first, second))
    first, second, count = first[order], second[order], count[order]
    new = np.ones(len(first), bool)
    new[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return first[new], second[new], np.add.reduceat(count, np.flatnonzero(new))


def _shard(word: np.ndarray, shards: int) -> np.ndarray:
    return (mix(word) >> np.uint64(33)).astype(np.int64) % shards


def _file_system(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:"):
        return LocalFileSystem(), "/" + folder[5:].lstrip("/")
    if folder.startswith(("s3a://", "s3n://")):  # Hadoop's names for the same store
        folder = "s3" + folder[3:]
    return FileSystem.from_uri(folder) if "://" in folder else (LocalFileSystem(), folder)


def _store(folder: str, name: str, rows: np.ndarray) -> None:
    """Write a file whole or not at all, so that repeated tasks do no harm."""
    files, path = _file_system(folder)
    own = f"{path}/.{name}-{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        out.write(pa.py_buffer(np.ascontiguousarray(rows)))
    files.move(own, f"{path}/{name}")


def _mapped(folder: str, name: str, kind) -> np.ndarray:
    """A file of the model mapped into memory; from a store that cannot be mapped, a local copy of it."""
    files, path = _file_system(folder)
    if files.get_file_info(f"{path}/{name}").size in (None, 0):
        return np.zeros(0, kind)
    if not isinstance(files, LocalFileSystem):
        with files.open_input_stream(f"{path}/{name}") as source, tempfile.NamedTemporaryFile() as copy:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            return np.memmap(copy.name, kind, "r")  # the mapping outlives the name
    return np.memmap(f"{path}/{name}", kind, "r")


@dataclass(frozen=True)
class LanguageModel:
    """Where the model lies, and its totals."""

    folder: str
    shards: int
    train_tokens: int
    vocabulary: int
    documents: int
    pairs: int  # different ones
    pairs_by_count: tuple[int, ...]  # seen once, twice, three and four times
    words_by_before: tuple[int, ...]  # with one, two, three and four different words before them


def _discounts(by_count: tuple[int, ...]) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0 to 3 and more."""
    n = [max(x, 1) for x in by_count]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def train(docs: DataFrame) -> LanguageModel:
    """Count the bigrams of all texts and store the model in the session's shared folder. Null texts are empty."""
    spark = docs.sparkSession
    shards = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{output_dir(spark)}/language-model-{uuid.uuid4().hex}"
    files, path = _file_system(folder)
    files.create_dir(path, recursive=True)

    def send(held):
        first, second, count = _add_up(*map(np.concatenate, zip(*held)))
        by_first = np.argsort(first)
        order, runs = split_by(_shard(first[by_first], shards))
        order = by_first[order]
        blobs = [squeeze(first[order[a:b]], second[order[a:b]], count[order[a:b]]) for _, a, b in runs]
        return pa.record_batch([pa.array([r[0] for r in runs], pa.int32()), pa.array(blobs, pa.binary())], ["shard", "counts"])

    def count(batches):
        held, size = [], 0
        for part in text_slices(batches):
            found, closing = tokens(part)
            held.append(_add_up(_previous(found, closing), found, np.ones(len(found), np.uint64)))
            size += len(held[-1][0])
            if size > _HELD_TOKENS:
                yield send(held)
                held, size = [], 0
        if held:
            yield send(held)

    def by_first(batches):
        blobs = [(s, v) for b in batches for s, v in zip(b["shard"].to_pylist(), b["counts"].to_pylist())]
        if not blobs:
            return
        first, second, seen = _add_up(*map(np.concatenate, zip(*(expand(v, np.uint64, np.uint64, np.uint64) for _, v in blobs))))
        keys, often = _pair_keys(first, second), seen >= _COUNT
        _store(folder, f"pairs-{blobs[0][0]}", np.sort(keys | np.minimum(seen, _COUNT)))
        if often.any():
            frequent = np.zeros(int(often.sum()), OFTEN)
            frequent["pair"], frequent["count"] = keys[often], seen[often]
            _store(folder, f"often-{blobs[0][0]}", np.sort(frequent))
        words, of = np.unique(np.concatenate([second, first]), return_inverse=True)
        after, before = of[: len(second)], of[len(second) :]
        columns = [np.bincount(after, seen, len(words)), np.bincount(after, minlength=len(words))]
        columns += [np.bincount(before[m], minlength=len(words)) for m in (seen == 1, seen == 2, seen > 2)]
        columns = [c.astype(np.uint64) for c in columns]
        order, runs = split_by(_shard(words, shards))
        yield pa.record_batch([
            pa.array([r[0] for r in runs], pa.int32()),
            pa.array([squeeze(words[order[a:b]], *(c[order[a:b]] for c in columns)) for _, a, b in runs], pa.binary()),
            pa.array([[int((seen == k).sum()) for k in (1, 2, 3, 4)], *[[0] * 4] * (len(runs) - 1)], pa.list_(pa.int64())),
        ], ["shard", "words", "by_count"])

    def by_word(batches):
        rows = [r for b in batches for r in zip(*(b[c].to_pylist() for c in ("shard", "words", "by_count")))]
        if not rows:
            return
        word, *columns = map(np.concatenate, zip(*(expand(v, *[np.uint64] * 6) for _, v, _ in rows)))
        words, of = np.unique(word, return_inverse=True)
        known = np.zeros(len(words), KNOWN)
        for name, column in zip(KNOWN.names, columns):
            known[name] = np.bincount(of, column, len(words))
        _store(folder, f"words-{rows[0][0]}", words)
        _store(folder, f"known-{rows[0][0]}", known)
        totals = [
            known["count"].sum(), (known["count"] > 0).sum(), known["count"][words == END].sum(), known["before"].sum(),
            *np.sum([n for _, _, n in rows], axis=0), *((known["before"] == k).sum() for k in (1, 2, 3, 4)),
        ]
        yield pa.record_batch([pa.array([list(map(int, totals))], pa.list_(pa.int64()))], ["totals"])

    counted = documents(docs).mapInArrow(count, "shard int, counts binary")
    words = counted.repartitionById(shards, F.col("shard")).mapInArrow(by_first, "shard int, words binary, by_count array<long>")
    totals = words.repartitionById(shards, F.col("shard")).mapInArrow(by_word, "totals array<long>")
    n = totals.agg(*[F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(12)]).first()
    return LanguageModel(folder, shards, *n[:4], tuple(n[4:8]), tuple(n[8:12]))


class _Reader:
    """Looks up many words or pairs at once in the mapped files."""

    def __init__(self, model: LanguageModel):
        self.model, self.files = model, {}

    def file(self, name: str, kind) -> np.ndarray:
        if name not in self.files:
            self.files[name] = _mapped(self.model.folder, name, kind)
        return self.files[name]

    def words(self, wanted: np.ndarray) -> np.ndarray:
        found = np.zeros(len(wanted), KNOWN)
        order, runs = split_by(_shard(wanted, self.model.shards))
        for shard, a, b in runs:
            own, stored = order[a:b], self.file(f"words-{shard}", np.uint64)
            at = np.searchsorted(stored, wanted[own])
            hit = at < len(stored)
            hit[hit] = stored[at[hit]] == wanted[own][hit]
            found[own[hit]] = self.file(f"known-{shard}", KNOWN)[at[hit]]
        return found

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How often each pair was seen."""
        seen, keys = np.zeros(len(first), np.uint64), _pair_keys(first, second)
        by_key = np.argsort(keys)
        order, runs = split_by(_shard(first[by_key], self.model.shards))
        for shard, a, b in runs:
            own, stored = by_key[order[a:b]], self.file(f"pairs-{shard}", np.uint64)
            at = np.searchsorted(stored, keys[own])
            hit = at < len(stored)
            value = stored[at[hit]]
            same = value & ~_COUNT == keys[own][hit]
            key, count = value[same] & ~_COUNT, value[same] & _COUNT
            more = count == _COUNT
            if more.any():
                often = self.file(f"often-{shard}", OFTEN)
                count[more] = often["count"][np.searchsorted(often["pair"], key[more])]
            seen[own[hit][same]] = count
        return seen


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probability) of every text.

    ``n_known`` counts tokens seen in training. ``base_score`` is the text's
    probability by word frequencies with 0.1 added to every count, for
    comparison. A null or empty text has one token, its end.
    """
    pair_discount, word_discount = _discounts(model.pairs_by_count), _discounts(model.words_by_before)
    often = model.vocabulary - sum(model.words_by_before[:2])
    freed = word_discount[1:] @ [*model.words_by_before[:2], often]

    def tasks(batches):
        reader = _Reader(model)
        for part in text_slices(batches):
            found, closing = tokens(part)
            words, of = np.unique(found, return_inverse=True)
            known = reader.words(np.append(words, START))
            before = known["before"].astype(np.int64)
            alone = np.maximum(before - word_discount[np.minimum(before, 3)], 0) + freed / (model.vocabulary + 1)
            alone = alone / model.pairs if model.pairs else np.ones(len(before))
            follows = known["once"] * pair_discount[1] + known["twice"] * pair_discount[2] + known["more"] * pair_discount[3]
            times = known["count"].astype(np.float64)
            times[-1] = model.documents
            first = np.empty(len(of), np.int64)
            first[1:] = of[:-1]
            first[0] = first[closing[:-1]] = len(words)
            pair, where = np.unique(first * (len(words) + 1) + of, return_inverse=True)
            v, w = pair // (len(words) + 1), pair % (len(words) + 1)
            seen = reader.pairs(np.append(words, START)[v], words[w]).astype(np.int64)
            after_v = (np.maximum(seen - pair_discount[np.minimum(seen, 3)], 0) + follows[v] * alone[w]) / np.maximum(times[v], 1)
            chance = np.log10(np.where(times[v] > 0, after_v, alone[w]))[where]
            count = known["count"][:-1]
            base = np.log10((count + 0.1) / (model.train_tokens + 0.1 * (model.vocabulary + 1)))[of]
            starts = np.append(0, closing[:-1])
            yield pa.record_batch([
                pa.array(part.doc_ids), pa.array(closing - starts), pa.array(np.add.reduceat((count > 0).astype(np.int64)[of], starts)),
                pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(chance, starts)),
            ], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    scored = documents(docs).mapInArrow(tasks, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return with_missing_ids(scored)
