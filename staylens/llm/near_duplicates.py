"""Near duplicates by SimHash, found with vantage-point trees.

Equal fingerprints are one point. A tree of vantage points, made from a
bounded sample, splits the space of fingerprints into shards: at each node
points within a radius of the vantage point go one way, the others the other
way. By the triangle inequality a point can have neighbours across only if it
lies within ``distance`` of that border. Shards overlap there: outer points so
near the border also go inside. One side is enough, since a pair across the
border has one outer point, which then meets the inner one. Each shard goes on
splitting in memory until few enough points are left to compare all. Every
pair within the distance is therefore met, and no other shards are searched.

A shard reports which of its points hang together, not all their pairs, so a
large group of near copies costs a row per member.
"""

from __future__ import annotations

import math
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import forget_kept, text_slices
from staylens.llm.components import components, local_components
from staylens.llm.rows import chosen_documents, documents, with_missing_ids
from staylens.plans.session import reliable_checkpoint

SEED = 42
SHARD_POINTS = 100_000
SAMPLE_PER_SHARD = 64
LARGEST_SAMPLE = 1 << 20
_AT_ONCE = 1 << 19


def _shingle_hashes(text: bytes, words: int) -> bytes:
    found = text.lower().split()
    joined = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_digest(joined, SEED) if found else b""
    ends = list(accumulate(len(w) + 1 for w in found))
    shingles = [joined[a : b - 1] for a, b in zip([0, *ends], ends[words - 1 :])]
    return b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))


def simhash(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long): bits set in over half of the hashes of all word shingles.

    Words are split at ASCII white space and A-Z are lower-cased. A text of
    fewer words is one shingle; without words the fingerprint is 0.
    """

    def tasks(batches):
        forget_kept()
        for part in text_slices(batches):
            prints = np.zeros((len(part.doc_ids), 8), np.uint8)
            for i, text in enumerate(part.texts()):
                if hashes := _shingle_hashes(text, words):
                    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
                    prints[i] = np.packbits(bits.sum(axis=0, dtype=np.int32) * 2 > len(bits))
            yield pa.record_batch([pa.array(part.doc_ids), pa.array(prints.view(">i8").reshape(-1).astype(np.int64))], ["doc_id", "fingerprint"])

    return documents(docs).mapInArrow(tasks, "doc_id long, fingerprint long")


def _distances(points: np.ndarray, vantage) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def _top_tree(sample: np.ndarray, depth: int, distance: int) -> list[tuple[int, int]]:
    """(vantage point, radius) of each inner node, in heap order, with radii that leave both sides small."""
    nodes, groups = [], [sample]
    for _ in range(2**depth - 1):
        own = groups.pop(0)
        vantage = own[0] if len(own) else np.uint64(0)
        away = _distances(own, vantage).astype(np.int64)
        within = np.cumsum(np.bincount(away, minlength=65))
        inner, outer = within[np.minimum(np.arange(65) + distance, 64)], len(own) - within
        radius = int(np.argmin(inner**2 + outer**2)) if len(own) > 1 else 31
        nodes.append((int(vantage), radius))
        groups += [own[away <= radius + distance], own[away > radius]]
    return nodes


def _route(points: np.ndarray, tree: list[tuple[int, int]], distance: int):
    """(shard, indexes of its points); any two points within ``distance`` share a shard."""
    todo = [(0, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        if node >= len(tree):
            if len(own):
                yield node - len(tree), own
            continue
        vantage, radius = tree[node]
        away = _distances(points[own], np.uint64(vantage)).astype(np.int64)
        todo.append((2 * node + 1, own[away <= radius + distance]))
        todo.append((2 * node + 2, own[away > radius]))


def link_groups(points: np.ndarray, distance: int) -> np.ndarray:
    """For each point the first one that it hangs together with."""
    a, b, held = [], [], 0
    label = np.arange(len(points))

    def settle() -> None:
        nonlocal a, b, held, label
        label = local_components(len(points), np.concatenate([np.arange(len(points)), *a]), np.concatenate([label, *b]))
        a, b, held = [], [], 0

    todo = [(np.arange(len(points)), np.arange(len(points)))]
    while todo:
        stored, asked = todo.pop()
        if not len(stored) or not len(asked):
            continue
        if len(stored) * len(asked) > _AT_ONCE and len(stored) > 64:
            vantage = points[stored[len(stored) // 2]]
            away, asking = (_distances(points[x], vantage).astype(np.int64) for x in (stored, asked))
            radius = int(np.median(away))
            if (away > radius).any():
                todo.append((stored[away <= radius], asked[asking <= radius + distance]))
                todo.append((stored[away > radius], asked[asking > radius - distance]))
                continue
            if (away < radius).any():
                todo.append((stored[away < radius], asked[asking < radius + distance]))
                todo.append((stored[away >= radius], asked[asking >= radius - distance]))
                continue
        step = max(1, _AT_ONCE // len(stored))
        for at in range(0, len(asked), step):
            some = asked[at : at + step]
            i, j = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[stored][None, :]) <= distance)
            a.append(some[i])
            b.append(stored[j])
            held += len(i)
            if held > 2_000_000:
                settle()
    settle()
    return label


def _links(points: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids of ``points`` (``id``, ``fingerprint``, all different) within ``distance``."""
    count = points.count()
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = math.ceil(math.log2(max(1, parts, count / SHARD_POINTS))) if count > 2000 else 0
    size = min(SAMPLE_PER_SHARD * 2**depth, LARGEST_SAMPLE)
    sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(size).collect()
    tree = _top_tree(np.array([r[0] for r in sample], np.int64).view(np.uint64), depth, distance)

    def send(batches):
        for batch in batches:
            ids, prints = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("id", "fingerprint"))
            for shard, own in _route(prints.view(np.uint64), tree, distance):
                yield pa.record_batch(
                    [pa.array(np.full(len(own), shard, np.int32)), pa.array(ids[own]), pa.array(prints[own])],
                    ["shard", "id", "fingerprint"],
                )

    def search(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        first = link_groups(table["fingerprint"].to_numpy().view(np.uint64), distance)
        linked = np.flatnonzero(first != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[first[linked]]})

    sent = points.mapInArrow(send, "shard int, id long, fingerprint long")
    return sent.groupBy("shard").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id that links lead to, the
    document's own included.
    """
    prints = reliable_checkpoint(simhash(docs, words))
    points = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(_links(points, distance))
    groups = points.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    found = prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
    return with_missing_ids(found, "doc_id", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs``, with all their columns, of the document with the smallest id in each group of near duplicates."""
    found = near_duplicates(docs, words, distance)
    return chosen_documents(docs, found.where("doc_id <=> component_id").select("doc_id"))
