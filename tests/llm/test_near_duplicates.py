"""Near duplicates and components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from staylens.llm import near_duplicates
from staylens.llm.components import components
from tests.llm.rows import ODD_TEXTS, documents


def brute_components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute_simhash(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_components_of_paths_stars_and_pairs(spark):
    draw = random.Random(2)
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 400)]
    links = path + star + [(draw.randrange(500, 700), draw.randrange(500, 700)) for _ in range(90)] + [(5, 5)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for link in links for x in link} - {5}
    expected = brute_components(nodes, links[:-1])
    assert {n: found.get(n, n) for n in nodes} == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_and_edited_texts(spark):
    draw = random.Random(4)
    base = [" ".join(draw.choice("alpha beta Gamma delta omega pi rho tau".split()) + str(draw.randrange(90)) for _ in range(300)) for _ in range(25)]
    texts = ODD_TEXTS + base + [b.replace("1", "2", 1) for b in base] + [b.upper() for b in base] + ["", "one two", "ONE\ttwo"] + [base[0] + f" x{i}" for i in range(30)]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: brute_simhash(t) for i, t in enumerate(texts)}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints and all(len(r.fingerprint) == 16 for r in rows.values())
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r.component_id for i, r in rows.items()} == brute_components(prints, links)
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("spread", [64, 6])
def test_all_pairs_are_met_across_shards(spark, spread, monkeypatch):
    """Many points, some within two bits of each other; ``spread`` bits vary, so that few bits make dense groups."""
    monkeypatch.setattr(near_duplicates, "_AT_ONCE", 1 << 12)
    rng = np.random.default_rng(spread)
    prints = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = prints[:1000] ^ (np.uint64(1) << rng.integers(0, spread, 1000).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, spread, 1000).astype(np.uint64))
    points = np.unique(np.concatenate([prints, near, prints[0] ^ np.arange(1 << min(spread, 9), dtype=np.uint64)])).view(np.int64)
    table = spark.createDataFrame([(i, int(p)) for i, p in enumerate(points)], "id long, fingerprint long")
    found = {r.id: r.component for r in components(near_duplicates._links(table, 2)).collect()}
    unsigned = points.view(np.uint64)
    pairs = [(i, int(j)) for i in range(len(points)) for j in np.flatnonzero(np.bitwise_count(unsigned ^ unsigned[i]) <= 2) if j > i]
    assert {i: found.get(i, i) for i in range(len(points))} == brute_components(range(len(points)), pairs)


def test_shards_of_random_fingerprints_stay_small_and_overlap_little():
    """No two of these points hang together, the hardest case for a tree: all lie about as far from any vantage point."""
    points = np.random.default_rng(1).integers(0, 2**63, 60_000, dtype=np.uint64)
    sizes = [len(own) for _, own in near_duplicates._route(points, near_duplicates._top_tree(points[:16_384], 8, 2), 2)]
    assert sum(sizes) < 7 * len(points) and max(sizes) < 0.06 * len(points)
