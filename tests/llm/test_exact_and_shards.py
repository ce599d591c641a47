"""Exact duplicates, shards and fingerprints against brute force on small tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

from staylens.llm import exact_duplicates, fingerprints, sharding
from tests.llm.rows import ODD_TEXTS, documents

TEXTS = ODD_TEXTS + ["same  text"] * 40 + ["same\n\ttext"] * 40 + [f"text {i % 30}" for i in range(100)]


def test_exact_duplicates(spark):
    rows = exact_duplicates.exact_duplicates(documents(spark, TEXTS, first=-5, step=3)).collect()
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(3 * i - 5)
    expected = {
        (d, min(g), len(g), d == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g
    }
    assert len(rows) == len(TEXTS) and {tuple(r) for r in rows} == expected


def test_shards_match_the_mixture(spark):
    docs = documents(spark, TEXTS * 5)
    rows = sharding.stratified_shards(docs, shards=8).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS) * 5))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sizes[shard]))
    for source, n in Counter(r.source for r in rows).items():
        per_shard = Counter(r.shard for r in rows if r.source == source)
        assert all(abs(per_shard[s] - n / 8) <= 2 for s in range(8))
    for r in rows:
        text = ((TEXTS * 5)[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
    few = sharding.stratified_shards(documents(spark, ["a", None, "b"]), shards=8).collect()
    assert len(few) == 3 and all(r.slot == 0 for r in few)


def test_fingerprints_follow_shared_text(spark):
    words = [hashlib.md5(str(i).encode()).hexdigest()[: 3 + i % 7] for i in range(4000)]
    texts = ODD_TEXTS + [" ".join(words[i * 100 : i * 100 + 400]) for i in range(30)] + ["short", "short"]
    docs = documents(spark, texts, first=-7, step=2)
    rows = {r.doc_id: r for r in fingerprints.edit_resistance(docs).collect()}
    ids = [2 * i - 7 for i in range(len(texts))]
    assert sorted(rows) == ids
    alone = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(docs).collect()}
    for i, d in enumerate(ids):
        text, after = texts[i] or "", texts[i - 1] or ""
        half = len(text) // 2
        assert rows[d].n_chars == len(text) and rows[d].edited == text[: len(text) - half] + after[:half]
        assert rows[d].fingerprint == alone[d]
        assert 0 <= rows[d].near_edited <= 1 and 0 <= rows[d].near_next <= 1
    long = [rows[d] for i, d in enumerate(ids) if len(ODD_TEXTS) < i < len(ODD_TEXTS) + 30]
    assert all(0.3 < r.near_edited for r in long) and all(0.6 < r.near_next < 0.9 for r in long)
    assert alone[ids[-1]] == alone[ids[-2]] != "" and rows[ids[-1]].near_next == 1
    shifted = documents(spark, ["x" * 7 + texts[-10], texts[-10]])
    a, b = (set(re.findall(".{12}", r.fingerprint)) for r in fingerprints.fingerprints(shifted).collect())
    assert len(a & b) > 0.8 * len(b)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert exact_duplicates.exact_duplicates(none).count() == 0
    assert sharding.stratified_shards(none).count() == 0
    assert fingerprints.edit_resistance(none).count() == 0
    assert fingerprints.edit_resistance(documents(spark, ["one"])).collect()[0].near_next == 1
