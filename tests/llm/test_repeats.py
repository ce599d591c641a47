"""Repeated passages against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from staylens.llm import repeats
from tests.llm.rows import ODD_TEXTS, documents


def brute(texts, threshold):
    """For each text, which bytes lie in a string that also starts in an earlier text."""
    seen, out = set(), []
    for text in texts:
        own = (text or "").encode()
        covered = np.zeros(len(own), bool)
        strings = [own[i : i + threshold] for i in range(len(own) - threshold + 1)]
        for i, s in enumerate(strings):
            if s in seen:
                covered[i : i + threshold] = True
        seen.update(strings)
        out.append((own, covered))
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(8)
    word = lambda: draw.choice("alpha beta gamma été über the of and in passage".split())
    passages = [" ".join(word() for _ in range(n)) for n in (9, 12, 20, 60)]
    found = [" ".join(draw.choice([word(), word(), word() + str(draw.randrange(99)), draw.choice(passages)]) for _ in range(40)) for _ in range(60)]
    near = [t[:70] + "!" + t[75:] for t in found[:10]]
    return ODD_TEXTS + found + near + found[:5] + ["b" * 49, "b" * 50, "b" * 51, "a" * 60 + "c"]


@pytest.mark.parametrize("threshold", [50, 23, 100])
def test_removed_bytes(spark, texts, threshold):
    order = list(range(len(texts)))
    random.Random(1).shuffle(order)
    docs = documents(spark, texts, first=-9, step=7).repartition(3)
    rows = {r.doc_id: r for r in repeats.repeated_passages(docs, threshold).collect()}
    assert len(rows) == len(texts)
    for i, (own, covered) in enumerate(brute(texts, threshold)):
        row = rows[7 * i - 9]
        assert row.n_bytes == len(own)
        assert bytes(row.kept) == np.frombuffer(own, np.uint8)[~covered].tobytes(), i
        assert sum(b - a for a, b in row.spans) == covered.sum()


def test_texts_stay_valid_and_columns_stay(spark, texts):
    docs = documents(spark, texts)
    rows = repeats.without_repeats(docs, 50)
    assert rows.schema == docs.schema
    rows = {r.doc_id: r for r in rows.collect()}
    for i, (own, covered) in enumerate(brute(texts, 50)):
        left = np.frombuffer(own, np.uint8)[~covered].tobytes().decode(errors="ignore")
        if i in rows:
            assert len(rows[i].text.encode()) >= (~covered).sum() and rows[i].ids == "own"
            assert not covered.any() or len(rows[i].text) < len(texts[i])
        else:
            assert not left.strip()


def test_bucket_hash_is_sparks(spark):
    ids = np.array([0, 1, -5, 2**62, 123456789], np.int64)
    rows = spark.createDataFrame([(int(i),) for i in ids], "doc_id long").selectExpr("pmod(xxhash64(doc_id), 97) b").collect()
    assert repeats._document_buckets(ids, 97).tolist() == [r.b for r in rows]


def test_empty_tables(spark):
    assert repeats.repeated_passages(documents(spark, [])).count() == 0
    assert repeats.without_repeats(documents(spark, [])).count() == 0
    assert repeats.repeated_passages(documents(spark, ["", None, "short"])).count() == 3


def test_more_text_makes_more_buckets_and_the_same_result(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    few, expected = repeats._bucket_count(docs), sorted(map(repr, repeats.repeated_passages(docs).collect()))
    monkeypatch.setattr(repeats, "_BUCKET_BYTES", 1000)
    assert repeats._bucket_count(docs) > 4 * few
    assert sorted(map(repr, repeats.repeated_passages(docs).collect())) == expected
