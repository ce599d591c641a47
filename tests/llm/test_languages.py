"""Language identification: forward sums against brute force, and held-out accuracy."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from staylens.llm import languages
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def pieces():
    return languages.vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_forward_pass_sums_all_segmentations():
    pieces, word = ("a", "b", "ab", "ba", "aba", "▁", "▁a"), "▁ababc"
    table = np.random.default_rng(1).random((len(pieces) + 1, 2))

    def total(rest):
        if not rest:
            return np.ones(2)
        found = [table[i] * total(rest[len(p) :]) for i, p in enumerate(pieces) if rest.startswith(p)]
        return sum(found) if rest[0] != "c" else table[-1] * total(rest[1:])

    width, matches = languages._Pieces(pieces).find([word, "ab"])
    reach = languages._forward(width, matches, 2, table)
    assert np.allclose(reach[len(word), 0], total(word)) and np.allclose(reach[2, 1], total("ab"))


def test_words_of_any_length_keep_all_segmentations(monkeypatch):
    pieces, draw = ("a", "b", "ab", "ba", "aba", "▁", "▁a", "bbab"), np.random.default_rng(2)
    table = draw.random((len(pieces) + 1, 2)) / 1000
    words = ["▁" + "".join(draw.choice(list("aaabbbc"), n)) for n in (1, 5, 31, 32, 33, 64, 90, 200, 1500)]

    def brute_force(word):
        """Exact sums in whole numbers: a probability is a fraction of 2**60."""
        sums = [[1, 1]] + [[0, 0] for _ in word]
        for end in range(1, len(word) + 1):
            for i, p in enumerate(pieces):
                if word[:end].endswith(p):
                    sums[end] = [s + r * int(t * 2**60) * 2 ** (60 * (len(p) - 1)) for s, r, t in zip(sums[end], sums[end - len(p)], table[i])]
            if word[end - 1] == "c":
                sums[end] = [s + r * int(t * 2**60) for s, r, t in zip(sums[end], sums[end - 1], table[-1])]
        return [math.log(s) - 60 * len(word) * math.log(2) for s in sums[-1]]

    expected = np.array([brute_force(w) for w in words])
    for at_once in (4096, 40):
        monkeypatch.setattr(languages, "_AT_ONCE", at_once)
        assert np.allclose(languages._log_probability(languages._Pieces(pieces), words, table), expected)


def test_held_out_accuracy(spark, pieces):
    docs = spark.read.parquet(data_path("sf0.01") + "/documents.parquet")
    model = languages.train(docs.where("doc_id % 3 != 1"), pieces)
    held = docs.where("doc_id % 3 = 1")
    found = {r.doc_id: r for r in languages.identify(held, model).collect()}
    labels = {r.doc_id: r.lang for r in held.select("doc_id", "lang").collect()}
    assert len(found) == len(labels)
    assert sum(found[d].lang_pred == lang for d, lang in labels.items()) >= 0.97 * len(labels)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_rows(spark, pieces):
    texts = [*ODD_TEXTS, "the and", "x\0y", "½", "5 ²", "① Ⅷ", "ª"]
    model = languages.train(documents(spark, texts), pieces)
    docs = documents(spark, texts)
    found = {r.doc_id: r.lang_pred for r in languages.identify(docs, model).collect()}
    none = {i for i, t in enumerate(texts) if not any(c.isalpha() for c in t or "")}
    assert {i for i, lang in found.items() if lang == "und"} == none and len(found) == len(texts)
    kept = languages.in_languages(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(found) - none
    untrained = languages.train(documents(spark, []), pieces)
    assert {r.lang_pred for r in languages.identify(docs, untrained).collect()} == {"und"}
    assert languages.identify(documents(spark, []), model).count() == 0


def test_only_wanted_languages_stay(spark, pieces):
    docs = spark.read.parquet(data_path("sf0.01") + "/documents.parquet")
    model = languages.train(docs, pieces)
    found = {r.doc_id: r for r in languages.identify(docs, model).collect()}
    kept = {r.doc_id for r in languages.in_languages(docs, model, ["de", "fr"], 0.9).collect()}
    assert kept == {i for i, r in found.items() if r.lang_pred in ("de", "fr") and r.score >= 0.9} and 0 < len(kept) < len(found)
