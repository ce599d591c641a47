"""Missing and repeated ids in every operator, and the corpus pipeline from raw documents to sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from staylens.llm import (
    byte_pairs,
    exact_duplicates,
    fingerprints,
    language_model,
    languages,
    near_duplicates,
    packing,
    repeats,
    sharding,
    token_counts,
)
from staylens.llm.queries import tokenizer_file
from tests.conftest import data_path
from tests.llm.rows import SCHEMA

RANKS, COUNTS = tokenizer_file("byte_bpe_multi_50k.tiktoken"), tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Two documents without id, one row given three times, one id with two texts, and an ordinary row."""
    passage = " ".join(f"word{i}" for i in range(40))
    rows = [(None, passage), (None, "no id"), (3, passage + " three"), (3, passage + " three"), (3, passage + " three"),
            (4, "one text"), (4, "another text " + passage), (5, None), (6, passage + " six")]
    return spark.createDataFrame([(i, t, None, None, None, "own", None) for i, t in rows], SCHEMA)


def test_every_operator_takes_missing_and_repeated_ids(spark, odd_ids):
    pieces = languages.vocabulary_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language_model.train(odd_ids)
    expected = Counter(r.doc_id for r in odd_ids.collect())
    for result in (
        repeats.repeated_passages(odd_ids), token_counts.count_tokens(odd_ids, COUNTS), sharding.stratified_shards(odd_ids, 3),
        fingerprints.fingerprints(odd_ids), fingerprints.edit_resistance(odd_ids), exact_duplicates.exact_duplicates(odd_ids),
        packing.pack(packing.token_pieces(odd_ids, tokenizer_file("word_bpe_49k.json"))),
        languages.identify(odd_ids, languages.train(odd_ids, pieces)), near_duplicates.near_duplicates(odd_ids),
        language_model.score(odd_ids, model), byte_pairs.decode(byte_pairs.encode(odd_ids, RANKS), RANKS),
    ):
        assert Counter(r.doc_id for r in result.collect()) == expected, result.columns


def test_repeats_of_odd_ids(odd_ids):
    kept = Counter((r.doc_id, bytes(r.kept).decode()) for r in repeats.repeated_passages(odd_ids).collect())
    whole = Counter((r.doc_id, r.text or "") for r in odd_ids.where("doc_id IS NULL OR doc_id IN (4, 5)").collect())
    assert kept == whole + Counter({(3, " three"): 3, (6, "six"): 1})


def test_a_repeated_row_stays_once(odd_ids):
    kept = Counter(r.doc_id for r in exact_duplicates.without_exact_duplicates(odd_ids).collect())
    assert kept == {None: 2, 3: 1, 4: 2, 5: 1, 6: 1}


def test_pipeline(spark, tmp_path):
    draw = random.Random(6)
    syllables = [r.text for r in spark.read.parquet(data_path("sf0.001") + "/documents.parquet").where("lang = 'en'").limit(30).collect()]
    words = sorted({w for t in syllables for w in t.split() if w.isalpha()})
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    clean, passage = [text(300) for _ in range(20)], text(60)
    texts = [*clean, clean[0].replace(" ", "  "), clean[1] + " more", passage + " " + text(200), text(200) + " " + passage, "12 34", None, ""]
    rows = [(i, t, "en" if i % 2 else None, None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns or i == len(corpus_pipeline.STAGES) - 1
        kept.append({r.doc_id: r for r in docs.collect()})
    assert set(kept[0]) == set(range(24)) and set(kept[1]) == set(range(24)) - {20} and set(kept[2]) == set(range(24)) - {20, 21}
    assert all(kept[3][i].text == clean[i] for i in range(20)) and passage in kept[3][22].text
    assert passage[:100] not in kept[3][23].text and kept[3][23].n_chars == len(kept[3][23].text) < len(texts[23])
    assert set(kept[4]) == set(kept[3])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept[3])


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pipeline_keeps_documents_without_any_labels(spark, tmp_path):
    texts = ["A quiet room with a view of the lake", "Das Zimmer war sauber und hell", "12 34", None]
    rows = [(i, t, None, None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1}


def test_pipeline_drops_unwanted_languages(spark, monkeypatch):
    docs = spark.read.parquet(data_path("sf0.01") + "/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ("en", "fr"))
    kept = [r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()]
    wanted = docs.where("lang IN ('en', 'fr')").count()
    assert sum(x in ("en", "fr") for x in kept) >= 0.97 * wanted and len(kept) <= 1.03 * wanted < docs.count()
