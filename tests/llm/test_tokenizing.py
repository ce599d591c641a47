"""Token counts and ids against the libraries that define them, and exact round trips."""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from staylens.llm import bpe, byte_pairs, segments, token_counts
from staylens.llm.segments import SPLIT_PATTERN, spaced_segments
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS, documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts(spark):
    real = [r.text for r in spark.read.parquet(data_path("sf0.001") + "/documents.parquet").select("text").collect()]
    return ODD_TEXTS + real


def test_counts_equal_the_library(spark, texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    counted = token_counts.count_tokens(documents(spark, texts), os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in counted} == expected
    assert {r.doc_id: r.n_bytes for r in counted} == {i: len((t or "").encode()) for i, t in enumerate(texts)}


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode(byte_pairs.encode(documents(spark, texts), RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_empty_table(spark):
    none = documents(spark, [])
    assert token_counts.count_tokens(none, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert byte_pairs.decode(byte_pairs.encode(none, RANKS), RANKS).count() == 0


def test_pieces_of_all_lengths_are_encoded_in_one_array():
    rng = random.Random(3)
    encoder, first, ranks = bpe.rank_encoder(bpe.read_file(RANKS))
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    pieces = ["", "a", *("".join(rng.choices("aehinst é", k=n)) for n in [*range(1, 90), 500]), ""]
    ids, counts = encoder.encode_texts(pieces, first)
    expected = [library.encode_ordinary(p) for p in pieces]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]
    assert [len(x) for x in encoder.encode_texts([], first)] == [0, 0]


def test_texts_are_cut_at_lone_spaces_only():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choices("ab  \n\t\u3000\xa0", k=rng.randrange(1, 8)))
        first, *others = spaced_segments(text)
        assert [*first, *others] == re.split(r"(?<=\S) (?=\S)", text)


def test_new_words_are_split_together_and_counted_apart(monkeypatch):
    file, rng, calls = os.path.join(FOLDER, "byte_bpe_50k.json"), random.Random(5), []

    def encode_distinct(groups, known, encode):
        calls.append(len(groups))
        return segments.encode_distinct(groups, known, encode)

    monkeypatch.setattr(token_counts, "encode_distinct", encode_distinct)
    content, library = bpe.read_file(file), Tokenizer.from_file(file)
    memory = token_counts._count_memory.__wrapped__(content, tuple(token_counts.whole_tokens(content)))
    for letters in ("xqzé,'s1", "xqzé  \n\u3000"):  # made-up words, with and without uneven white space
        texts = [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(40)) for _ in range(30)]
        cut = [spaced_segments(t) for t in texts]
        memory.learn(cut)
        assert [sum(map(memory.__getitem__, t)) for t in cut] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert calls[0] <= 1 + 30  # all words with a space before them, and the first word of each text
