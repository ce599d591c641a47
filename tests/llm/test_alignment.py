"""Token alignment of two tokenizers against a brute-force version."""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staylens.llm import alignment
from staylens.llm.bpe import byte_characters
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, files):
    """Rows of n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256, comparing every token with every other."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    value = {c: b for b, c in enumerate(byte_characters())}
    spelled = {i: bytes(map(value.get, t)) for t, i in json.load(open(files[0]))["model"]["vocab"].items() if set(t) <= value.keys()}

    def spans(ids, token):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at + len(token(i))))
            at = out[-1][2]
        return out

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    aligned = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        whole = f" {text}".encode()
        if not text or b"".join(map(spelled.get, a)) != whole or b"".join(map(piece, b)) != whole:
            aligned.append(([], [], [], []))
            continue
        a, b = spans(a, spelled.get), spans(b, piece)
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            tuple(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        ]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        aligned.append((a, b, groups, links))
    counts = Counter(link for *_, links in aligned for link in links)
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [
        (
            len(a), len(b), len(groups), len(links),
            sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(";".join("|".join(g) for g in groups).encode()).hexdigest() if groups else "",
        )
        for a, b, groups, links in aligned
    ]


@pytest.mark.parametrize("frequent", [0, 40, 1 << 20])
def test_matches_brute_force(spark, files, frequent, monkeypatch):
    texts = [*ODD_TEXTS, "own▁mark", "▁", "the same text", "the same text", "½ ① \x00 x\ty", " lead", "whährend naïveté"]
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_alignment(documents(spark, texts), *files, frequent).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, files)


def test_real_texts_and_long_texts_in_parts(spark, files, monkeypatch):
    texts = [r.text for r in spark.read.parquet(data_path("sf0.001") + "/documents.parquet").orderBy("n_chars").limit(60).collect()]
    texts.append(" ".join(texts))
    expected = brute_force(texts, files)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_alignment(documents(spark, texts), *files).collect()}
    assert [got[i] for i in range(len(texts))] == expected


def test_a_long_text_is_aligned_in_parts(files, monkeypatch):
    import pyarrow as pa

    from staylens.llm.buffers import text_slices

    text = "some words and 12 numbers; " * 400 + "end"
    part = next(text_slices([pa.record_batch({"doc_id": [1], "text": [text]})]))
    known = alignment._Segments(*map(alignment.read_file, files))
    whole = alignment._aligned_slice(part, known).select(["n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    monkeypatch.setattr(alignment, "_BLOCK", 97)
    assert len(alignment._blocks([text.split(" ")])) > 10
    assert alignment._aligned_slice(part, known).select(whole.schema.names).equals(whole)


def test_empty_table_and_missing_ids(spark, files):
    assert alignment.token_alignment(documents(spark, []), *files).count() == 0
    docs = documents(spark, ["a b", None]).selectExpr("cast(null AS long) AS doc_id", "text", "text AS pairs", "1 AS row")
    assert sorted((r.doc_id, r.n_a) for r in alignment.token_alignment(docs, *files).collect()) == [(None, 0), (None, 2)]
