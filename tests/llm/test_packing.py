"""Packed sequences hold every token once, in order, and nearly fill up."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from staylens.llm import packing
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_the_librarys_ids_and_fill_sequences(spark):
    real = [r.text for r in spark.read.parquet(data_path("sf0.001") + "/documents.parquet").select("text").collect()]
    texts = ODD_TEXTS + real
    rows = packing.pack(packing.token_pieces(documents(spark, texts), FILE)).collect()
    library, documents_ids = Tokenizer.from_file(FILE), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(documents_ids[r.doc_id]) and r.length * 4 == len(r.ids)
        documents_ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert documents_ids[i] == library.encode(text or "", add_special_tokens=False).ids + [0], text
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 2


def test_plan_uses_every_piece_and_few_sequences():
    draw = random.Random(3)
    for counts in (
        Counter(min(2048, int(draw.lognormvariate(6, 1)) + 1) for _ in range(20_000)),
        Counter({1500: 10, 548: 4, 300: 6, 248: 6}), Counter({1: 5000}), Counter({1025: 7}), Counter({2048: 9}), Counter(),
    ):
        patterns, used = packing.plan(counts, 2048), Counter()
        for inside, times in patterns:
            assert sum(n * k for n, k in inside.items()) <= 2048
            used.update({n: k * times for n, k in inside.items()})
        assert used == counts
        least = max(-(-sum(n * k for n, k in counts.items()) // 2048), sum(k for n, k in counts.items() if n > 1024))
        assert sum(times for _, times in patterns) <= 1.002 * least + 1


def test_empty_table(spark):
    assert packing.pack(packing.token_pieces(documents(spark, []), FILE)).count() == 0
