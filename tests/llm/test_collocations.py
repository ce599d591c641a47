"""Phrase mining against a brute-force version over all phrases of all texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from staylens.llm import collocations
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS, documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, min_count, longest=4, top=2000):
    total, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for m in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + m]) for i in range(len(words) - m + 1))
    expected = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = Counter()
        for p, a in phrases.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    covered[p[i : i + m]] = max(covered[p[i : i + m]], a)
        scored = []
        for p, a in phrases.items():
            if 100 * covered[p] < 80 * a or not covered[p]:
                cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            expected.append((lang, i, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(expected)


@pytest.mark.parametrize("top", [5, 2000])
def test_matches_brute_force(spark, top):
    draw = random.Random(3)
    words = ["The", "the", "new", "york", "Times", "of", "a\x00b", "été", "É", "x"]
    marks = [" ", " ", " ", " ", "\t ", ", ", ".", "\n", "  "]
    texts = ["".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randrange(60))) for _ in range(60)]
    texts += ["in new york city" + m for m in ("", " ", ".")] * 4 + [*ODD_TEXTS, *ODD_TEXTS]
    docs = documents(spark, texts)
    rows = [(r.text, r.lang) for r in docs.collect()]
    got = collocations.collocations(docs, min_count=4, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, top=top)


def test_real_texts_match_brute_force(spark):
    docs = spark.read.parquet(data_path("sf0.001") + "/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == brute_force(rows, 30)


def test_empty_tables_and_texts(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
    assert collocations.collocations(documents(spark, [None, "", " ., "]), min_count=1).count() == 0
