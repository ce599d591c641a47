"""The language model against counts and formulas in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from staylens.llm import language_model
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS, documents


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split(r"[\x20\x09-\x0D]+", lower) if w] + ["</s>"]


def discounts(by_count):
    n = [max(by_count[k], 1) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    raw = [1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]]
    return [0.0, *(min(max(d, 0.1), k - 0.05 * (1 if k == 1 else 2)) for k, d in enumerate(raw, 1))]


class PlainModel:
    def __init__(self, texts):
        lines = [words_of(t) for t in texts]
        self.count, self.pairs = Counter(w for x in lines for w in x), Counter(p for x in lines for p in zip(["<s>", *x], x))
        self.context = Counter()
        self.after = defaultdict(Counter)
        for (v, w), n in self.pairs.items():
            self.context[v] += n
            self.after[v][min(n, 3)] += 1
        self.before = Counter(w for _, w in self.pairs)
        self.before_total = Counter(min(n, 3) for n in self.before.values())
        self.d, self.e = discounts(Counter(self.pairs.values())), discounts(Counter(self.before.values()))

    def chance(self, v, w):
        freed = sum(self.e[k] * m for k, m in self.before_total.items())
        n = self.before[w]
        alone = (max(n - self.e[min(n, 3)], 0) + freed / (len(self.count) + 1)) / len(self.pairs)
        if not self.context[v]:
            return alone
        n = self.pairs[v, w]
        return (max(n - self.d[min(n, 3)], 0) + sum(self.d[k] * m for k, m in self.after[v].items()) * alone) / self.context[v]


@pytest.fixture(scope="module")
def texts(spark):
    real = [r.text for r in spark.read.parquet(data_path("sf0.001") + "/documents.parquet").select("text").collect()]
    return ODD_TEXTS + real + ["the cat sat on the mat"] * 7


def test_scores_equal_the_formulas(spark, texts):
    docs = documents(spark, texts)
    model, plain = language_model.train(docs.where("doc_id % 4 != 0")), PlainModel([t for i, t in enumerate(texts) if i % 4])
    n, v = sum(plain.count.values()), len(plain.count)
    assert (model.train_tokens, model.vocabulary, model.pairs) == (n, v, len(plain.pairs))
    rows = {r.doc_id: r for r in language_model.score(docs, model).collect()}
    for i, text in enumerate(texts):
        line = words_of(text)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(line), sum(w in plain.count for w in line))
        assert math.isclose(rows[i].base_score, sum(math.log10((plain.count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in line), rel_tol=1e-9)
        assert math.isclose(rows[i].score, sum(math.log10(plain.chance(a, b)) for a, b in zip(["<s>", *line], line)), rel_tol=1e-6)
    held = [r for i, r in rows.items() if not i % 4]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_frequent_pairs_keep_their_exact_counts(spark):
    texts = ["a b " * 3001, "c d " * 70_001, "a c b d", "a b", "b a", "c d", "d c"]
    docs, plain = documents(spark, texts), PlainModel(texts)
    rows = {r.doc_id: r.score for r in language_model.score(docs, language_model.train(docs)).collect()}
    for i, text in enumerate(texts):
        line = words_of(text)
        assert math.isclose(rows[i], sum(math.log10(plain.chance(a, b)) for a, b in zip(["<s>", *line], line)), rel_tol=1e-9), text[:10]


def test_probabilities_sum_to_one(texts):
    plain = PlainModel(texts[:60])
    for v in ("<s>", "the", "never seen"):
        assert math.isclose(sum(plain.chance(v, w) for w in [*plain.count, "another"]), 1, rel_tol=1e-9)


def test_empty_tables(spark):
    none = documents(spark, [])
    model = language_model.train(none)
    assert model.train_tokens == 0 and language_model.score(none, model).count() == 0
    assert all(r.score == 0 and r.n_known == 0 for r in language_model.score(documents(spark, ["a b", None]), model).collect())


def test_long_words_made_to_share_a_hash_have_their_own_counts(spark):
    # Thue-Morse words: swapping their letters keeps every polynomial hash modulo 2**64.
    turn = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[x ^ swap] for x in turn) for swap in (0, 1))
    model = language_model.train(documents(spark, [one, one, one, "else"]))
    known = [r.n_known for r in language_model.score(documents(spark, [one, other]), model).orderBy("doc_id").collect()]
    assert known == [2, 1]
