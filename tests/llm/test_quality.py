"""Text quality: held-out accuracy, statistics by hand and defined results for odd input."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import quality
from tests.conftest import data_path
from tests.llm.rows import ODD_TEXTS, documents


@pytest.mark.parametrize("folder, least", [("sf0.01", 0.93), ("sf0.1", 0.98)])
def test_held_out_accuracy(spark, folder, least):
    docs = spark.read.parquet(data_path(folder) + "/documents.parquet")
    labels = spark.read.parquet(data_path(folder) + "/labels.parquet")
    found = quality.quality_scores(docs, labels.where("doc_id % 4 != 1"))
    held = found.join(labels.where("doc_id % 4 = 1"), "doc_id").select("score", "quality").toPandas()
    assert found.count() == docs.count() and held.score.between(0, 1).all()
    for label in (0, 1):
        chosen = held[held.quality == label].score
        assert ((chosen >= 0.3) == label).mean() >= least - (0.1 if label == 0 else 0)
    good, bad = held[held.quality == 1].score.to_numpy(), held[held.quality == 0].score.to_numpy()
    assert np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad)) >= least


def test_labels_of_other_rows_and_their_order_change_nothing(spark):
    texts = [f"word{i} and other{i % 7} things" if i % 2 else "BUY!! NOW!! " * (i + 1) for i in range(60)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(999, 0), (None, 1), (50, None)], "doc_id long, quality int")
    first = sorted(map(tuple, quality.quality_scores(docs, labels).collect()))
    again = sorted(map(tuple, quality.quality_scores(docs.repartition(7), labels.orderBy(F.desc("quality"))).collect()))
    assert np.allclose(np.array(first, float), np.array(again, float), atol=0.02)
    assert all((score > 0.5) == doc % 2 for doc, score in first)


def test_statistics_by_hand(spark):
    rows = quality.text_statistics(documents(spark, ["Ab ab ab x$", None])).orderBy("doc_id").collect()
    found = rows[0].statistics
    assert np.allclose(np.expm1(found[:2]), [11, 4])
    assert np.allclose(np.square(found[2:11]), np.array([3, 0, 6, 1, 0, 0, 0, 1, 0]) / 11)
    # Mean length 2 without spread; one word ends in a symbol, one starts with a capital, none has one letter.
    assert np.allclose(found[11:16], [np.log(3), 0, 1 / 4, 1 / 4, 0])
    assert np.allclose(found[16:], [1 / 3, 3 / 4, np.log(4) / np.log(5), 1])
    assert np.allclose(rows[1].statistics, 0)


def test_odd_texts_and_missing_labels(spark):
    docs, labels = documents(spark, [*ODD_TEXTS, "long text " * 200_000]), "doc_id long, quality int"
    one_kind = spark.createDataFrame([(i, 1) for i in range(5)] * 2, labels)
    assert {r.score for r in quality.quality_scores(docs, one_kind).collect()} == {1.0}
    mixed = spark.createDataFrame([(i, i % 2) for i in range(len(ODD_TEXTS))], labels)
    assert all(0 <= r.score <= 1 for r in quality.quality_scores(docs, mixed).collect())
    assert {r.score for r in quality.quality_scores(docs, spark.createDataFrame([], labels)).collect()} == {0.5}
    assert quality.quality_scores(documents(spark, []), mixed).count() == 0


def test_isotonic_regression_is_the_nearest_rising_sequence():
    assert np.allclose(quality._isotonic(np.array([0.2, 0.1, 0.5, 0.4, 0.9]), np.array([1, 3, 1, 1, 2])), [0.125, 0.125, 0.45, 0.45, 0.9])
