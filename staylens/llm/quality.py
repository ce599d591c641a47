"""Text quality learned from labelled documents.

A text is described by a few statistics: how long it is, what kinds of
characters it has, how long its words are and how often words repeat. Random
Fourier features of these approximate a Gaussian kernel, so ridge regression on
them can bend around the good texts. Its normal equations are sums over the
labelled rows, which tasks add up for their partitions; the driver only solves
them. They are summed in folds, so that every labelled row also gets a score
from a model that has not seen it. Isotonic regression on those scores turns
scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.buffers import TextSlice, hash_spans, mix, text_slices
from staylens.llm.rows import documents, with_missing_ids
from staylens.plans.session import reliable_checkpoint

FOURIER_FEATURES = 384
KERNEL_WIDTH = 6.0  # in standard deviations of the statistics
RIDGE = 0.3
FOLDS = 5
_STEPS = 500  # score steps per unit that calibration tells apart
_FARTHEST = 6.0  # standard deviations beyond which statistics are cut off

_CLASSES = 9
_CLASS = np.full(256, 8, np.uint8)  # not ASCII
_CLASS[:128] = 7  # other symbols
for _number, _characters in enumerate((b" \t", b"\n\r\x0b\x0c", range(97, 123), range(65, 91), range(48, 58), b".,", b";:!?'\"()-")):
    _CLASS[list(_characters)] = _number
_BLANK, _UPPER, _SYMBOL = 2, 3, 7  # classes below _BLANK are white space


def _distinct(values: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """Different values in each row."""
    first = np.unique(mix(values + mix(row.astype(np.uint64))), return_index=True)[1]
    return np.bincount(row[first], minlength=n)


def _statistics(part: TextSlice) -> np.ndarray:
    n, kind = len(part.doc_ids), _CLASS[part.data]
    size = np.diff(part.offsets)
    row = np.repeat(np.arange(n), size)
    counts = np.bincount(row * _CLASSES + kind, minlength=n * _CLASSES).reshape(n, _CLASSES)
    inside, edge = kind >= _BLANK, np.zeros(len(kind) + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    row, length = row[starts], (ends - starts).astype(float)
    words, hashes = np.bincount(row, minlength=n), hash_spans(part.data, starts, ends)
    paired = np.flatnonzero(row[1:] == row[:-1])
    pairs = mix(hashes[paired] + mix(hashes[paired + 1]))
    some, some_pairs = np.maximum(words, 1), np.maximum(words - 1, 1)

    def share(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(row, chosen, n) / some

    mean = share(length)
    different = _distinct(hashes, row, n)
    return np.column_stack([
        np.log1p(size), np.log1p(words),
        np.sqrt(counts / np.maximum(size, 1)[:, None]),
        np.log1p(mean), np.log1p(np.sqrt(np.maximum(share(length**2) - mean**2, 0))),
        share(kind[ends - 1] == _SYMBOL), share(kind[starts] == _UPPER), share(length == 1),
        np.bincount(row[paired], hashes[paired] == hashes[paired + 1], n) / some_pairs,
        different / some, np.log1p(different) / np.log1p(some), _distinct(pairs, row[paired], n) / some_pairs,
    ])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every whole text; null texts are empty, missing ids the smallest number."""

    def tasks(batches):
        for part in text_slices(batches):
            found = _statistics(part)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.record_batch({"doc_id": pa.array(part.doc_ids), "statistics": lists})

    return documents(docs).mapInArrow(tasks, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Steps from statistics to a probability; ``levels`` belong to the scores ``steps``, in between they are joined by lines."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        near = np.clip((statistics - self.mean) / self.scale, -_FARTHEST, _FARTHEST)
        return np.column_stack([np.cos(near @ self.waves + self.shift) * np.sqrt(2 / len(self.shift)), np.ones(len(near))])

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, self.steps, self.levels)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(examples: DataFrame, values) -> dict[int, np.ndarray]:
    """Sums over all rows of the matrices that ``values`` makes of a batch, by key; only sums leave a task."""

    def tasks(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for key, matrix in values(batch):
                    for i, line in enumerate(matrix):
                        sums[key, i] = sums.get((key, i), 0) + line
        if sums:
            yield pa.record_batch({
                "key": [k for k, _ in sums], "line": [i for _, i in sums], "total": pa.array([v.tolist() for v in sums.values()]),
            })

    def add(table: pa.Table) -> pa.Table:
        total = np.sort(_matrix(table["total"].combine_chunks()), axis=0).sum(axis=0)  # the same in any order of tasks
        return pa.table({"key": table["key"][:1], "line": table["line"][:1], "total": pa.array([total.tolist()])})

    schema = "key long, line long, total array<double>"
    lines = examples.mapInArrow(tasks, schema).groupBy("key", "line").applyInArrow(add, schema).orderBy("key", "line").collect()
    return {key: np.array([r.total for r in lines if r.key == key]) for key in {r.key for r in lines}}


def _isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``value``: neighbours that fall are pooled until none does."""
    pools: list[list[float]] = []
    for v, w in zip(value.tolist(), weight.tolist()):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            pools.append([(a[0] * a[1] + b[0] * b[1]) / (a[1] + b[1]), a[1] + b[1], a[2] + b[2]])
    return np.concatenate([np.full(n, v) for v, _, n in pools])


def train(labelled: DataFrame, features: int = FOURIER_FEATURES) -> QualityModel | None:
    """Fit a model on all rows of ``labelled``: ``doc_id``, ``statistics`` and ``quality``, 1 for good and 0 for bad.

    Rows without a label are left out. Without any labelled row there is no model.
    """
    rows = labelled.where("quality IS NOT NULL").select(
        "statistics", F.col("quality").cast("double").alias("quality"), F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(FOLDS)).alias("fold")
    )

    def moments(batch):
        x = _matrix(batch.column("statistics"))
        return [(0, np.vstack([np.full(x.shape[1], float(len(x))), x.sum(axis=0), (x**2).sum(axis=0)]))]

    sums = _summed(rows, moments)
    if not sums:
        return None
    n, total, squares = sums[0]
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0))
    draw = np.random.default_rng(20)
    model = QualityModel(
        mean, np.where(spread > 1e-9, spread, 1.0), draw.normal(0, 1 / KERNEL_WIDTH, (len(mean), features)),
        draw.uniform(0, 2 * np.pi, features), np.zeros(0), np.zeros(0), np.zeros(0),
    )

    def equations(batch):
        z, y, fold = model.features(_matrix(batch.column("statistics"))), batch.column("quality").to_numpy(), batch.column("fold").to_numpy()
        for f in np.unique(fold).tolist():
            own = z[fold == f]
            yield f, own.T @ np.column_stack([own, y[fold == f]])

    folds = _summed(rows, equations)

    def solved(sums: np.ndarray) -> np.ndarray:
        penalty = np.full(len(sums), RIDGE)
        penalty[-1] = 1e-6
        return np.linalg.solve(sums[:, :-1] + np.diag(penalty), sums[:, -1])

    everything = sum(folds.values())
    unseen = {f: solved(everything - own) if len(folds) > 1 else solved(own) for f, own in folds.items()}

    def judged(batches):
        for batch in batches:
            if batch.num_rows:
                z, fold = model.features(_matrix(batch.column("statistics"))), batch.column("fold").to_numpy()
                score = np.einsum("ij,ij->i", z, np.array([unseen[f] for f in fold.tolist()]))
                yield pa.record_batch({"step": np.round(np.clip(score, -1, 2) * _STEPS).astype(np.int64), "quality": batch.column("quality")})

    scores = rows.mapInArrow(judged, "step long, quality double").groupBy("step").agg(F.avg("quality"), F.count("*")).orderBy("step").collect()
    step, value, weight = (np.array(c, float) for c in zip(*scores))
    return QualityModel(
        model.mean, model.scale, model.waves, model.shift, solved(everything), step / _STEPS, np.clip(_isotonic(value, weight), 0, 1)
    )


def score(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good; 0.5 without a model."""
    if model is None:
        return statistics.select("doc_id", F.lit(0.5).alias("score"))

    def tasks(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.probability(_matrix(batch.column("statistics")))})

    return statistics.select("doc_id", "statistics").mapInArrow(tasks, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs`` by a model of ``labels`` (``doc_id``, ``quality``), of which all rows are learned from.

    Empty and null texts get a score like any other. Labels of unknown documents
    and rows without an id teach nothing.
    """
    statistics = reliable_checkpoint(text_statistics(docs))
    labels = labels.where("doc_id IS NOT NULL").select("doc_id", "quality")
    return with_missing_ids(score(statistics, train(statistics.join(labels, "doc_id"))))
