"""Groups of guests who book and spend alike, found without preset rules.

Measures with very different scales become ranks from 0 to 1. k-means starts
from the best of many runs on a bounded sample of guests and then goes on over
all guests, one pass per round, until nobody changes groups. Ranks are kept as
whole numbers, so sums and with them the groups are the same however the rows
are dealt out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import utc_date
from staylens.operators.customers import customer_summary
from staylens.operators.ranking import global_rank
from staylens.plans.session import reliable_checkpoint

SAMPLE = 20_000  # guests that the starting centres are fitted on
HALVES = 10  # random halves that the groups are looked for in again
_RUNS, _HALF_RUNS, _ROUNDS = 20, 4, 300
_PLACES = [f"place{i}" for i in range(5)]


def guest_measures(customers: DataFrame, bookings: DataFrame, payments: DataFrame, service_usage: DataFrame) -> DataFrame:
    """``customer_id`` and five ``measures``: bookings, share cancelled, room and service spend, mean days booked ahead."""
    ahead = bookings.groupBy("customer_id").agg(F.avg(F.datediff("check_in", utc_date("created_at"))).alias("ahead"))
    columns = ["booking_count", F.col("cancelled_count") / F.col("booking_count"), "room_spend", "service_spend", "ahead"]
    values = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("double"), F.lit(0.0)) for c in columns]
    profiles = customer_summary(customers, bookings, payments, service_usage)
    return profiles.join(ahead, "customer_id", "left").select("customer_id", F.array(*values).alias("measures"))


def rank_places(measures: DataFrame) -> DataFrame:
    """Each guest's rank in every measure as a whole number: twice the guests below plus those level, of ``of`` = twice all."""
    stacked = measures.select("customer_id", F.posexplode("measures").alias("measure", "value"))
    ranked = global_rank(stacked, [F.col("measure"), F.col("value"), F.col("customer_id")])
    # Every measure has a row for each guest, so the ranks of the earlier measures come off.
    guests = F.col("_n") / len(_PLACES)
    level = ranked.groupBy("measure", "value").agg(
        (F.min("_rank") + F.max("_rank") - 1 - 2 * F.col("measure") * F.first(guests)).cast("long").alias("place"),
        F.first(2 * guests).cast("long").alias("of"),
    )
    placed = ranked.select("customer_id", "measure", "value").join(level, ["measure", "value"])
    return placed.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("measure") == i, F.col("place"))).alias(name) for i, name in enumerate(_PLACES)], F.max("of").alias("of")
    )


def _points(rows) -> np.ndarray:
    """Places of a batch or table as whole numbers, a row per guest."""
    return np.column_stack([np.asarray(rows[name]) for name in _PLACES]).astype(np.int64)


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, the first of equally near ones, and its squared distance."""
    distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centres])
    nearest = distances.argmin(axis=0)
    return nearest, distances[nearest, np.arange(len(points))]


def _fit(points: np.ndarray, k: int, seed: int, runs: int = _RUNS) -> np.ndarray:
    """Centres of the best of several k-means runs on these points; fewer than ``k`` if fewer points differ."""
    draw, best, least = np.random.default_rng(seed), points[:1], np.inf
    for _ in range(runs):
        centres = points[draw.integers(len(points))][None]
        while len(centres) < k and (far := _nearest(points, centres)[1]).any():
            centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum())]])
        for _ in range(_ROUNDS):
            own, far = _nearest(points, centres)
            moved = np.array([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(len(centres))])
            if np.allclose(moved, centres, atol=1e-12):
                break
            centres = moved
        if far.sum() < least - 1e-12:
            best, least = centres, far.sum()
    return best


def _sums(places: DataFrame, centres: np.ndarray, of: int) -> dict[int, list[int]]:
    """By nearest centre: the number of guests and the exact sums of their places."""

    def tasks(batches):
        for batch in batches:
            if batch.num_rows:
                points = _points(batch)
                own = _nearest(points / of, centres)[0]
                for c in np.unique(own).tolist():
                    chosen = points[own == c]
                    yield pa.record_batch({"cluster": [c], "n": [len(chosen)], **{p: [s] for p, s in zip(_PLACES, chosen.sum(axis=0).tolist())}})

    schema = ", ".join(f"{c} long" for c in ["cluster", "n", *_PLACES])
    wide = [F.sum(F.col(c).cast("decimal(38,0)")) for c in ["n", *_PLACES]]
    return {r[0]: [int(x) for x in r[1:]] for r in places.mapInArrow(tasks, schema).groupBy("cluster").agg(*wide).collect()}


def _farthest(places: DataFrame, centres: np.ndarray, of: int) -> np.ndarray | None:
    """The guest farthest from every centre, ties by id; None if all guests lie on one."""
    def squared(c):
        return sum((F.col(p) / of - float(x)) ** 2 for p, x in zip(_PLACES, c))

    distance = F.array_min(F.array(*[squared(c) for c in centres]))
    row = places.orderBy(distance.desc(), "customer_id").select(*_PLACES, distance.alias("distance")).first()
    return np.array(row[:-1]) / of if row.distance > 1e-18 else None


def _settle(places: DataFrame, centres: np.ndarray, of: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Move centres to the mean of their guests until they stay. Gives the centres, those means and the sizes."""
    for _ in range(_ROUNDS):
        sums = _sums(places, centres, of)
        means = np.array([np.array([x / (n * of) for x in total]) for _, (n, *total) in sorted(sums.items())])
        if len(means) < k and (other := _farthest(places, means, of)) is not None:
            centres = np.vstack([means, other])
        elif len(means) == len(centres) and np.abs(means - centres).max() < 1e-8:
            break
        else:
            centres = means
    return centres, means, np.array([n for _, (n, *_) in sorted(sums.items())])


def _stability(places: DataFrame, sample: pa.Table, centres: np.ndarray, of: int, k: int) -> np.ndarray:
    """How much of each group random halves of the guests show again: the mean overlap with the likest group of a half."""
    points, bits = _points(sample) / of, np.asarray(sample["bits"])
    halves = [(h, _fit(own, k, h, _HALF_RUNS)) for h in range(HALVES) if len(own := points[(bits >> h) & 1 == 1])]

    def tasks(batches):
        for batch in batches:
            if batch.num_rows:
                points, bits = _points(batch) / of, np.asarray(batch["bits"])
                own = _nearest(points, centres)[0]
                for h, other in halves:
                    inside = (bits >> h) & 1 == 1
                    if inside.any():
                        pair, n = np.unique(own[inside] * k + _nearest(points[inside], other)[0], return_counts=True)
                        yield pa.record_batch({"half": np.full(len(pair), h), "pair": pair, "n": n})

    overlap = np.zeros((HALVES, len(centres), k))
    for half, pair, n in places.mapInArrow(tasks, "half long, pair long, n long").groupBy("half", "pair").agg(F.sum("n")).collect():
        overlap[half, pair // k, pair % k] = n
    either = overlap.sum(axis=2, keepdims=True) + overlap.sum(axis=1, keepdims=True) - overlap
    alike = np.divide(overlap, either, out=np.zeros_like(overlap), where=either > 0).max(axis=2)
    present = overlap.sum(axis=2) > 0
    return alike.sum(axis=0) / np.maximum(present.sum(axis=0), 1)


def guest_clusters(measures: DataFrame, k: int = 5) -> DataFrame:
    """``k`` groups of guests with alike ``measures`` (see :func:`guest_measures`), and how far each can be relied on.

    ``cluster`` is 1 for the largest group, ``distance`` how far a guest is from
    the group's mean, and ``stability`` from 0 to 1 how much of the group is
    found again in random halves of the guests. There are fewer groups if fewer
    guests differ.
    """
    places = reliable_checkpoint(rank_places(measures).withColumn("bits", F.xxhash64(F.lit(3), "customer_id")))
    sample = places.orderBy(F.xxhash64("customer_id"), "customer_id").limit(SAMPLE).toArrow()
    if not sample.num_rows:
        return places.selectExpr("customer_id", "1 AS cluster", "0D AS distance", "0D AS stability")
    of = sample["of"][0].as_py()
    centres, means, sizes = _settle(places, _fit(_points(sample) / of, k, 0), of, k)
    stability = _stability(places, sample, centres, of, k)
    number = np.empty(len(sizes), np.int64)
    number[np.lexsort([*means.T[::-1], -sizes])] = np.arange(1, len(sizes) + 1)

    def tasks(batches):
        for batch in batches:
            if batch.num_rows:
                points = _points(batch) / of
                own = _nearest(points, centres)[0]
                distance = np.sqrt(((points - means[own]) ** 2).sum(axis=1))
                columns = [batch.column("customer_id"), pa.array(number[own], pa.int32()), pa.array(distance), pa.array(stability[own])]
                yield pa.record_batch(columns, ["customer_id", "cluster", "distance", "stability"])

    return places.mapInArrow(tasks, "customer_id long, cluster int, distance double, stability double")
