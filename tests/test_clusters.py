"""Guest groups: ranks by hand, the laws of k-means, planted groups and independence from the order of rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from staylens.operators import clusters
from staylens.sources import HotelTables
from tests.conftest import data_path

MEASURES = "customer_id long, measures array<double>"


def _ranks(values):
    return np.array([[((x < v).sum() + (x == v).sum() / 2) / len(x) for v in x] for x in np.array(values).T]).T


def _cost(points, k, runs):
    draw, least = np.random.default_rng(99), np.inf
    for _ in range(runs):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(60):
            own = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(k)])
        least = min(least, ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return least


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_laws_hold_on_an_extract(spark, folder):
    t = HotelTables(spark, data_path(folder))
    measures = clusters.guest_measures(t.customers, t.bookings, t.payments, t.service_usage)
    rows = sorted(measures.collect())
    points = _ranks([r.measures for r in rows])
    found = {r.customer_id: r for r in clusters.guest_clusters(measures).collect()}
    assert sorted(found) == [r.customer_id for r in rows]
    own = np.array([found[r.customer_id].cluster for r in rows])
    sizes = [int((own == c).sum()) for c in range(1, 6)]
    assert sizes == sorted(sizes, reverse=True) and min(sizes) > 0 and own.max() == 5
    distances = np.stack([np.linalg.norm(points - points[own == c].mean(axis=0), axis=1) for c in range(1, 6)])
    mine = distances[own - 1, np.arange(len(own))]
    assert np.allclose(mine, [found[r.customer_id].distance for r in rows]) and (mine <= distances.min(axis=0) + 1e-6).all()
    assert (mine**2).sum() <= 1.01 * _cost(points, 5, 15)
    assert all(0 <= r.stability <= 1 for r in found.values()) and len({(r.cluster, r.stability) for r in found.values()}) == 5


def test_planted_groups_are_found_in_any_order_of_rows(spark):
    draw, rows = random.Random(4), []
    for i in range(300):
        group = 0 if i < 150 else 1 if i < 250 else 2
        rows.append((i, [1000.0 * (group == m) + draw.random() for m in range(3)] + [float(group)] * 2))
    first = {tuple(r) for r in clusters.guest_clusters(spark.createDataFrame(rows, MEASURES), 3).collect()}
    draw.shuffle(rows)
    again = {tuple(r) for r in clusters.guest_clusters(spark.createDataFrame(rows, MEASURES).repartition(7), 3).collect()}
    assert first == again
    assert all(cluster == (1 if i < 150 else 2 if i < 250 else 3) and stability > 0.95 for i, cluster, _, stability in first)


def test_centres_go_on_over_all_guests_after_a_small_sample(spark, monkeypatch):
    monkeypatch.setattr(clusters, "SAMPLE", 4)
    rows = [(i, [float(i % 10 // 2)] * 5) for i in range(200)]
    found = clusters.guest_clusters(spark.createDataFrame(rows, MEASURES)).collect()
    assert {r.cluster for r in found} == {1, 2, 3, 4, 5} and max(r.distance for r in found) < 1e-9


def test_few_different_guests_and_none(spark):
    same = clusters.guest_clusters(spark.createDataFrame([(i, [float(i % 2)] * 5) for i in range(9)], MEASURES)).collect()
    assert {(r.customer_id % 2, r.cluster, r.distance) for r in same} == {(0, 1, 0.0), (1, 2, 0.0)}
    assert clusters.guest_clusters(spark.createDataFrame([], MEASURES)).count() == 0
