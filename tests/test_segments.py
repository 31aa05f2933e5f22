from __future__ import annotations

import numpy as np

from adlytics.plans import segments


def _cost(points, centres):
    return ((points[:, None] - centres[None]) ** 2).sum(axis=2)


def test_segments_are_tight_and_users_are_in_the_nearest(spark, medium):
    rows = segments.visitor_segments_job(spark, medium).collect()
    points = np.log1p(np.array([[r.searches, r.clicks, r.orders, r.pays] for r in rows], float))
    own = np.array([r.segment for r in rows])
    assert sorted(set(own)) == list(range(5))
    centres = np.array([points[own == s].mean(axis=0) for s in range(5)])
    distances = _cost(points, centres)
    found = distances[np.arange(len(own)), own]
    assert (found <= distances.min(axis=1) * 1.001 ** 2 + 1e-12).all()
    rng, best = np.random.default_rng(1), np.inf
    for _ in range(30):  # plain k-means from random users
        other = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(50):
            nearest = _cost(points, other).argmin(axis=1)
            other = np.array([points[nearest == s].mean(axis=0) if (nearest == s).any() else other[s] for s in range(5)])
        best = min(best, _cost(points, other).min(axis=1).sum())
    assert found.sum() <= 1.2 * best


def test_few_users_and_no_lines(spark):
    # Log lines made up for the test.
    lines = spark.createDataFrame([(f"d_{u}_s_1_t_null_4_1_null_null_null_null_3",) for u in "aab"] + [("short",)], "line string")
    found = {r.user_id: (r.clicks, r.segment) for r in segments.visitor_segments(lines).collect()}
    assert {u: c for u, (c, _) in found.items()} == {"a": 2, "b": 1} and found["a"][1] != found["b"][1]
    assert segments.visitor_segments(lines.limit(0)).count() == 0


def test_few_points_are_one_task(spark, medium, monkeypatch):
    fit, found = segments.KMeans.fit, []
    monkeypatch.setattr(segments.KMeans, "fit", lambda self, points: found.append(points.rdd.getNumPartitions()) or fit(self, points))
    segments.visitor_segments_job(spark, medium)
    assert set(found) == {1}
