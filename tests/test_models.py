"""K-means profiles against a plain Lloyd's loop, and the direction classifier on held-out bars."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tickertape.plans import jobs
from tickertape.plans.pipeline import over_current_fact

from conftest import data_dir, duck

FEATURES_SQL = """
SELECT ticker, avg(r) AS mean_return, stddev_samp(r) AS volatility
FROM (SELECT ticker, CAST(daily_return_pct AS DOUBLE) AS r FROM current_fact
      WHERE daily_return_pct IS NOT NULL AND NOT starts_with(ticker, '^')) AS returns_
GROUP BY ticker HAVING count(*) >= 60
"""


def _lloyd(z: np.ndarray, k: int, rounds: int = 100):
    centres = z[:k].copy()
    assigned = None
    for _ in range(rounds):
        d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assigned is not None and (new == assigned).all():
            break
        assigned = new
        for j in range(k):
            if (assigned == j).any():
                centres[j] = z[assigned == j].mean(axis=0)
    return assigned, np.sqrt(((z - centres[assigned]) ** 2).sum(axis=1))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_kmeans_matches_a_plain_loop(spark, folder):
    feats = duck(data_dir(folder), over_current_fact(FEATURES_SQL)).sort_values("ticker").reset_index(drop=True)
    x = feats[["mean_return", "volatility"]].to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    k = min(5, len(feats))
    clusters, distances = _lloyd(z, k)
    want = {t: (int(c), float(d)) for t, c, d in zip(feats["ticker"], clusters, distances)}
    got = {r.ticker: (r.cluster, r.distance) for r in jobs.kmeans_return_profiles(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    for t, (c, d) in want.items():
        assert got[t][0] == c, t
        assert math.isclose(got[t][1], d, rel_tol=1e-6, abs_tol=1e-9), t


def test_classifier_scores_every_bar_and_is_measured_on_held_out_bars(spark):
    d = data_dir("sf0.001")
    scored = jobs.return_direction_classifier(spark, d)
    bars = duck(d, over_current_fact("SELECT count(*) AS n FROM current_fact"))["n"][0]
    rows = scored.collect()
    assert len(rows) == bars
    assert all(0.0 <= r.probability_up <= 1.0 for r in rows)
    assert all(r.predicted_up == (r.probability_up > 0.5) for r in rows if r.probability_up != 0.5)
    held_out = [r for r in rows if r.sample == "test" and r.next_return_positive is not None]
    assert held_out
    accuracy = sum(r.predicted_up == r.next_return_positive for r in held_out) / len(held_out)
    base = sum(r.next_return_positive for r in held_out) / len(held_out)
    # Daily directions are close to a coin toss; the model must at least not do
    # clearly worse than always guessing the less common side.
    assert accuracy >= min(base, 1 - base) - 0.05
