"""Intervals, rankings and change points against truths that the tests make up."""

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest

from skillcast.operators import evidence

GRADES = ["grade_rain", "grade_wind_speed", "grade_wind_dir", "grade_temp_max", "grade_temp_min"]
DAY = dt.date(2021, 5, 1)


def scored(spark, rows):
    """Scored pairs from (lead_day, day, locality, grade of rain); other measures stay ungraded."""
    columns = "lead_day int, day date, locality string, " + ", ".join(f"{g} int" for g in GRADES)
    return spark.createDataFrame([(*r, None, None, None, None) for r in rows], columns)


def test_intervals_cover_the_truth_about_as_often_as_stated():
    rng = np.random.default_rng(3)
    covered = 0
    for trial in range(200):
        chance = rng.beta(6, 3, 60)  # a day's weather makes all its forecasts easy or hard
        counts = np.stack([rng.binomial(40, chance), np.zeros(60, int)], axis=1)
        counts[:, 1] = 40 - counts[:, 0]
        low, high = evidence.share_bounds(counts, draws=1000, seed=trial)
        covered += low[0] <= 6 / 9 <= high[0]
    assert 0.88 <= covered / 200 <= 0.99


def test_intervals_of_shares(spark):
    pick = random.Random(4)
    rows = [(1, DAY + dt.timedelta(d), "a", pick.choice([2, 3, 3, None])) for d in range(40) for _ in range(pick.randrange(1, 9))]
    rows += [(2, DAY, "a", 3), (2, DAY, "b", 3), (2, DAY, "b", None)]
    once = evidence.grade_share_intervals(scored(spark, rows)).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, evidence.grade_share_intervals(scored(spark, rows * 3)).collect()))
    found = {(r.lead_day, r.grade): r for r in once}
    assert set(found) == {(1, 2), (1, 3), (2, 3)}
    assert tuple(found[2, 3]) == (2, "rain", 3, 1, 1.0, 1.0, 1.0)
    graded = [g for lead, _, _, g in rows if lead == 1 and g]
    assert found[1, 3].fraction == graded.count(3) / len(graded) and found[1, 3].low < found[1, 3].fraction < found[1, 3].high


def log_likelihood(a, b, graded, hits):
    beta = lambda x, y: math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(a + h, b + n - h) - beta(a, b) for n, h in zip(graded.tolist(), hits.tolist()))


@pytest.mark.parametrize("truth", [(8, 3), (0.5, 0.4), (60, 20), (2, 30)])
def test_prior_is_the_likeliest(truth):
    rng = np.random.default_rng(6)
    graded = rng.integers(1, 120, 300)
    hits = rng.binomial(graded, rng.beta(*truth, 300))
    a, b = evidence.beta_prior(graded, hits, np.ones(300, int))
    best = log_likelihood(a, b, graded, hits)
    for da, db in ((1.01, 1), (0.99, 1), (1, 1.01), (1, 0.99), (1.01, 1.01), (0.99, 0.99)):
        assert log_likelihood(a * da, b * db, graded, hits) < best


def test_prior_without_differences():
    even = np.array([10, 20, 30])
    assert evidence.beta_prior(even, even // 2, np.ones(3, int)) is None
    assert evidence.beta_prior(even, even, np.ones(3, int)) is None
    assert evidence.beta_prior(even, even * 0, np.ones(3, int)) is None
    assert evidence.beta_prior(np.array([1]), np.array([1]), np.array([5])) is None


def test_shrunk_shares_predict_held_out_days_better():
    rng = np.random.default_rng(7)
    share = rng.beta(9, 4, 400)
    graded = rng.integers(1, 15, 400)
    hits, later = rng.binomial(graded, share), rng.binomial(50, share) / 50
    a, b = evidence.beta_prior(graded, hits, np.ones(400, int))
    assert np.mean(((hits + a) / (graded + a + b) - later) ** 2) < 0.6 * np.mean((hits / graded - later) ** 2)


def test_few_forecasts_put_no_locality_first(spark):
    rows = [(1, DAY, "lucky", 3)]
    for name, hits in (("good", 90), ("fair", 70), ("poor", 40)):
        rows += [(1, DAY, name, 3 if i < hits else 1) for i in range(100)]
    rows += [(1, DAY, "none", None), (2, DAY, "poor", 3)]
    found = evidence.locality_ranking(scored(spark, rows)).orderBy("rank").collect()
    assert [(r.locality, r.graded, r.hits) for r in found] == [("good", 100, 90), ("lucky", 1, 1), ("fair", 100, 70), ("poor", 100, 40)]


def cheapest(values, penalty=3.0):
    """All ways to cut, the plain way."""
    n = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0
    best = None
    for count in range(n):
        for cuts in combinations(range(1, n), count):
            runs = np.split(values, cuts)
            cost = sum(((r - r.mean()) ** 2).sum() for r in runs) + count * penalty * noise * np.log(n)
            if best is None or cost < best[0] - 1e-9:
                best = (cost, [0, *cuts])
    return best[1]


def test_change_points_match_all_ways_to_cut():
    rng = np.random.default_rng(9)
    for _ in range(60):
        values = rng.integers(0, 4, rng.integers(1, 11)) / 2
        assert evidence.change_points(values) == cheapest(values), values


def test_planted_shifts_are_found_to_the_day(spark):
    rng = np.random.default_rng(2)
    level = np.repeat([2.0, 2.6, 1.9], [40, 25, 60]) + rng.normal(0, 0.05, 125)
    rows = [("short", "rain", DAY + dt.timedelta(i), float(v)) for i, v in enumerate(level)]
    rows += [("short", "temp_max", DAY + dt.timedelta(i), float(2 + rng.normal(0, 0.2))) for i in range(300)]
    rows += [("extended", "rain", DAY, 2.0), ("extended", "rain", DAY + dt.timedelta(1), None)]
    found = evidence.forecast_quality_shifts(spark.createDataFrame(rows, "horizon string, measure string, day date, mean_grade double"))
    runs = found.orderBy("horizon", "measure", "first_day").collect()
    assert [(r.horizon, r.measure, (r.first_day - DAY).days, r.days) for r in runs] == [
        ("extended", "rain", 0, 1), ("short", "rain", 0, 40), ("short", "rain", 40, 25), ("short", "rain", 65, 60), ("short", "temp_max", 0, 300),
    ]
    assert [r.change is None for r in runs] == [True, True, False, False, True]
    assert runs[2].change == pytest.approx(runs[2].mean_grade - runs[1].mean_grade)
