"""Fits from merged triangular factors against NumPy on all rows.  All rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from skillcast.operators import models as md

COLUMNS = ("band", "rain_mm", "fc_temp_min", "fc_temp_max", "fc_rain_prob", "fc_rain_class", "fc_wind_class", "fc_wind_sector")
SCHEMA = "locality string, day date, band string, rain_mm double, fc_temp_min int, fc_temp_max int, "
SCHEMA += "fc_rain_prob int, fc_rain_class int, fc_wind_class int, fc_wind_sector int"
FORMULA = md.FORMULAS["rain_model_fit"]


def made_up_rows():
    pick = random.Random(8)
    rows = []
    for i in range(900):
        day = dt.date(2021, 4, 20) + dt.timedelta(pick.randrange(90))
        locality = "hot" if i % 3 == 0 else pick.choice(["a", "b", "c"])
        low, prob, rain = pick.randrange(-3, 15), pick.randrange(1, 5), pick.randrange(1, 4)
        if locality == "b":
            prob = rain  # so the two can't be told apart
        if prob == 4 and day.month < 6:
            prob = 3  # this level comes late
        wet = round(0.3 * prob + 0.1 * low + pick.random(), 3)
        band = pick.choice(["00-06", "06-12", "12-18", "18-24"])
        rows.append((locality, day, band, wet, low, low + pick.randrange(3, 12), prob, rain, pick.randrange(1, 3), 1))
    rows += [("few", dt.date(2021, 5, 1), "00-06", 1.0, 3, 9, 1, 1, 1, 1)] * 3
    return rows + rows[:50]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


def dicts(rows):
    return [r.asDict() for r in rows.collect()]


def design(rows, levels, without=None):
    out = []
    for r in rows:
        line = [1.0]
        for c in ("band", "fc_rain_prob", "fc_rain_class", "fc_wind_class"):
            line += [float(r[c] == level) * (c != without) for level in levels[c][1:]]
        out.append(line + [r[c] * (c != without) for c in ("fc_temp_min", "fc_temp_max")])
    return np.array(out, dtype=float), np.array([r["rain_mm"] for r in rows])


def held_out_errors(fitted, tested, levels, without=None):
    """Errors of rows whose levels were all fitted on, and the number of other rows."""
    known = {c: {r[c] for r in fitted} for c in levels}
    seen = [r for r in tested if all(r[c] in known[c] for c in levels)]
    x, y = design(fitted, levels, without)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    x, actual = design(seen, levels, without)
    return x @ beta - actual, len(tested) - len(seen), actual - y.mean()


def all_levels(rows):
    return {c: sorted({r[c] for r in rows}) for c in ("band", "fc_rain_prob", "fc_rain_class", "fc_wind_class")}


def test_backtest_equals_separate_fits(rows):
    every = dicts(rows)
    got = md.backtest_by_month("rain_model_fit", rows.withColumn("month", F.trunc("day", "month"))).collect()
    assert len(got) == 3 and max(r.unseen_rows for r in got) > 0
    for r in got:
        fitted = [x for x in every if x["day"] < r.month]
        tested = [x for x in every if (x["day"].year, x["day"].month) == (r.month.year, r.month.month)]
        errors, unseen, plain = held_out_errors(fitted, tested, all_levels(every))
        assert (r.train_rows, r.test_rows, r.unseen_rows) == (len(fitted), len(tested), unseen)
        want = [errors.mean(), abs(errors).mean(), (errors**2).mean() ** 0.5, abs(plain).mean(), (plain**2).mean() ** 0.5]
        assert [r.bias, r.mae, r.rmse, r.baseline_mae, r.baseline_rmse] == pytest.approx(want, abs=1e-9)


def test_input_value_equals_separate_fits(rows):
    every = dicts(rows)
    got = {r.left_out: r for r in md.input_value("rain_model_fit", rows).collect()}
    fold = lambda r: (r["day"] - dt.date(1970, 1, 1)).days % 5
    assert set(got) == {"none", *FORMULA.inputs}
    for left_out, r in got.items():
        parts = [
            held_out_errors([x for x in every if fold(x) != f], [x for x in every if fold(x) == f], all_levels(every), left_out)
            for f in range(5)
        ]
        errors = np.concatenate([p[0] for p in parts])
        assert (r.test_rows, r.unseen_rows) == (len(errors), sum(p[1] for p in parts))
        assert [r.mae, r.rmse] == pytest.approx([abs(errors).mean(), (errors**2).mean() ** 0.5], abs=1e-9)
        assert r.rmse_gain == pytest.approx(r.rmse - got["none"].rmse, abs=1e-9)


def test_models_of_localities_name_dependent_terms(rows):
    every = dicts(rows)
    found = md.models_by("locality", "rain_model_fit", rows).collect()
    for locality in ("hot", "a", "b", "c", "few"):
        got = [r for r in found if r.locality == locality]
        x, y = design([r for r in every if r["locality"] == locality], all_levels(every))
        assert len(got) == x.shape[1] and {r.rows for r in got} == {len(y)}
        ranks = [0, *(np.linalg.matrix_rank(x[:, : i + 1]) for i in range(x.shape[1]))]
        kept = [i for i in range(x.shape[1]) if ranks[i + 1] > ranks[i]]
        assert [i for i, r in enumerate(got) if not r.dropped] == kept
        beta = np.linalg.lstsq(x[:, kept], y, rcond=None)[0]
        assert [got[i].estimate for i in kept] == pytest.approx(beta, abs=2e-6)
        freedom, left = len(y) - len(kept), y - x[:, kept] @ beta
        spread = np.diag(np.linalg.inv(x[:, kept].T @ x[:, kept])) * (left @ left) / freedom
        assert [got[i].std_error for i in kept] == pytest.approx(spread**0.5, abs=2e-6)
        assert all(r.estimate is None and r.std_error is None for r in got if r.dropped)
    assert any(r.dropped for r in found if r.locality == "b" and r.term.startswith("fc_rain_class"))


def test_summary_of_a_singular_design(spark, rows):
    scored = rows.filter("locality = 'b'").withColumns({"horizon": F.lit("short"), "grade_rain": F.lit(1)})
    summary = md.summary_rows(md.fit_formula("rain_model_fit", scored))
    kept = [r for r in summary if r[2] is not None]
    assert 0 < len(kept) < len(summary)
    assert all(r[3] > 0 and 0 <= r[5] <= 1 and 0 < r[6] < 1 and r[7] < r[6] for r in kept)


def test_no_rows(rows):
    none = rows.limit(0)
    assert md.backtest_by_month("rain_model_fit", none.withColumn("month", F.trunc("day", "month"))).count() == 0
    assert {(r.test_rows, r.rmse) for r in md.input_value("rain_model_fit", none).collect()} == {(0, None)}
    assert md.models_by("locality", "rain_model_fit", none).count() == 0
