"""Rainfall models against NumPy least squares, and storage round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillcast.operators import models as md
from skillcast.operators.scoring import verification_scoring
from skillcast.sources.tables import read_table


@pytest.fixture(scope="module")
def scored(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    fc = read_table(spark, sf001, "forecasts")
    return verification_scoring(obs, fc).persist()


def _design(rows, formula, levels):
    x, y = [], []
    for r in rows:
        feats = []
        for c in formula.inputs:
            if c in formula.categorical:
                feats += [1.0 if r[c] == lv else 0.0 for lv in levels[c][1:]]
        feats += [float(r[c]) for c in formula.numeric]
        x.append([1.0] + feats)
        y.append(float(r[formula.response]))
    return np.array(x), np.array(y)


@pytest.mark.parametrize("name", sorted(md.FORMULAS))
def test_fit_matches_numpy(scored, name):
    fitted = md.fit_formula(name, scored)
    formula = md.FORMULAS[name]
    rows = formula.rows(scored).collect()
    x, y = _design(rows, formula, fitted.levels)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = dict(fitted.coefficients())
    names = ["intercept"] + fitted.terms
    assert set(got) == set(names)
    assert fitted.rows == len(rows)
    for n, b in zip(names, beta):
        assert got[n] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_levels_sorted_and_baseline_dropped(scored):
    fitted = md.fit_formula("rain_model_fit", scored)
    assert fitted.levels["band"] == sorted(fitted.levels["band"])
    assert not any(t.startswith(f"band={fitted.levels['band'][0]}") for t in fitted.terms)
    assert fitted.terms[-2:] == ["fc_temp_min", "fc_temp_max"]


def test_summary_statistics(spark, scored):
    fitted = md.fit_formula("lm_rain_on_forecast", scored)
    rows = md.FORMULAS["lm_rain_on_forecast"].rows(scored).collect()
    x, y = _design(rows, md.FORMULAS["lm_rain_on_forecast"], fitted.levels)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, p = x.shape
    sigma2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    table = {r.term: r for r in md.summary_table(spark, [fitted]).collect()}
    names = ["intercept"] + fitted.terms
    for name, b, s in zip(names, beta, se):
        assert table[name].std_error == pytest.approx(s, rel=1e-6)
        assert table[name].t_value == pytest.approx(b / s, rel=1e-6)
    assert table["intercept"].r_squared == pytest.approx(r2, rel=1e-9)
    assert table["intercept"].adj_r_squared == pytest.approx(1 - (1 - r2) * (n - 1) / (n - p), rel=1e-9)
    assert table["intercept"].rows == n


def test_reload_gives_identical_predictions(spark, scored, scratch):
    fitted = md.fit_formula("rain_model_fit", scored)
    rows = md.rain_training_rows(scored)
    before = md.predictions(fitted.model, rows).select("prediction").collect()
    md.save_fitted(fitted, scratch + "/model")
    after = md.predictions(md.load_model(scratch + "/model"), rows).select("prediction").collect()
    assert before == after


def test_scenarios(spark, scored):
    levels = md.category_levels(md.rain_training_rows(scored), [c for _, c in md.SCENARIO_CATEGORIES])
    scen = spark.createDataFrame(
        [(1, 0, 0, 0, 0, 10.0, 20.0), (2, 99, 99, 99, 99, 10.0, 20.0), (3, 1, 1, 1, 1, None, 20.0)],
        "scenario_id bigint, band_choice int, prob_choice int, intensity_choice int, wind_choice int, temp_min double, temp_max double",
    )
    enc = {r.scenario_id: r for r in md.scenario_encoding(scen, levels).collect()}
    assert enc[1].band == levels["band"][0] and enc[2].band == levels["band"][-1]
    assert enc[2].fc_wind_class == levels["fc_wind_class"][-1]
    assert enc[3].fc_rain_prob == levels["fc_rain_prob"][min(1, len(levels["fc_rain_prob"]) - 1)]
    fitted = md.fit_formula("rain_model_fit", scored)
    est = {r.scenario_id: r for r in md.rain_estimates(fitted.model, md.scenario_encoding(scen, levels)).collect()}
    assert est[3].prediction is None and est[3].estimate is None
    coef = dict(fitted.coefficients())
    e = enc[1]
    want = coef["intercept"] + 10.0 * coef["fc_temp_min"] + 20.0 * coef["fc_temp_max"]
    for c in ("band", "fc_rain_prob", "fc_rain_class", "fc_wind_class"):
        want += coef.get(f"{c}={getattr(e, c)}", 0.0)
    assert est[1].prediction == pytest.approx(want, rel=1e-9)
    t = 24 * max(want, 0)
    assert est[1].estimate == pytest.approx(0.0 if t < 1 else t, rel=1e-9)


def test_encoding_shape(scored):
    rows = md.rain_training_rows(scored)
    formula = md.FORMULAS["rain_model_fit"]
    levels = md.category_levels(rows, [c for c in formula.inputs if c in formula.categorical])
    enc = md.encode_features(rows, formula, levels)
    widths = {r[0] for r in enc.select(F.size("features")).distinct().collect()}
    assert widths == {sum(len(levels[c]) - 1 for c in formula.categorical) + 2}


def test_formula_predict_matches_numpy(spark, sf001):
    from skillcast.plans import models as jobs

    got = {r.scenario_id: r for r in jobs.formula_predict(spark, sf001).collect()}
    scored = jobs.stored_scored(spark, sf001)
    rows = md.forecast_model_rows(scored).collect()
    rain_f, grade_f = md.FORMULAS["lm_rain_on_forecast"], md.FORMULAS["lm_grade_on_forecast"]
    levels = sorted({r.fc_rain_prob for r in rows})
    x_r, y_r = _design(rows, rain_f, {})
    b_r, *_ = np.linalg.lstsq(x_r, y_r, rcond=None)
    x_g, y_g = _design(rows, grade_f, {"fc_rain_prob": levels})
    b_g, *_ = np.linalg.lstsq(x_g, y_g, rcond=None)
    for s in spark.read.parquet(f"{sf001}/scenarios.parquet").collect():
        r = got[s.scenario_id]
        prob = levels[min(max(s.prob_choice, 0), len(levels) - 1)]
        assert r.fc_rain_prob == prob
        if s.temp_min is None or s.temp_max is None:
            assert r.predicted_rain is None and r.predicted_grade is None
            continue
        rain = b_r @ [1.0, s.temp_min, s.temp_max, prob]
        dummies = [1.0 if prob == lv else 0.0 for lv in levels[1:]]
        grade = b_g @ [1.0, *dummies, s.temp_min, s.temp_max]
        assert r.predicted_rain == pytest.approx(rain, rel=1e-6, abs=1e-6)
        assert r.predicted_grade == int(np.round(grade))
