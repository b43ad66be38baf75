"""One locality-day worked by hand, from readings to grade shares."""

import datetime as dt

import pytest

from skillcast.operators import reports as rp
from skillcast.operators.scoring import verification_scoring
from skillcast.sources.tables import FORECASTS, OBSERVATIONS

DAY = dt.date(2021, 5, 8)
LOADED = dt.datetime(2021, 5, 9, 1, 0)
READINGS = {
    (0, 0): (10.0, 0.25, 2.0, 350.0),
    (0, 15): (12.0, None, 4.0, 10.0),
    (6, 0): (18.0, 1.0, 9.0, 90.0),
    (12, 0): (21.5, 0.0, None, None),
}


@pytest.fixture(scope="module")
def scored(spark):
    rows = []
    for slot in range(96):
        h, m = divmod(slot * 15, 60)
        vals = READINGS.get((h, m), (None, None, None, None))
        rows.append(("A1", "alpha", DAY, dt.datetime(2021, 5, 8, h, m), *vals, LOADED))
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    fc_rows = []
    for lead, bands in ((1, ["00-06", "06-12", "12-18", "18-24"]), (3, ["00-12", "12-24"])):
        for b in bands:
            fc_rows.append(("alpha", DAY, lead, 9, 24, b, 1, "p", 2, "r", 1, "a", 1, "s", 2, "w", 5, "d", LOADED))
    # Lead 0 is stored but never graded.
    fc_rows.append(("alpha", DAY, 0, 9, 24, "00-06", 1, "p", 2, "r", 1, "a", 1, "s", 2, "w", 5, "d", LOADED))
    fc = spark.createDataFrame(fc_rows, FORECASTS)
    return verification_scoring(obs, fc).persist()


EXPECTED = {
    (1, "00-06"): (11.0, 6.0, 3.0, 180.0, (3, 3, 1, 2, 3)),
    (1, "06-12"): (18.0, 24.0, 9.0, 90.0, (2, 1, 3, 2, 3)),
    (1, "12-18"): (21.5, 0.0, None, None, (2, None, None, 2, 3)),
    (1, "18-24"): (None, None, None, None, (None, None, None, 2, 3)),
    (3, "00-12"): (14.5, 15.0, 6.0, 135.0, (2, 2, 1, 2, 3)),
    (3, "12-24"): (21.5, 0.0, None, None, (2, None, None, 2, 3)),
}


def test_pairs_and_grades(scored):
    got = {
        (r.lead_day, r.band): (
            r.temp_c, r.rain_mm, r.wind_ms, r.wind_deg,
            (r.grade_rain, r.grade_wind_speed, r.grade_wind_dir, r.grade_temp_max, r.grade_temp_min),
        )
        for r in scored.collect()
    }
    assert got == EXPECTED
    extremes = {(r.day_temp_min, r.day_temp_max) for r in scored.collect()}
    assert extremes == {(10.0, 21.5)}


def test_lead_one_rain_shares(scored):
    dist = rp.grade_distribution_by_lead(scored).where("lead_day = 1 AND measure = 'rain'").collect()
    got = {(r.null_mode, r.grade): (r["count"], r.total, r.fraction) for r in dist}
    assert got == {
        ("excluded", 2): (2, 3, 2 / 3),
        ("excluded", 3): (1, 3, 1 / 3),
        ("kept", None): (1, 4, 0.25),
        ("kept", 2): (2, 4, 0.5),
        ("kept", 3): (1, 4, 0.25),
    }


def test_fractions_sum_to_one(scored):
    dist = rp.grade_distribution(scored).groupBy("horizon", "null_mode", "measure").sum("fraction").collect()
    assert all(abs(r[3] - 1.0) < 1e-12 for r in dist)


def test_cutoffs(spark):
    from skillcast.operators.scoring import verification_scoring as vs

    rows = [("A1", "alpha", DAY, dt.datetime(2021, 5, 8, 0, 0), 10.0, 0.0, 1.0, 90.0, LOADED)]
    obs = spark.createDataFrame(rows, OBSERVATIONS)
    fc = spark.createDataFrame(
        [("alpha", DAY, 1, 9, 24, "00-06", 1, "p", 1, "r", 1, "a", 1, "s", 2, "w", 5, "d", LOADED)], FORECASTS
    )
    assert vs(obs, fc).count() == 1
    assert vs(obs, fc, observations_from=DAY).count() == 1
    assert vs(obs, fc, forecasts_after=DAY).count() == 0
    assert vs(obs, fc, rain_rollup="sum", circular=True).where("grade_wind_dir = 3").count() == 1
