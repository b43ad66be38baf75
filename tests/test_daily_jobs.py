"""The collection day, display sheets and the rain model's test on later months.  All rows are made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest

from skillcast.operators import models as md
from skillcast.operators.sheets import locality_day_sheets
from skillcast.plans import nightly, reporting, verification
from skillcast.sources.tables import FORECASTS, LANDED_DOCS, OBSERVATIONS

DAY = dt.date(2021, 5, 8)
AT = dt.datetime(2021, 5, 9, 1)


def test_sheets_list_both_sides_in_order(spark):
    summaries = spark.createDataFrame(
        [("a", DAY, "06-12", 1.0, 9.0, 2, 1, None), ("a", DAY, "00-06", 1.0, 9.0, 1, 1, 4)],
        "locality string, day date, band string, day_temp_min double, day_temp_max double, rain_class int, wind_class int, wind_sector int",
    )
    rows = [("a", DAY, 2, "00-06", 5), ("a", DAY, 1, "06-12", 5), ("a", DAY, 1, "06-12", None), ("a", DAY, 1, "06-12", 5), ("b", DAY, 3, "00-12", 1)]
    forecasts = spark.createDataFrame(
        [(*r, 9, 1, 1, 1, 1) for r in rows],
        "locality string, day date, lead_day int, band string, fc_temp_min int, fc_temp_max int, "
        "fc_rain_prob int, fc_rain_class int, fc_wind_class int, fc_wind_sector int",
    )
    a, b = locality_day_sheets(summaries, forecasts).orderBy("locality").collect()
    assert (a.day_temp_min, a.day_temp_max) == (1.0, 9.0)
    assert [tuple(o) for o in a.observed] == [("00-06", 1, 1, 4), ("06-12", 2, 1, None)]
    assert [(f.lead_day, f.band, f.fc_temp_min) for f in a.forecasts] == [(1, "06-12", None), (1, "06-12", 5), (1, "06-12", 5), (2, "00-06", 5)]
    assert (b.day_temp_min, b.observed, len(b.forecasts)) == (None, [], 1)


def test_backtest_equals_least_squares_by_hand(spark):
    random = np.random.default_rng(1)
    rows = []
    for month in (1, 2, 3):
        for i in range(60):
            low, high, band = float(random.integers(0, 9)), float(random.integers(9, 30)), ("00-06", "06-12")[i % 2]
            rain = 2 + low - 0.1 * high + (band == "06-12") + float(random.normal())
            prob = 7 if month == 3 and i < 5 else 1 + i % 3  # a code that no earlier month has
            rows.append((dt.date(2021, month, 1), band, rain, low, high, prob, 1, 1, 1))
    schema = (
        "month date, band string, rain_mm double, fc_temp_min double, fc_temp_max double, "
        "fc_rain_prob int, fc_rain_class int, fc_wind_class int, fc_wind_sector int"
    )
    found = md.backtest_by_month("rain_model_fit", spark.createDataFrame(rows, schema)).orderBy("month").collect()
    assert [(r.month.month, r.train_rows, r.test_rows, r.unseen_rows) for r in found] == [(2, 60, 60, 0), (3, 120, 60, 5)]

    def inputs(part):
        return np.array([[1, b == "06-12", p == 2, p == 3, lo, hi] for _, b, _, lo, hi, p, *_ in part], float)

    for r in found:
        earlier = [x for x in rows if x[0] < r.month]
        tested = [x for x in rows if x[0] == r.month and x[5] != 7]
        rain = np.array([x[2] for x in earlier])
        weights = np.linalg.lstsq(inputs(earlier), rain, rcond=None)[0]
        actual = np.array([x[2] for x in tested])
        for error, mae, rmse in ((inputs(tested) @ weights - actual, r.mae, r.rmse), (rain.mean() - actual, r.baseline_mae, r.baseline_rmse)):
            assert (mae, rmse) == (pytest.approx(abs(error).mean()), pytest.approx((error**2).mean() ** 0.5))


def _tables(spark, folder, readings, bulletins):
    station = "<r><anagrafica><codice>S1</codice><nome>Alpha</nome></anagrafica></r>"
    spark.createDataFrame([("feed", AT, station)], LANDED_DOCS).write.parquet(f"{folder}/registry_docs.parquet")
    spark.createDataFrame(readings, LANDED_DOCS).write.parquet(f"{folder}/reading_docs.parquet")
    spark.createDataFrame(bulletins, LANDED_DOCS).write.parquet(f"{folder}/bulletin_docs.parquet")
    slot = ("S1", "alpha", DAY, dt.datetime(2021, 5, 8), 10.0, 0.0, 1.0, 90.0, AT)
    spark.createDataFrame([slot], OBSERVATIONS).write.parquet(f"{folder}/observations.parquet")
    issued = ("alpha", DAY, 1, 9, 24, "00-06", 1, "p", 2, "r", 1, "a", 1, "s", 2, "w", 5, "d", AT)
    spark.createDataFrame([issued], FORECASTS).write.parquet(f"{folder}/forecasts.parquet")


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_nightly_without_landed_rows_equals_the_report_suite(spark, scratch):
    _tables(spark, scratch, [], [])
    expected = _rows(reporting.accuracy_report_suite(spark, scratch))
    assert expected
    assert _rows(nightly.nightly_verification(spark, scratch)) == expected
    assert _rows(nightly.nightly_verification(spark, scratch)) == expected


def test_nightly_grades_landed_rows_once(spark, sf001):
    first = _rows(nightly.nightly_verification(spark, sf001))
    assert first and _rows(nightly.nightly_verification(spark, sf001)) == first


def test_daily_grades_are_sorted_by_day(spark, sf001):
    days = [r.day for r in verification.daily_mean_grade(spark, sf001).collect()]
    assert len(set(days)) > 1 and days == sorted(days)
