"""Boundary cases of the scalar rules."""

import math

import pytest
from pyspark.sql import functions as F

from skillcast.functions import scales as S


def _eval(spark, expr_fn, values, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("x"))).collect()]


def test_band_6h(spark):
    ts = ["2021-05-08 00:00:00", "2021-05-08 05:45:00", "2021-05-08 06:00:00", "2021-05-08 12:00:00",
          "2021-05-08 18:00:00", "2021-05-08 23:45:00"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(S.band_6h(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == ["00-06", "00-06", "06-12", "12-18", "18-24", "18-24"]


def test_band_12h(spark):
    df = spark.createDataFrame([(0, "00-06"), (1, "06-12"), (2, "12-18"), (3, "18-24"), (4, None)], "i int, b string")
    got = [r[0] for r in df.orderBy("i").select(S.band_12h("b")).collect()]
    assert got == ["00-12", "00-12", "12-24", "12-24", "12-24"]


def test_rain_class(spark):
    vals = [-0.1, 0.0, 4.99, 5.0, 15.0, 40.0, 40.01, float("nan"), None]
    assert _eval(spark, S.rain_class, vals) == [None, 1, 1, 2, 3, 3, 4, None, None]


def test_wind_class(spark):
    vals = [-1.0, 0.0, 0.5, 4.0, 8.0, 13.99, 14.0, float("nan"), None]
    assert _eval(spark, S.wind_class, vals) == [None, 1, 2, 3, 4, 4, 5, None, None]


def test_wind_sector(spark):
    vals = [11.25, 348.76, 400.0, 11.255, 11.26, 169.0, 169.75, 169.76, 258.75, 258.76, 348.75, 33.76, -5.0, None, float("nan")]
    assert _eval(spark, S.wind_sector, vals) == [1, 1, 1, None, 2, 8, 8, 9, None, 13, 16, 3, 1, None, None]


def test_wind_sector_after_narrowing(spark):
    # 33.76 narrowed to a 32-bit float falls just below the bound of sector 3.
    assert _eval(spark, lambda c: S.wind_sector(S.narrow32(c)), [33.76]) == [None]


def test_wind_sector_circular(spark):
    vals = [0.0, 11.24, 11.25, 359.0, 258.75, 180.0]
    got = _eval(spark, lambda c: S.wind_sector(c, circular=True), vals)
    assert got == [1, 1, 2, 1, 13, 9]


def test_ordinal_grade(spark):
    pairs = [(2, 2), (2, 1), (2, 3), (1, 3), (16, 1), (2, -1), (None, 2), (-1, 2)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, o int, f int")
    got = [r[0] for r in df.orderBy("i").select(S.ordinal_grade("o", "f")).collect()]
    assert got == [3, 2, 2, 1, 1, None, None, None]
    wrapped = [r[0] for r in df.orderBy("i").select(S.ordinal_grade("o", "f", wrap=16)).collect()]
    assert wrapped[4] == 2


def test_temperature_grade(spark):
    pairs = [(20.0, 21), (19.5, 21), (20.0, 23), (19.5, 23), (-1.0, 0), (-1.25, -2), (None, 3), (5.0, None), (3.0, -1)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, o double, f int")
    got = [r[0] for r in df.orderBy("i").select(S.temperature_grade("o", "f")).collect()]
    assert got == [3, 2, 2, 1, None, 3, None, None, None]
    no_sentinel = [r[0] for r in df.orderBy("i").select(S.temperature_grade("o", "f", sentinel=None)).collect()]
    assert no_sentinel[4] == 3


def test_rain_estimate(spark):
    assert _eval(spark, S.rain_estimate, [-0.5, 0.04, 0.0625, 0.5, None]) == [0.0, 0.0, 1.5, 12.0, None]


def test_station_locality(spark):
    names = ["Alpha (North)", "A (x) B (y)", "Alpha(North)", "Ëlbe (Süd)", " Spazio  Doppio ", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = [r[0] for r in df.orderBy("i").select(S.station_locality("n")).collect()]
    assert got == ["alpha", "a b", "alpha(north)", "ëlbe", " spazio  doppio ", None]


def test_nan_to_null_and_negative_zero(spark):
    got = _eval(spark, S.nan_to_null, [float("nan"), -0.0, 1.5, None])
    assert got[0] is None and got[2] == 1.5 and got[3] is None
    assert math.copysign(1.0, got[1]) == 1.0


@pytest.mark.parametrize("value", [18.7, 0.1, 33.76])
def test_narrow32_matches_float32(spark, value):
    import numpy as np

    assert _eval(spark, S.narrow32, [value]) == [float(np.float32(value))]
