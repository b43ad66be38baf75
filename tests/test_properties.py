"""Properties: rules agree with plain Python on random inputs; results ignore partitioning."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skillcast.functions import scales as S

FLOATS = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.floats(min_value=-20, max_value=420, allow_nan=False, width=64),
    st.sampled_from([0.0, 0.5, 4.0, 5.0, 8.0, 14.0, 15.0, 40.0, 11.25, 11.26, 169.75, 169.76, 258.75, 348.75, 348.76]),
)


def py_rain(x):
    if x is None or math.isnan(x) or x < 0:
        return None
    return 1 if x < 5 else 2 if x < 15 else 3 if x <= 40 else 4


def py_wind(x):
    if x is None or math.isnan(x) or x < 0:
        return None
    return 1 if x < 0.5 else 2 if x < 4 else 3 if x < 8 else 4 if x < 14 else 5


def py_sector(x):
    if x is None or math.isnan(x):
        return None
    if x <= 11.25 or x >= 348.76:
        return 1
    for sector, lo, hi, incl in S.WIND_SECTORS:
        if lo <= x and (x <= hi if incl else x < hi):
            return sector
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(FLOATS, min_size=1, max_size=60))
def test_classes_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    narrowed = S.narrow32("x")
    rows = df.orderBy("i").select(
        S.rain_class("x"), S.wind_class("x"), S.wind_sector("x"), S.wind_sector(narrowed)
    ).collect()
    for v, r in zip(values, rows):
        n = None if v is None else float(np.float32(v))
        assert tuple(r) == (py_rain(v), py_wind(v), py_sector(v), py_sector(n))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-1, 17)), st.one_of(st.none(), st.integers(-1, 17))), min_size=1, max_size=40))
def test_ordinal_grade_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, o int, f int")
    got = [r[0] for r in df.orderBy("i").select(S.ordinal_grade("o", "f")).collect()]
    for (a, b), g in zip(pairs, got):
        if a is None or b is None or a == -1 or b == -1:
            assert g is None
        else:
            assert g == (3 if a == b else 2 if abs(a - b) == 1 else 1)


def test_scoring_ignores_partitioning(spark, sf001):
    from skillcast.operators.scoring import verification_scoring
    from skillcast.sources.tables import read_table

    obs = read_table(spark, sf001, "observations")
    fc = read_table(spark, sf001, "forecasts")

    def rows(o, f):
        return sorted(repr(tuple(round(x, 9) if isinstance(x, float) else x for x in r))
                      for r in verification_scoring(o, f).collect())

    base = rows(obs, fc)
    assert base == rows(obs.repartition(5), fc.repartition(3))
    assert base == rows(obs.orderBy("loaded_at", "ts"), fc.orderBy("day"))
