"""Profiles against brute-force computations, including odd rows."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillcast.operators import profiling as pf
from skillcast.operators.scoring import SCORED_COLUMNS

# Small made-up scored rows: NULL and NaN readings, repeated values, an empty horizon column.
ROWS = [
    ("short", 1.0, 2.0, float("nan"), None),
    ("short", 2.0, 2.0, 1.0, 3.0),
    ("short", 2.0, None, 2.0, 4.0),
    ("short", 10.0, -1.0, 3.0, None),
    ("extended", 5.0, 7.5, None, None),
]


@pytest.fixture()
def scored(spark):
    base = spark.createDataFrame(ROWS, "horizon string, temp_c double, rain_mm double, wind_ms double, wind_deg double")
    cols = []
    for c in SCORED_COLUMNS:
        if c in base.columns:
            cols.append(F.col(c))
        elif c in ("locality", "band"):
            cols.append(F.lit("x").alias(c))
        elif c == "day":
            cols.append(F.lit("2021-05-08").cast("date").alias(c))
        elif c in ("day_temp_min", "day_temp_max"):
            cols.append(F.col("temp_c").alias(c))
        else:
            cols.append(F.lit(None).cast("int").alias(c))
    return base.select(*cols)


def _quartiles(values):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    return [float(np.percentile(v, p * 100, method="linear")) for p in (0.25, 0.5, 0.75)]


def test_exact_quartiles(spark, scored):
    got = {(r.horizon, r.column): r for r in pf.column_summary(scored).collect()}
    for idx, name in ((1, "temp_c"), (2, "rain_mm"), (3, "wind_ms"), (4, "wind_deg")):
        for h in ("short", "extended"):
            vals = [r[idx] for r in ROWS if r[0] == h]
            q = _quartiles(vals)
            row = got[(h, name)]
            nulls = sum(1 for x in vals if x is None or math.isnan(x))
            assert row.nulls == nulls
            if q is None:
                assert row.q1 is None and row.min is None and row.mean is None
            else:
                assert [row.q1, row.median, row.q3] == pytest.approx(q)


def test_quartiles_do_not_depend_on_partitioning(spark, sf001):
    from skillcast.plans.verification import scored_pairs

    scored = scored_pairs(spark, sf001)
    a = sorted(tuple(r) for r in pf.column_summary(scored).collect())
    b = sorted(tuple(r) for r in pf.column_summary(scored.repartition(7)).collect())
    # Quartiles and extremes are exact; only the mean may differ in its last bits.
    assert [r[:5] + r[6:] for r in a] == [r[:5] + r[6:] for r in b]
    assert [r[5] for r in a] == pytest.approx([r[5] for r in b], rel=1e-12)
    long = scored.where("horizon = 'short'").select("rain_mm").collect()
    q = _quartiles([r[0] for r in long])
    row = [r for r in a if r[0] == "short" and r[1] == "rain_mm"][0]
    assert [row[3], row[4], row[6]] == pytest.approx(q)


def test_approximate_quartiles_rank_error(spark, sf001):
    from skillcast.plans.verification import scored_pairs

    scored = scored_pairs(spark, sf001)
    for r in pf.column_summary_approx(scored).collect():
        vals = sorted(
            x[0] for x in scored.where(f"horizon = '{r.horizon}'").select(r.column).collect()
            if x[0] is not None and not math.isnan(x[0])
        )
        n = len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in vals
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            assert lo - 0.01 * n <= p * n + 1 and hi + 0.01 * n >= p * n - 1


def test_null_profile_and_tally_cover_every_pair(spark, scored):
    prof = pf.null_profile(scored).collect()
    assert len(prof) == 2 * len(pf.NULL_PROFILE_COLUMNS)
    by = {(r.horizon, r.column): (r.nulls, r.rows) for r in prof}
    assert by[("short", "wind_ms")] == (1, 4)
    assert by[("extended", "grade_rain")] == (1, 1)
    tally = pf.grade_tally(scored).collect()
    assert len(tally) == 10
    assert all(r.grade_1 + r.grade_2 + r.grade_3 + r.grade_null == (4 if r.horizon == "short" else 1) for r in tally)
    empty = pf.grade_tally(scored.where("horizon = 'short'")).where("horizon = 'extended'").collect()
    assert len(empty) == 5 and all(r.grade_null == 0 for r in empty)


def test_category_levels_keep_null(spark, scored):
    got = {(r.horizon, r.column, r.level): r.rows for r in pf.category_levels(scored).collect()}
    assert got[("short", "fc_rain_prob", None)] == 4
    assert got[("short", "band", "x")] == 4


def test_merged_sketches_stay_within_their_rank_error(spark):
    pick = random.Random(2)
    types = ", ".join(f"{c} double" for c in pf.NUMERIC_COLUMNS)
    rows = []
    for i in range(6000):
        value = pick.choice([None, float("nan"), 0.0, 0.0, round(pick.gauss(0, 9), 2)])
        rows.append(("short", dt.date(2021, 5, 1) + dt.timedelta(i % 60), value, *[None] * (len(pf.NUMERIC_COLUMNS) - 1)))
    daily = pf.daily_column_sketches(spark.createDataFrame(rows, f"horizon string, day date, {types}"))
    some = daily.filter("day BETWEEN '2021-05-11' AND '2021-06-20'").withColumn("range", F.lit("r"))
    found = {r.column: r for r in pf.merged_summary(some, "range").collect()}
    chosen = [r[2] for r in rows if dt.date(2021, 5, 11) <= r[1] <= dt.date(2021, 6, 20)]
    values = sorted(v for v in chosen if v is not None and v == v)
    first, second = found[pf.NUMERIC_COLUMNS[0]], found[pf.NUMERIC_COLUMNS[1]]
    assert (first.min, first.max, first.nulls) == (values[0], values[-1], len(chosen) - len(values))
    assert abs(first.mean - sum(values) / len(values)) < 1e-9
    for name, share in pf.QUARTILES:
        below, upto = (sum(test(v) for v in values) / len(values) for test in (lambda v: v < first[name], lambda v: v <= first[name]))
        assert below - 0.01 <= share <= upto + 0.01
    assert (second.min, second.median, second.mean, second.nulls) == (None, None, None, len(chosen))
