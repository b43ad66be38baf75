"""Filled temperatures.  All readings are made up for the tests."""

import datetime as dt
import math
import random

from skillcast.operators import infill
from skillcast.sources.tables import OBSERVATIONS

DAY = dt.date(2021, 5, 8)


def reading(station, day, slot, temp, locality="alpha"):
    start = dt.datetime.combine(DAY + dt.timedelta(day), dt.time())
    return (station, locality, start.date(), start + dt.timedelta(minutes=15 * slot), temp, None, None, None, start)


def test_fills_gaps_only(spark):
    rows = [reading("a", 0, 0, 5.0), reading("a", 0, 1, float("nan")), reading("a", 3, 95, 7.0), reading("b", 1, 4, None, "beta")]
    grid = infill.temperature_grid(spark.createDataFrame(rows, OBSERVATIONS))
    filled = {(r.station_code, r.ts): r for r in infill.filled_grid(grid).collect()}
    # The third day is skipped: no station has a row then.
    assert {(s, t.date()) for s, t in filled} == {("a", DAY + dt.timedelta(d)) for d in (0, 1, 3)} | {("b", DAY + dt.timedelta(1))}
    assert len(filled) == 4 * 96
    assert sorted(r.temp_c for r in filled.values() if not r.filled) == [5.0, 7.0]
    assert all(r.temp_c is not None and not math.isnan(r.temp_c) for r in filled.values())


def test_beats_the_stations_usual_temperature(spark):
    pick = random.Random(1)
    rows = []
    for day in range(12):
        weather = pick.gauss(0, 4)
        for n, station in enumerate("abcd"):
            own = weather + pick.gauss(0, 1)
            for slot in range(0, 96, 4):
                temp = 10 + n + own + 6 * math.sin(slot / 15) + pick.gauss(0, 0.3)
                if not (station == "d" and day == 5):  # a whole day is missing
                    rows.append(reading(station, day, slot, temp, "alpha" if n < 2 else "beta"))
    grid = infill.temperature_grid(spark.createDataFrame(rows, OBSERVATIONS))
    errors = infill.held_back_errors(grid).first()
    assert errors.readings > 80 and errors.mean_error < 0.3 * errors.plain_error


def test_no_temperatures(spark):
    none = spark.createDataFrame([reading("a", 0, 0, None)], OBSERVATIONS)
    assert {r.temp_c for r in infill.filled_grid(infill.temperature_grid(none)).collect()} == {None}
    assert infill.filled_grid(infill.temperature_grid(none.limit(0))).count() == 0


def test_one_row_a_day(spark):
    # The joins of the fit move the grid's rows, so there must be few of them.
    grid = infill.temperature_grid(spark.createDataFrame([reading("a", 0, 3, 5.0), reading("a", 1, 0, 6.0)], OBSERVATIONS))
    assert sorted(((r.day, len(r.temps), r.temps[3]) for r in grid.collect()), key=lambda r: r[0]) == [(DAY, 96, 5.0), (DAY + dt.timedelta(1), 96, None)]


def test_a_date_spread_over_two_days(spark):
    # The second reading is stored under the next day.
    own, moved = reading("a", 0, 3, 5.0), reading("a", 0, 7, 6.0)
    rows = spark.createDataFrame([own, (*moved[:2], DAY + dt.timedelta(1), *moved[3:])], OBSERVATIONS)
    # A day's temperatures move as 96 values, without a slot number beside each.
    assert {len(r.temps) for r in infill.measured_days(rows).collect()} == {96}
    first, second = sorted(infill.temperature_grid(rows).collect(), key=lambda r: r.day)
    assert (first.temps[3], first.temps[7]) == (5.0, 6.0) and second.temps == [None] * 96
