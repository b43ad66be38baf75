"""Filling gaps in stored temperatures from what stations, days and times have in common.

A reading is taken to be the station's usual temperature at that time of day,
plus how far the whole network is off its usual values at that moment, plus how
much warmer or colder the station's day is than that.  A day without any reading
of the station takes the last part from its locality.  Each part is a mean over
what is measured, so the fit is a few aggregates.

The grid holds one row per station and day, with the day's temperatures as an
array.  So the joins of the fit move a row per day instead of one per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillcast.functions.scales import nan_to_null
from skillcast.operators.observations import SLOTS_PER_DAY

HIDDEN_SHARE = 10  # one reading in so many is held back to measure errors
GRID = ("station_code", "locality", "day", "temps")
_SLOT_MINUTES = 24 * 60 // SLOTS_PER_DAY


def _moment(slot: Column) -> Column:
    """When a slot of the row's day starts."""
    minutes = F.make_dt_interval(F.lit(0), F.lit(0), slot * _SLOT_MINUTES)
    return F.col("day").cast("timestamp_ntz") + minutes


def measured_days(current: DataFrame) -> DataFrame:
    """Per station, day and date of the slots: the measured temperatures, one for each quarter hour or NULL.

    ``current`` holds one row per station and slot.  Its ``day`` says which days
    a station has; the temperatures go by the slots' own date, ``date``.
    """
    since_midnight = F.expr("timestampdiff(MICROSECOND, CAST(CAST(ts AS DATE) AS TIMESTAMP_NTZ), ts)")
    length = _SLOT_MINUTES * 60_000_000
    on_grid = F.when(since_midnight % length == 0, (since_midnight / length).cast("int"))
    temp = nan_to_null("temp_c")
    entry = F.when(on_grid.isNotNull() & temp.isNotNull(), F.struct(on_grid.alias("slot"), temp.alias("temp_c")))
    days = current.groupBy("station_code", "day", F.to_date("ts").alias("date")).agg(
        F.max("locality").alias("locality"), F.map_from_entries(F.collect_list(entry)).alias("readings")
    )
    temps = F.transform(F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1)), lambda slot: F.col("readings")[slot])
    return days.select("station_code", "day", "date", "locality", temps.alias("temps"))


def whole_days(measured: DataFrame) -> DataFrame:
    """Every day of every station from its first to its last, with a temperature or NULL for each quarter hour.

    Days on which no station has a row are skipped.
    """
    spans = measured.groupBy("station_code").agg(
        F.max("locality").alias("locality"), F.min("day").alias("first"), F.max("day").alias("last")
    )
    days = spans.select("station_code", "locality", F.explode(F.sequence("first", "last")).alias("day"))
    days = days.join(measured.select("day").distinct(), "day", "left_semi")
    by_date = measured.groupBy("station_code", F.col("date").alias("day")).agg(F.collect_list("temps").alias("parts"))
    none = F.array_repeat(F.lit(None).cast("double"), SLOTS_PER_DAY)
    # A date's slots may be spread over several days; each slot is in one of them.
    temps = F.reduce("parts", none, lambda a, b: F.zip_with(a, b, lambda x, y: F.coalesce(x, y)))
    return days.join(by_date, ["station_code", "day"], "left").select(*GRID[:-1], F.coalesce(temps, none).alias("temps"))


def temperature_grid(current: DataFrame) -> DataFrame:
    """The grid of all stations' whole days, from one row per station and slot."""
    return whole_days(measured_days(current))


def _by_slot(means: DataFrame, key: str, mean: Column) -> tuple[DataFrame, Column]:
    """Group means of single slots by ``key``, and the column that holds them in order."""
    return means.groupBy(key), F.sort_array(F.collect_list(F.struct("slot", mean.alias("mean"))))


def with_estimates(grid: DataFrame) -> DataFrame:
    """Add to every day of the grid the arrays ``estimates`` and ``usual``, the station's means at each time of day.

    Their values are NULL only if the grid has no temperature at all.  A slot's
    own temperature is among what its estimate is drawn from, where it has one.
    """
    sums = grid.select("station_code", F.posexplode("temps").alias("slot", "temp")).groupBy("station_code", "slot")
    sums = sums.agg(F.sum("temp").alias("sum"), F.count("temp").alias("n"))
    grouped, in_order = _by_slot(sums, "station_code", F.try_divide("sum", "n"))
    stations = grouped.agg(in_order.alias("means"), F.sum("sum").alias("sum"), F.sum("n").alias("n"))
    overall = stations.agg(F.try_divide(F.sum("sum"), F.sum("n")).alias("overall"))
    of_station = F.try_divide("sum", "n")
    usual = F.transform("means", lambda m: F.coalesce(m["mean"], of_station, F.col("overall")))
    stations = stations.crossJoin(F.broadcast(overall)).select("station_code", usual.alias("usual"))

    minus = lambda a, b: a - b
    rows = grid.join(stations, "station_code").select("station_code", "locality", "day", F.zip_with("temps", "usual", minus).alias("off"))
    moments = rows.select("day", F.posexplode("off").alias("slot", "off")).groupBy("day", "slot").agg(F.avg("off").alias("off"))
    grouped, in_order = _by_slot(moments, "day", F.col("off"))
    common = F.broadcast(grouped.agg(F.transform(in_order, lambda m: m["mean"]).alias("common")))  # one row per calendar day

    own = F.filter(F.zip_with("off", "common", minus), lambda x: x.isNotNull())
    total = F.aggregate("own", F.lit(0.0), lambda a, b: a + b)
    days = rows.join(common, "day").withColumn("own", own)
    days = days.select("station_code", "locality", "day", total.alias("own"), F.size("own").alias("n"))
    drawn_to_zero = lambda own, n: F.when(n > 0, own / (n + 1))  # NULL without readings
    places = days.groupBy("locality", "day").agg(drawn_to_zero(F.sum("own"), F.sum("n")).alias("local"))
    shift = F.coalesce(drawn_to_zero(F.col("own"), F.col("n")), "local", F.lit(0.0))
    shifts = days.join(places, ["locality", "day"]).select("station_code", "day", shift.alias("shift"))

    # Only measured temperatures are exchanged; fitted values, which compress badly, join them last.
    fitted = grid.join(shifts, ["station_code", "day"]).join(stations, "station_code").join(common, "day")
    estimates = F.zip_with("usual", "common", lambda u, c: u + F.coalesce(c, F.lit(0.0)) + F.col("shift"))
    return fitted.select(*grid.columns, "usual", estimates.alias("estimates"))


def filled_grid(grid: DataFrame) -> DataFrame:
    """One row per slot of the grid, gaps filled and ``filled`` slots flagged; measured readings stay as they are."""
    slots = F.posexplode(F.arrays_zip("temps", "estimates")).alias("slot", "t")
    return with_estimates(grid).select(*GRID[:-1], slots).select(
        *GRID[:-1],
        _moment(F.col("slot")).alias("ts"),
        F.coalesce("t.temps", "t.estimates").alias("temp_c"),
        F.col("t.temps").isNull().alias("filled"),
    )


def held_back_errors(grid: DataFrame, one_in: int = HIDDEN_SHARE) -> DataFrame:
    """Mean absolute errors on readings that were held back, beside those of the station's usual temperature."""
    held = lambda slot: F.pmod(F.xxhash64("station_code", _moment(slot)), F.lit(one_in)) == 0
    split = {
        "temps": F.transform("temps", lambda t, slot: F.when(~held(slot), t)),
        "truth": F.transform("temps", lambda t, slot: F.when(held(slot), t)),
    }
    guessed = with_estimates(grid.withColumns(split))
    readings = guessed.select(F.inline(F.arrays_zip("truth", "estimates", "usual"))).where("truth IS NOT NULL")
    return readings.agg(
        F.count("*").alias("readings"),
        F.avg(F.abs(F.col("estimates") - F.col("truth"))).alias("mean_error"),
        F.avg(F.abs(F.col("usual") - F.col("truth"))).alias("plain_error"),
    )
