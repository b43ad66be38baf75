"""What grades alone don't show: bias, calibration, skill over naive guesses, odd stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillcast.operators.observations import stored_current
from skillcast.operators.reports import MEASURE_NAMES, distribution_rows, grade_counts, rollup_counts
from skillcast.operators.scoring import MATCH_KEY, MEASURES, grade_pairs
from skillcast.operators.summaries import band_rows, daily_band_aggregate

# Bounds of the forecast rain probability by its code.
PROBABILITY_BOUNDS = {1: (0.0, 0.25), 2: (0.25, 0.5), 3: (0.5, 0.75), 4: (0.75, 1.0)}
CLASSED = ("rain", "wind_speed", "wind_dir")
UNKNOWN = -1


def class_contingency(scored: DataFrame) -> DataFrame:
    """How often each observed class followed each forecast class, per lead day and measure.

    Rows above the diagonal mean a forecast that was too high.  Pairs with a
    missing or unknown side are left out.
    """
    codes = [
        F.struct(F.lit(name).alias("measure"), F.col(fc).alias("forecast"), F.col(obs).alias("observed"))
        for name, _, obs, fc in MEASURES
        if name in CLASSED
    ]
    known = "forecast IS NOT NULL AND observed IS NOT NULL AND forecast <> {0} AND observed <> {0}".format(UNKNOWN)
    of_forecast = ["lead_day", "measure", "forecast"]
    counts = (
        scored.select("lead_day", F.inline(F.array(*codes)))
        .filter(known)
        .groupBy(*of_forecast, "observed")
        .agg(F.count("*").alias("count"))
    )
    # A few dozen class pairs per lead day.
    totals = counts.groupBy(*of_forecast).agg(F.sum("count").alias("total"))
    return counts.join(totals, of_forecast).select(
        *of_forecast, "observed", "count", "total", (F.col("count") / F.col("total")).alias("share")
    )


def wind_direction_errors(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """By how many degrees forecast wind directions miss the observed ones, and to which side.

    ``forecasts`` are those selected per horizon.  The observed direction is that
    of all bearings of the locality's stations in the band, added up as unit
    vectors.  Positive turns are clockwise; north is no edge.
    """
    observed = band_rows(daily_band_aggregate(stored_current(observations)), circular=True)
    observed = observed.filter("wind_deg IS NOT NULL").select(*MATCH_KEY, "wind_deg")
    pointed = forecasts.filter(F.col("fc_wind_sector").between(1, 16))
    turn = F.round(22.5 * (F.col("fc_wind_sector") - 1) - F.col("wind_deg"), 6)
    turns = pointed.join(observed, list(MATCH_KEY)).withColumn("turn", 180 - F.pmod(180 - turn, F.lit(360.0)))
    return turns.groupBy("locality", "lead_day").agg(
        F.count("*").alias("pairs"),
        F.round(F.avg("turn"), 6).alias("mean_turn"),
        F.round(F.avg(F.abs("turn")), 6).alias("mean_error"),
    )


def rain_probability_reliability(scored: DataFrame) -> DataFrame:
    """How often it rained for each forecast rain probability, per lead day."""
    known = scored.filter(F.col("rain_class").isNotNull() & (F.col("fc_rain_prob") != UNKNOWN))
    bound = lambda side: F.coalesce(
        *(F.when(F.col("fc_rain_prob") == code, bounds[side]) for code, bounds in PROBABILITY_BOUNDS.items())
    )
    return (
        known.groupBy("lead_day", "fc_rain_prob")
        .agg(
            F.count("*").alias("forecasts"),
            F.count_if(F.col("rain_mm") > 0).alias("wet"),
            F.avg("rain_mm").alias("mean_rain_mm"),
        )
        .select(
            "lead_day",
            "fc_rain_prob",
            bound(0).alias("prob_low"),
            bound(1).alias("prob_high"),
            "forecasts",
            "wet",
            (F.col("wet") / F.col("forecasts")).alias("wet_share"),
            "mean_rain_mm",
        )
    )


def skill_by_station_density(scored: DataFrame, localities: DataFrame) -> DataFrame:
    """Grade shares by the number of stations that a locality pools.

    ``localities`` has ``locality`` and ``stations``.  Grades are counted per
    locality first, so the join sees one row for each.
    """
    per_locality = grade_counts(scored, ["horizon", "locality"]).join(localities.select("locality", "stations"), "locality")
    keys = ["horizon", "stations"]
    shares = distribution_rows(rollup_counts(per_locality, keys), keys, ("excluded",))
    graded = [
        F.struct(F.lit(m).alias("measure"), sum((F.col(f"{m}__{g}") for g in (1, 2, 3)), F.lit(0)).alias("n"))
        for m in MEASURE_NAMES
    ]
    pooled = per_locality.select(*keys, F.inline(F.array(*graded))).groupBy(*keys, "measure")
    pooled = pooled.agg(F.count_if(F.col("n") > 0).alias("localities"))
    return shares.join(pooled, [*keys, "measure"]).select(
        *keys, "measure", "grade", "count", "total", "fraction", "localities"
    )


def skill_over_persistence(scored: DataFrame, summaries: DataFrame) -> DataFrame:
    """Mean grades of forecasts against those of guessing that the weather stays as last observed.

    The naive forecast is the summary of the same place and band on the last
    full day before the bulletin.  Only pairs that both can be graded count.
    """
    key = ["horizon", "locality", "band"]
    last_seen = summaries.select(
        *key, F.col("day").alias("_seen"), *(F.col(obs).alias(f"_naive_{fc}") for _, _, obs, fc in MEASURES)
    )
    pairs = scored.withColumn("_seen", F.date_sub("day", F.col("lead_day") + 1)).join(last_seen, [*key, "_seen"])
    own = {grade: f"_own_{grade}" for _, grade, _, _ in MEASURES}
    pairs = pairs.withColumnsRenamed(own).withColumns({fc: F.col(f"_naive_{fc}") for *_, fc in MEASURES})
    grades = [
        F.struct(F.lit(name).alias("measure"), F.col(own[grade]).alias("own"), F.col(grade).alias("naive"))
        for name, grade, _, _ in MEASURES
    ]
    return (
        grade_pairs(pairs)
        .select("lead_day", F.inline(F.array(*grades)))
        .filter("own IS NOT NULL AND naive IS NOT NULL")
        .groupBy("lead_day", "measure")
        .agg(F.count("*").alias("pairs"), F.avg("own").alias("mean_grade"), F.avg("naive").alias("naive_mean_grade"))
        .withColumn("gain", F.col("mean_grade") - F.col("naive_mean_grade"))
    )


def station_temperature_offsets(observations: DataFrame) -> DataFrame:
    """How much warmer or colder each station reads than the others of its locality at the same time.

    Readings travel once, by locality and date, so no locality is gathered in one task.
    """
    readings = (
        stored_current(observations)
        .select("locality", "station_code", "ts", "temp_c")
        .filter("locality IS NOT NULL AND temp_c IS NOT NULL AND NOT isnan(temp_c)")
    )
    days = readings.filter("ts IS NOT NULL").withColumn("_date", F.to_date("ts")).repartition("locality", "_date")
    slot = Window.partitionBy("locality", "_date", "ts")
    pooled = days.withColumns({"_sum": F.sum("temp_c").over(slot), "_n": F.count("*").over(slot)})
    others = (F.col("_sum") - F.col("temp_c")) / (F.col("_n") - 1)
    return (
        pooled.filter("_n > 1")
        .withColumn("_offset", F.col("temp_c") - others)
        .groupBy("locality", "station_code")
        .agg(
            F.count("*").alias("slots"),
            F.round(F.avg("_offset"), 9).alias("mean_offset"),
            F.round(F.avg(F.abs("_offset")), 9).alias("mean_abs_offset"),
        )
    )
