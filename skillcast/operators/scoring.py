"""Matching observed band summaries with forecasts, and grading the pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillcast.functions.scales import ordinal_grade, temperature_grade
from skillcast.operators.forecasts import forecasts_by_horizon
from skillcast.operators.summaries import band_summaries

MATCH_KEY = ("horizon", "locality", "day", "band")

# Graded measures: (measure name, grade column, observed column, forecast column).
MEASURES = (
    ("rain", "grade_rain", "rain_class", "fc_rain_class"),
    ("wind_speed", "grade_wind_speed", "wind_class", "fc_wind_class"),
    ("wind_dir", "grade_wind_dir", "wind_sector", "fc_wind_sector"),
    ("temp_max", "grade_temp_max", "day_temp_max", "fc_temp_max"),
    ("temp_min", "grade_temp_min", "day_temp_min", "fc_temp_min"),
)
GRADE_COLUMNS = tuple(m[1] for m in MEASURES)

SCORED_COLUMNS = (
    "horizon",
    "locality",
    "day",
    "band",
    "temp_c",
    "rain_mm",
    "wind_ms",
    "wind_deg",
    "day_temp_min",
    "day_temp_max",
    "wind_class",
    "wind_sector",
    "rain_class",
    "lead_day",
    "fc_temp_min",
    "fc_temp_max",
    "fc_rain_prob",
    "fc_rain_class",
    "fc_wind_class",
    "fc_wind_sector",
    *GRADE_COLUMNS,
)


def grade_pairs(pairs: DataFrame, circular: bool = False, temp_sentinel: float | None = -1) -> DataFrame:
    """Add the five grades to matched pairs.

    ``circular=True`` makes sectors 16 and 1 neighbours; ``temp_sentinel=None``
    stops treating a temperature of exactly -1 as missing.
    """
    grades = {}
    for _, grade, obs, fc in MEASURES:
        if obs.startswith("day_temp"):
            grades[grade] = temperature_grade(obs, fc, sentinel=temp_sentinel)
        else:
            grades[grade] = ordinal_grade(obs, fc, wrap=16 if (circular and obs == "wind_sector") else None)
    return pairs.withColumns(grades)


def match_pairs(summaries: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner equi-join of summaries and horizon forecasts on horizon, locality, day, band.

    Both sides come by locality and day.  So the few summaries of a day are put
    in one row and joined by these two, and neither side is exchanged again.
    """
    observed = [c for c in summaries.columns if c not in MATCH_KEY]
    bands = F.collect_list(F.struct("horizon", "band", *observed)).alias("_bands")
    daily = summaries.groupBy("locality", "day").agg(bands)
    same = F.filter("_bands", lambda s: (s["horizon"] == F.col("horizon")) & (s["band"] == F.col("band")))
    pairs = daily.join(forecasts, ["locality", "day"], "inner").withColumn("_same", F.explode(same))
    expected = [c for c in forecasts.columns if c not in MATCH_KEY]
    return pairs.select(*MATCH_KEY, *[F.col("_same")[c].alias(c) for c in observed], *expected)


def verification_scoring(
    observations: DataFrame,
    forecasts: DataFrame,
    rain_rollup: str = "mean",
    circular: bool = False,
    temp_sentinel: float | None = -1,
    observations_from=None,
    forecasts_after=None,
) -> DataFrame:
    """Scored pairs of both horizons, one row per matching summary and forecast.

    ``observations_from`` keeps readings of that day onwards (inclusive) and
    ``forecasts_after`` forecasts valid after that day (exclusive); both filters
    reach the scans.
    """
    if observations_from is not None:
        observations = observations.where(F.col("day") >= F.lit(observations_from).cast("date"))
    if forecasts_after is not None:
        forecasts = forecasts.where(F.col("day") > F.lit(forecasts_after).cast("date"))
    summaries = band_summaries(observations, rain_rollup=rain_rollup, circular=circular)
    pairs = match_pairs(summaries, forecasts_by_horizon(forecasts))
    return grade_pairs(pairs, circular=circular, temp_sentinel=temp_sentinel).select(*SCORED_COLUMNS)


def unmatched_summaries(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Keys present on only one side of the match, per horizon.

    One full outer join of the summaries' keys with forecast counts per key.
    """
    obs_keys = band_summaries(observations).select(*MATCH_KEY).withColumn("has_obs", F.lit(True))
    fc_keys = forecasts_by_horizon(forecasts).groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("forecast_rows"))
    joined = obs_keys.join(fc_keys, list(MATCH_KEY), "full_outer")
    return joined.where(F.col("has_obs").isNull() | F.col("forecast_rows").isNull()).select(
        "horizon",
        F.when(F.col("has_obs").isNull(), F.lit("no_observation")).otherwise(F.lit("no_forecast")).alias("side"),
        "locality",
        "day",
        "band",
        F.coalesce(F.col("forecast_rows"), F.lit(0)).cast("bigint").alias("forecast_rows"),
    )

