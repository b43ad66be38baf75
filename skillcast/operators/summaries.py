"""Band summaries of observations per locality and day.

A locality pools all of its stations.  Both horizons come from one hash
aggregate keyed by (locality, day): per 6-hour band it keeps the row count and
the means of the four readings, plus the day's extremes.  Partial aggregation
collapses a day of readings map-side, so a locality that holds a large share of
all rows never lands in one task, and no window or self-join is needed to
attach the daily extremes.  The 12-hour rows are computed from the same
aggregate as unweighted means of the 6-hour values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillcast.functions.scales import (
    BANDS_6H,
    BANDS_12H,
    MORNING_6H,
    SLOTS_PER_BAND,
    band_6h,
    nan_to_null,
    narrow32,
    rain_class,
    wind_class,
    wind_sector,
)
from skillcast.operators.observations import current_observations, stored_current

SUMMARY_COLUMNS = (
    "locality",
    "day",
    "band",
    "temp_c",
    "rain_mm",
    "wind_ms",
    "wind_deg",
    "day_temp_min",
    "day_temp_max",
    "rain_class",
    "wind_class",
    "wind_sector",
)
SMALL_TABLE = 1_000_000  # readings, some 35 MB to exchange
SHORTEST_VECTOR = 1e-9  # of summed bearings; what is shorter has no direction
_MEANS = ("temp_c", "rain_mm", "wind_ms", "wind_deg")


def _slot(band: str) -> str:
    return band.replace("-", "_")


def bearing(east: Column, north: Column) -> Column:
    """Degrees from north of a sum of unit vectors; NULL where they cancel out."""
    degrees = F.pmod(F.round(F.degrees(F.atan2(east, north)), 9), F.lit(360.0))
    return F.when(F.hypot(east, north) >= SHORTEST_VECTOR, degrees)


def daily_band_aggregate(current: DataFrame) -> DataFrame:
    """One row per (locality, day) with per-band counts and means of narrowed readings.

    ``current`` holds one row per station and slot.  Readings are narrowed to
    32-bit floats and NaN counts as missing.  Bearings are also added up as unit
    vectors, ``east`` and ``north``, which can be added across bands.
    """
    turned = F.radians(nan_to_null("wind_deg"))
    prepared = current.select(
        "locality",
        "day",
        band_6h("ts").alias("band"),
        *[nan_to_null(narrow32(c)).alias(c) for c in _MEANS],
        F.sin(turned).alias("east"),
        F.cos(turned).alias("north"),
    )
    aggs = []
    for b in BANDS_6H:
        in_band = F.col("band") == b
        s = _slot(b)
        aggs.append(F.count_if(in_band).alias(f"n_{s}"))
        for c in _MEANS:
            mean = F.avg(F.when(in_band, F.col(c)))
            if c == "rain_mm":
                mean = mean * F.lit(float(SLOTS_PER_BAND))
            aggs.append(mean.alias(f"{c}_{s}"))
        aggs += [F.sum(F.when(in_band, F.col(c))).alias(f"{c}_{s}") for c in ("east", "north")]
    aggs.append(F.min("temp_c").alias("day_temp_min"))
    aggs.append(F.max("temp_c").alias("day_temp_max"))
    return prepared.groupBy("locality", "day").agg(*aggs)


def _mean_of_present(a: Column, b: Column, rollup: str) -> Column:
    if rollup == "sum":
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))
    return (
        F.when(a.isNotNull() & b.isNotNull(), (a + b) / F.lit(2.0))
        .otherwise(F.coalesce(a, b))
    )


def _joint_bearing(*bands: str) -> Column:
    """The direction of all bearings of some bands together."""
    sums = []
    for c in ("east", "north"):
        parts = [F.col(f"{c}_{_slot(b)}") for b in bands]
        sums.append(F.when(F.coalesce(*parts).isNotNull(), sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0))))
    return bearing(*sums)


def band_rows(daily: DataFrame, rain_rollup: str = "mean", circular: bool = False) -> DataFrame:
    """Unfold the daily aggregate into (horizon, band) rows with 64-bit means."""
    entries = []
    for b in BANDS_6H:
        s = _slot(b)
        entries.append(
            F.struct(
                F.lit("short").alias("horizon"),
                F.lit(b).alias("band"),
                (F.col(f"n_{s}") > 0).alias("present"),
                *[F.col(f"{c}_{s}").alias(c) for c in _MEANS if not (circular and c == "wind_deg")],
                *([_joint_bearing(b).alias("wind_deg")] if circular else []),
            )
        )
    halves = {BANDS_12H[0]: MORNING_6H, BANDS_12H[1]: tuple(b for b in BANDS_6H if b not in MORNING_6H)}
    for label, (b1, b2) in halves.items():
        s1, s2 = _slot(b1), _slot(b2)
        means = []
        for c in _MEANS:
            mode = rain_rollup if c == "rain_mm" else "mean"
            mean = _mean_of_present(F.col(f"{c}_{s1}"), F.col(f"{c}_{s2}"), mode)
            means.append((_joint_bearing(b1, b2) if circular and c == "wind_deg" else mean).alias(c))
        entries.append(
            F.struct(
                F.lit("extended").alias("horizon"),
                F.lit(label).alias("band"),
                ((F.col(f"n_{s1}") + F.col(f"n_{s2}")) > 0).alias("present"),
                *means,
            )
        )
    return (
        daily.select("locality", "day", "day_temp_min", "day_temp_max", F.inline(F.array(*entries)))
        .where("present")
    )


def classify_bands(rows: DataFrame, circular: bool = False) -> DataFrame:
    """Narrow band rain and wind to 32 bits, then add observed classes."""
    narrowed = rows.withColumns({c: narrow32(c) for c in ("rain_mm", "wind_ms", "wind_deg")})
    return narrowed.withColumns(
        {
            "rain_class": rain_class("rain_mm"),
            "wind_class": wind_class("wind_ms"),
            "wind_sector": wind_sector("wind_deg", circular=circular),
        }
    )


def band_summaries(
    observations: DataFrame,
    rain_rollup: str = "mean",
    circular: bool = False,
    deduplicate: bool = True,
) -> DataFrame:
    """Both horizons' band summaries, with a ``horizon`` column.

    'short' rows are 6-hour bands, 'extended' rows 12-hour bands rolled up from
    them.  ``rain_rollup='sum'`` adds the two 6-hour rain totals instead of
    averaging them; ``circular=True`` takes the direction of the summed unit
    vectors as a band's bearing (350 and 10 degrees give 0), and even compass sectors.
    Readings of a small table are all exchanged, which is less work than to look
    for repeated slots first.
    """
    current = observations
    if deduplicate:
        small = observations.count() <= SMALL_TABLE
        current = current_observations(observations) if small else stored_current(observations)
    rows = band_rows(daily_band_aggregate(current), rain_rollup, circular)
    return classify_bands(rows, circular).select("horizon", *SUMMARY_COLUMNS)


def band_summary_6h(observations: DataFrame) -> DataFrame:
    """6-hour band summaries with daily extremes and observed classes."""
    return band_summaries(observations).where(F.col("horizon") == "short").select(*SUMMARY_COLUMNS)


def band_summary_12h(observations: DataFrame) -> DataFrame:
    """12-hour band summaries rolled up from the 6-hour means."""
    return band_summaries(observations).where(F.col("horizon") == "extended").select(*SUMMARY_COLUMNS)
