"""Stored observation rows: current view, gaps, localities and nested records.

Observations may be stored more than once (exact copies, reloads, late
arrivals).  The *current* row of a (station_code, ts) slot is the one with the
greatest ``loaded_at``; remaining ties keep the smallest readings
(temp_c, rain_mm, wind_ms, wind_deg ascending, NULLs first).  The rule is one
aggregate of ``min(struct(...))`` keyed by the slot.  A station's day is one
task's work, copies included, so that daily sums need no second full exchange.

Most days of a stored table hold each slot once, and need no such choice.
:func:`stored_current` finds the others and exchanges only their rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillcast.session import cut_lineage

READINGS = ("temp_c", "rain_mm", "wind_ms", "wind_deg")
OBSERVATION_COLUMNS = ("station_code", "locality", "day", "ts", *READINGS, "loaded_at")
SLOTS_PER_DAY = 96
FEW_STATION_DAYS = 500_000  # so many are sent to every task, some 30 MB

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _newest_first(ts_col: str) -> Column:
    """A key that sorts later instants first (microseconds before the epoch)."""
    return F.expr(f"timestampdiff(MICROSECOND, {ts_col}, {_EPOCH})")


def _current_key(extra: tuple[str, ...]) -> Column:
    """Struct whose minimum picks the current row of a slot."""
    return F.struct(
        _newest_first("loaded_at").alias("newest"),
        *[F.col(c) for c in READINGS],
        *[F.col(c) for c in extra],
    )


def current_observations(obs: DataFrame, with_copies: bool = False) -> DataFrame:
    """One current row per (station_code, ts), all nine columns of the kept row.

    With ``with_copies`` a ``copies`` column counts the stored rows of the slot.
    """
    agg = [F.min(_current_key(("locality", "day", "loaded_at"))).alias("k")]
    if with_copies:
        agg.append(F.count(F.lit(1)).alias("copies"))
    # A station's day travels to one task, so that what is summed up per day
    # afterwards has collapsed to one row a station before it is exchanged.
    rows = obs.withColumn("_date", F.to_date("ts")).repartition("station_code", "_date")
    out = rows.groupBy("station_code", "_date", "ts").agg(*agg)
    cols = [
        "station_code",
        F.col("k.locality").alias("locality"),
        F.col("k.day").alias("day"),
        "ts",
        *[F.col(f"k.{c}").alias(c) for c in READINGS],
        F.col("k.loaded_at").alias("loaded_at"),
    ]
    if with_copies:
        cols.append("copies")
    return out.select(*cols)


def slots_seen(obs: DataFrame, *per: str) -> DataFrame:
    """Per station and date, and by the columns ``per``: the rows, and which quarter hours they touch.

    Each quarter hour of a date has a bit.
    """
    quarter = "(hour(ts) * 4 + minute(ts) div 15)"
    half = lambda test, first: F.bit_or(F.expr(f"CASE WHEN {quarter} {test} THEN shiftleft(1L, int({quarter} - {first})) END"))
    return obs.groupBy("station_code", F.to_date("ts").alias("_date"), *per).agg(
        F.count(F.lit(1)).alias("rows"), half("< 48", 0).alias("morning"), half(">= 48", 48).alias("evening")
    )


def repeated_station_days(seen: DataFrame) -> DataFrame:
    """Stations and dates that may hold a slot more than once, from what :func:`slots_seen` gives for each.

    Where there are more rows than bits set, two rows share a quarter hour.
    """
    bits = [F.coalesce(F.bit_count(c), F.lit(0)) for c in ("morning", "evening")]
    return seen.where(F.col("rows") > bits[0] + bits[1]).select("station_code", "_date")


def stored_current(
    obs: DataFrame, with_copies: bool = False, few: int = FEW_STATION_DAYS, seen: DataFrame | None = None
) -> DataFrame:
    """The rows of :func:`current_observations`, for a table that is cheap to read more than once.

    Rows of stations and dates without a repeated slot stay where they are read,
    so that what is summed up from them collapses before it is exchanged.  If
    more than ``few`` stations and dates have repeats, all rows are exchanged.
    ``seen`` has the :func:`slots_seen` of all parts of ``obs``, if they are known.
    """
    if seen is None:
        seen = slots_seen(obs)
    else:
        bits = [F.bit_or(c).alias(c) for c in ("morning", "evening")]
        seen = seen.groupBy("station_code", "_date").agg(F.sum("rows").alias("rows"), *bits)
    repeated = cut_lineage(repeated_station_days(seen))
    found = repeated.limit(few + 1).count()
    if found > few:
        return current_observations(obs, with_copies)
    single = obs.select(*OBSERVATION_COLUMNS, *([F.lit(1).cast("long").alias("copies")] if with_copies else []))
    if not found:
        return single
    days = F.broadcast(repeated.select(F.col("station_code").alias("_station"), "_date"))
    same = F.col("station_code").eqNullSafe(F.col("_station")) & F.to_date("ts").eqNullSafe(F.col("_date"))
    chosen = current_observations(obs.join(days, same, "left_semi"), with_copies)
    return single.join(days, same, "left_anti").unionByName(chosen)


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def observation_gaps(obs: DataFrame) -> DataFrame:
    """Per station and day: slots present, slots missing from the 96-slot grid,
    missing readings of the kept rows, and stored rows beyond one per slot."""
    cur = stored_current(obs, with_copies=True)
    return cur.groupBy("station_code", "day").agg(
        F.count(F.lit(1)).alias("slots"),
        (F.lit(SLOTS_PER_DAY) - F.count(F.lit(1))).alias("missing_slots"),
        F.count_if(_missing("temp_c")).alias("missing_temp"),
        F.count_if(_missing("rain_mm")).alias("missing_rain"),
        F.count_if(_missing("wind_ms")).alias("missing_wind"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
    )


def distinct_localities(obs: DataFrame) -> DataFrame:
    """Localities with readings, their number of stations and stored rows."""
    return obs.groupBy("locality").agg(
        F.count_distinct("station_code").alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )


def nest_readings(obs: DataFrame) -> DataFrame:
    """Rain and wind as records: rain{rain_mm}, wind{speed_ms, bearing_deg}."""
    return obs.select(
        "station_code",
        "locality",
        "day",
        "ts",
        "temp_c",
        F.struct(F.col("rain_mm").alias("rain_mm")).alias("rain"),
        F.struct(F.col("wind_ms").alias("speed_ms"), F.col("wind_deg").alias("bearing_deg")).alias("wind"),
    )


def flatten_readings(nested: DataFrame) -> DataFrame:
    """Inverse of :func:`nest_readings`."""
    return nested.select(
        "station_code",
        "locality",
        "day",
        "ts",
        "temp_c",
        F.col("rain.rain_mm").alias("rain_mm"),
        F.col("wind.speed_ms").alias("wind_ms"),
        F.col("wind.bearing_deg").alias("wind_deg"),
    )


def merge_observations(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert aligned rows into the history: the current rule over their union."""
    cols = list(OBSERVATION_COLUMNS)
    return current_observations(history.select(*cols).unionByName(landed.select(*cols)))


LATE_AFTER_MINUTES = 24 * 60


def load_latency(obs: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per station and day: how long after their slot the stored rows were loaded.

    Delays are in minutes from the slot start to ``loaded_at`` over every
    stored row (copies included); ``late_rows`` counts rows stored more than
    ``late_after_minutes`` after their slot, the rows an incremental job sees
    arrive late.
    """
    delay = F.expr("timestampdiff(MINUTE, ts, loaded_at)")
    return obs.groupBy("station_code", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(delay).alias("min_delay_min"),
        F.max(delay).alias("max_delay_min"),
        F.avg(delay).alias("mean_delay_min"),
        F.count_if(delay > late_after_minutes).alias("late_rows"),
    )
