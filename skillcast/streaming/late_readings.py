"""Band summaries that a late reading updates alone, without rewriting its day.

When readings arrive, only the bands whose current readings changed are summed
up again, and the new sums are appended as a revision.  A summary adds up the
latest revisions of all stations of a locality, so a locality with very many
stations is never held under one key.

Bands that are new are summed up from the arriving rows.  Only bands that have a
revision are read again from the landed rows, which must stay where they landed.
A fingerprint of the readings in each sum tells whether anything changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.functions.scales import BANDS_6H, SLOTS_PER_BAND, band_6h, nan_to_null, narrow32
from skillcast.operators.observations import OBSERVATION_COLUMNS, READINGS, current_observations, stored_current
from skillcast.operators.summaries import SUMMARY_COLUMNS, band_rows, classify_bands
from skillcast.session import cut_lineage, path_exists
from skillcast.sources.tables import OBSERVATIONS
from skillcast.streaming.common import replace_partitions, run_until_caught_up, stream_files

_BAND = ["station_code", "slot_day", "band"]


def _keyed(observations: DataFrame) -> DataFrame:
    return observations.withColumns({"slot_day": F.to_date("ts"), "band": band_6h("ts")})


def station_band_sums(current: DataFrame) -> DataFrame:
    """Counts, sums and temperature extremes of each station's bands, which add up over stations."""
    told_apart = [c for r in READINGS for c in (F.col(r), F.col(r).isNull())]
    rows = current.withColumn("reading", F.xxhash64("ts", *told_apart, "loaded_at", "locality", "day"))
    rows = rows.withColumns({c: nan_to_null(narrow32(c)) for c in READINGS})
    return rows.groupBy(*_BAND, "locality", "day").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count(c).alias(f"n_{c}") for c in READINGS],
        *[F.sum(c).alias(f"sum_{c}") for c in READINGS],
        F.min("temp_c").alias("temp_min"),
        F.max("temp_c").alias("temp_max"),
        F.bit_xor("reading").alias("fingerprint"),
    )


def _of_bands(rows: DataFrame, bands: DataFrame, how: str) -> DataFrame:
    """Join rows with bands, missing keys being equal."""
    named = bands.withColumnsRenamed({c: f"_{c}" for c in _BAND})
    joined = rows.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _BAND], how)
    return joined.drop(*(f"_{c}" for c in _BAND))


def latest_sums(revisions: DataFrame) -> DataFrame:
    """The sums of each station's bands in their latest revision."""
    latest = F.max("revision").over(Window.partitionBy(*_BAND))
    return revisions.withColumn("_latest", latest).where("revision = _latest").drop("_latest")


def _changed_sums(arrived: DataFrame, source: str, revisions: DataFrame) -> DataFrame:
    """New sums of the bands that arriving rows change, some of which may have a revision."""
    touched = arrived.select(*_BAND).distinct()
    stored = latest_sums(_of_bands(revisions.select(*_BAND, "revision", "fingerprint"), touched, "left_semi"))
    known = cut_lineage(stored.groupBy(*_BAND).agg(F.bit_xor("fingerprint").alias("before")))
    new = station_band_sums(_keyed(current_observations(_of_bands(arrived, known.drop("before"), "left_anti"))))
    first, last, bands = known.agg(F.min("slot_day"), F.max("slot_day"), F.count("*")).first()
    if not bands:
        return new
    # Literal bounds reach the scan; a missing time is kept for the join to decide.
    within = (F.col("ts") >= F.lit(first)) & (F.col("ts") < F.date_add(F.lit(last), 1))
    landed = arrived.sparkSession.read.schema(OBSERVATIONS).parquet(source).where(F.coalesce(within, F.lit(True)))
    again = station_band_sums(_keyed(current_observations(_of_bands(_keyed(landed), known.drop("before"), "left_semi"))))
    again = again.withColumn("after", F.bit_xor("fingerprint").over(Window.partitionBy(*_BAND)))
    return new.unionByName(_of_bands(again, known, "inner").where("before <> after").drop("before", "after"))


def update_late_readings(
    spark: SparkSession,
    source: str,
    revisions: str,
    checkpoint: str,
    quiet_days: float | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append new sums of the bands that arriving rows change to the table ``revisions``.

    The table and the ``checkpoint`` belong together: a batch that is repeated
    after a failure replaces its own revision.  ``quiet_days`` has no effect: no
    readings are held in memory or state that would have to expire.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*OBSERVATION_COLUMNS)
        if batch_id and path_exists(batch.sparkSession, revisions):
            earlier = batch.sparkSession.read.parquet(revisions).where(F.col("revision") < batch_id)
            sums = _changed_sums(_keyed(rows), source, earlier)
        else:
            sums = station_band_sums(_keyed(stored_current(rows)))
        replace_partitions(sums.withColumn("revision", F.lit(batch_id).cast("long")), revisions, ["revision"])

    run_until_caught_up(stream_files(spark, source, OBSERVATIONS, max_files_per_trigger), handle, checkpoint)


def summaries_of_revisions(revisions: DataFrame) -> DataFrame:
    """Both horizons' band summaries from the latest sums of every station's bands."""
    columns = []
    for band in BANDS_6H:
        of_band = lambda c, band=band: F.sum(F.when(F.col("band") == band, F.col(c)))
        name = band.replace("-", "_")
        columns.append(F.coalesce(of_band("n"), F.lit(0)).alias(f"n_{name}"))
        for c in READINGS:
            mean = F.try_divide(of_band(f"sum_{c}"), of_band(f"n_{c}"))
            columns.append((mean * F.lit(float(SLOTS_PER_BAND)) if c == "rain_mm" else mean).alias(f"{c}_{name}"))
    extremes = F.min("temp_min").alias("day_temp_min"), F.max("temp_max").alias("day_temp_max")
    daily = latest_sums(revisions).groupBy("locality", "day").agg(*columns, *extremes)
    return classify_bands(band_rows(daily)).select("horizon", *SUMMARY_COLUMNS)
