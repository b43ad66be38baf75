"""Incremental band summaries and grade shares over arriving observation and forecast rows.

Rows may arrive late (days after their slot).  Every micro-batch merges its
rows into day-partitioned state tables (current observations, distinct
forecasts), recomputes the band summaries and per-day grade counts of the days
it touched, and rewrites only those partitions.  Shares are a re-aggregation
of the per-day counts, which are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.operators.forecasts import forecast_dedup, forecasts_by_horizon
from skillcast.operators.observations import OBSERVATION_COLUMNS, slots_seen, stored_current
from skillcast.operators.reports import distribution_rows, grade_counts, rollup_counts
from skillcast.operators.scoring import grade_pairs, match_pairs
from skillcast.operators.summaries import SUMMARY_COLUMNS, band_summaries
from skillcast.session import cut_lineage
from skillcast.sources.partitions import Days, batch_days, on_days
from skillcast.sources.tables import FORECAST_COLUMNS, FORECASTS, OBSERVATIONS
from skillcast.streaming.common import replace_partitions, run_until_caught_up, stored_or_none, stream_files


def _touched(stored: DataFrame | None, days: Days) -> DataFrame | None:
    return None if stored is None else on_days(stored, days)


def _replaced(spark: SparkSession, merged: DataFrame, table: str, days: Days) -> DataFrame:
    """Replace the days of ``table`` by ``merged`` rows; returns them as stored.

    ``merged`` may read the days it replaces: new files take the place of old
    ones only when all are written.
    """
    replace_partitions(merged, table, ["day"])
    stored = _touched(stored_or_none(spark, table, merged.schema), days)
    return merged if stored is None else stored


def merge_observation_days(
    spark: SparkSession, batch: DataFrame, current_table: str, seen: DataFrame | None = None
) -> tuple[DataFrame, Days]:
    """Merge batch rows into the current-observation table.

    Returns the touched days' merged rows and the touched days.  Each use of a
    batch reads all of its files, so one pass gives the days and the slots:
    ``seen``, if the caller has it.
    """
    rows = batch.select(*OBSERVATION_COLUMNS)
    seen = cut_lineage(slots_seen(rows, "day")) if seen is None else seen
    days = batch_days(seen)
    old = _touched(stored_or_none(spark, current_table, rows.schema), days)
    if old is not None:
        rows = old.select(*OBSERVATION_COLUMNS).unionByName(rows)
        seen = slots_seen(old, "day").unionByName(seen)
    return _replaced(spark, stored_current(rows, seen=seen), current_table, days), days


def merge_forecast_days(
    spark: SparkSession, batch: DataFrame, dedup_table: str, days: Days | None = None
) -> tuple[DataFrame, Days]:
    """Merge batch rows into the distinct-forecast table; return merged rows and days.

    ``days`` are those of the batch, if the caller has them.
    """
    rows = forecast_dedup(batch)
    days = batch_days(rows) if days is None else days
    old = _touched(stored_or_none(spark, dedup_table, rows.schema), days)
    union = rows if old is None else old.select(*FORECAST_COLUMNS).unionByName(rows)
    return _replaced(spark, union.distinct(), dedup_table, days), days


def update_band_summaries(
    spark: SparkSession, source: str, current_table: str, summary_table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep both horizons' band summaries current while observation rows arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merged, _ = merge_observation_days(spark, batch, current_table)
        replace_partitions(band_summaries(merged, deduplicate=False), summary_table, ["day"])

    run_until_caught_up(stream_files(spark, source, OBSERVATIONS, max_files_per_trigger), handle, checkpoint)


def read_band_summaries(spark: SparkSession, summary_table: str, horizon: str = "short") -> DataFrame:
    return spark.read.parquet(summary_table).where(F.col("horizon") == horizon).select(*SUMMARY_COLUMNS)


def _tagged(stream: DataFrame, kind: str, own, other) -> DataFrame:
    own_cols = F.struct(*[F.col(f.name) for f in own.fields])
    other_null = F.lit(None).cast(other)
    fields = (own_cols.alias("obs"), other_null.alias("fc")) if kind == "obs" else (other_null.alias("obs"), own_cols.alias("fc"))
    return stream.select(F.lit(kind).alias("kind"), *fields)


def update_grade_shares(
    spark: SparkSession,
    observations_source: str,
    forecasts_source: str,
    state_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keep per-day grade counts by lead day current while both tables arrive as streams.

    The two streams are unioned into one query (one checkpoint).  A batch
    rescores every day it touches from the state tables and replaces those
    days' counts.
    """
    current_table = f"{state_dir}/current_observations"
    summary_table = f"{state_dir}/band_summaries"
    dedup_table = f"{state_dir}/forecasts_distinct"
    counts_table = f"{state_dir}/grade_counts"
    obs = _tagged(stream_files(spark, observations_source, OBSERVATIONS, max_files_per_trigger), "obs", OBSERVATIONS, FORECASTS)
    fc = _tagged(stream_files(spark, forecasts_source, FORECASTS, max_files_per_trigger), "fc", FORECASTS, OBSERVATIONS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        obs_rows = batch.where(F.col("kind") == "obs").select("obs.*")
        fc_rows = batch.where(F.col("kind") == "fc").select("fc.*")
        # One pass over the batch finds the days of both kinds and the slots of the readings.
        day = F.coalesce("obs.day", "fc.day").alias("day")
        seen = cut_lineage(slots_seen(batch.select("kind", "obs.station_code", "obs.ts", day), "day", "kind"))
        obs_seen, fc_seen = (seen.where(F.col("kind") == kind).drop("kind") for kind in ("obs", "fc"))
        merged, obs_days = merge_observation_days(spark, obs_rows, current_table, obs_seen)
        summarised = band_summaries(merged, deduplicate=False)
        replace_partitions(summarised, summary_table, ["day"])
        deduped, fc_days = merge_forecast_days(spark, fc_rows, dedup_table, batch_days(fc_seen))
        days = batch_days(obs_days.rows.union(fc_days.rows).withColumnRenamed("touched", "day"))
        if not days:
            return
        summaries = _touched(stored_or_none(spark, summary_table, summarised.schema), days)
        forecasts = _touched(stored_or_none(spark, dedup_table, deduped.schema), days)
        if summaries is None or forecasts is None:
            return
        scored = grade_pairs(match_pairs(summaries, forecasts_by_horizon(forecasts)))
        counts = grade_counts(scored, ["day", "lead_day"])
        replace_partitions(counts, counts_table, ["day"])

    run_until_caught_up(obs.unionByName(fc), handle, checkpoint)


def read_grade_shares(spark: SparkSession, state_dir: str) -> DataFrame:
    """By-lead grade shares from the per-day counts."""
    counts = spark.read.parquet(f"{state_dir}/grade_counts")
    rows = distribution_rows(rollup_counts(counts, ["lead_day"]), ["lead_day"])
    return rows.select("lead_day", "null_mode", "measure", "grade", "count", "total", "fraction")
