"""Verification jobs over the stored observation and forecast tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillcast.operators import evidence
from skillcast.operators import forecasts as fc
from skillcast.operators import infill, insights
from skillcast.operators import observations as ob
from skillcast.operators import reports as rp
from skillcast.operators import scoring as sc
from skillcast.operators import sheets
from skillcast.operators import summaries as sm
from skillcast.operators.ordering import daily_ordered, sheets_ordered
from skillcast.session import dataset_path
from skillcast.sources.tables import read_table


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def _fc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecasts")


def scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored pairs of both horizons, as one lazy plan over the stored tables."""
    return sc.verification_scoring(_obs(spark, tables_dir), _fc(spark, tables_dir))


def write_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet", cluster: bool = False
) -> None:
    """Replace a stored table at ``path``.

    ``cluster=True`` rebalances rows by the partition columns first: adaptive
    execution gathers each partition value into few tasks and splits a value
    that holds too many rows, so the table gets a few well-sized files per
    partition instead of one per task and partition.
    """
    if partition_by and cluster:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_back(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Scan a stored table in a given column order."""
    return spark.read.format(fmt).load(path).select(*columns)


# ---- observations -----------------------------------------------------------

def observations_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the one-row-per-slot observation table, partitioned by day."""
    path = dataset_path(spark, tables_dir, "tables", "observations_current")
    cur = ob.stored_current(_obs(spark, tables_dir))
    write_table(cur, path, ["day"], cluster=True)
    return read_back(spark, path, list(ob.OBSERVATION_COLUMNS))


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing slots and readings per station and day."""
    return ob.observation_gaps(_obs(spark, tables_dir))


def load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay between slot and load per station and day."""
    return ob.load_latency(_obs(spark, tables_dir))


def distinct_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localities with readings, their stations and stored rows."""
    return ob.distinct_localities(_obs(spark, tables_dir))


def observations_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings with rain and wind as nested records."""
    return ob.nest_readings(_obs(spark, tables_dir))


def temperature_infill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the gaps in stored temperatures; returns the filled slots.

    Stores the completed grid, filled slots flagged, and a report of the errors
    on readings that were held back, beside those of a plain guess.
    """
    path = dataset_path(spark, tables_dir, "tables", "temperature_grid")
    measured = infill.measured_days(ob.stored_current(_obs(spark, tables_dir)))
    write_table(measured, f"{path}/readings")
    grid = infill.whole_days(read_back(spark, f"{path}/readings", measured.columns))
    write_table(grid.repartition("station_code"), f"{path}/measured")  # a station's days side by side
    grid = read_back(spark, f"{path}/measured", list(infill.GRID))
    write_table(infill.held_back_errors(grid), f"{path}/errors")
    write_table(infill.filled_grid(grid), f"{path}/filled", ["day"], cluster=True)
    return read_back(spark, f"{path}/filled", ["station_code", "ts", "temp_c", "filled"]).where("filled").drop("filled")


# ---- summaries and forecasts -------------------------------------------------

def band_summary_6h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """6-hour band summaries with daily extremes and observed classes."""
    return sm.band_summary_6h(_obs(spark, tables_dir))


def band_summary_12h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12-hour band summaries rolled up from the 6-hour means."""
    return sm.band_summary_12h(_obs(spark, tables_dir))


def forecast_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored forecasts without exact repeats."""
    return fc.forecast_dedup(_fc(spark, tables_dir))


def forecasts_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded forecasts per horizon, without repeats and descriptions."""
    return fc.forecasts_by_horizon(_fc(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast slots issued in more than one version."""
    return fc.forecast_revisions(_fc(spark, tables_dir))


def locality_day_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a sheet per locality and day, observed bands beside forecasts, in reading order."""
    path = dataset_path(spark, tables_dir, "reports", "sheets")
    rows = sheets.locality_day_sheets(band_summary_6h(spark, tables_dir), forecasts_by_horizon(spark, tables_dir))
    write_table(sheets_ordered(rows), path)
    return sheets_ordered(read_back(spark, path, rows.columns))


# ---- scoring -------------------------------------------------------------------

def verification_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score both horizons and store the table partitioned by horizon and day."""
    path = dataset_path(spark, tables_dir, "tables", "scored")
    write_table(scored_pairs(spark, tables_dir), path, ["horizon", "day"], cluster=True)
    return read_back(spark, path, list(sc.SCORED_COLUMNS))


def unmatched_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries without forecasts and forecasts without summaries, per horizon."""
    return sc.unmatched_summaries(_obs(spark, tables_dir), _fc(spark, tables_dir))


# ---- reports -------------------------------------------------------------------

def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade shares per horizon and measure, in both NULL modes."""
    return rp.grade_distribution(scored_pairs(spark, tables_dir))


def grade_distribution_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade shares per lead day and measure, in both NULL modes."""
    return rp.grade_distribution_by_lead(scored_pairs(spark, tables_dir))


def grade_distribution_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day grade shares per locality and measure."""
    return rp.grade_distribution_by_locality(scored_pairs(spark, tables_dir))


def grade_distribution_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade shares per horizon, band and measure."""
    return rp.grade_distribution_by_band(scored_pairs(spark, tables_dir))


def grade_distribution_multi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade shares per horizon, locality and measure, NULL grades kept."""
    return rp.grade_distribution_multi(scored_pairs(spark, tables_dir))


def locality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the per-locality next-day report and return it."""
    path = dataset_path(spark, tables_dir, "tables", "locality_report")
    write_table(rp.locality_report(scored_pairs(spark, tables_dir)), path)
    return read_back(spark, path, ["locality", "measure", "grade", "count", "total", "fraction"])


def accuracy_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer the stored accuracy lookups from the next-day locality report."""
    report = rp.locality_report(scored_pairs(spark, tables_dir))
    return rp.accuracy_lookup(read_table(spark, tables_dir, "lookup_requests"), report)


def daily_mean_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean grade per horizon, measure and day, sorted by day."""
    return daily_ordered(rp.daily_mean_grade(scored_pairs(spark, tables_dir)))


def daily_grade_imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean grades with gaps filled, rounded half to even."""
    return rp.daily_grade_imputed(rp.daily_mean_grade(scored_pairs(spark, tables_dir)))


# ---- what grades don't show ------------------------------------------------------

def class_contingency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast classes against observed classes, to show forecasts that run too high or too low."""
    return insights.class_contingency(scored_pairs(spark, tables_dir))


def rain_probability_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often it rained for each forecast rain probability, per lead day."""
    return insights.rain_probability_reliability(scored_pairs(spark, tables_dir))


def skill_by_station_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade shares by the number of stations that a locality pools."""
    return insights.skill_by_station_density(scored_pairs(spark, tables_dir), distinct_localities(spark, tables_dir))


def skill_over_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether forecasts beat the guess that the weather stays as last observed."""
    return insights.skill_over_persistence(scored_pairs(spark, tables_dir), sm.band_summaries(_obs(spark, tables_dir)))


def station_temperature_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that read warmer or colder than the others of their locality."""
    return insights.station_temperature_offsets(_obs(spark, tables_dir))


def wind_direction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By how many degrees forecast wind directions miss the observed ones, and to which side."""
    return insights.wind_direction_errors(_obs(spark, tables_dir), forecasts_by_horizon(spark, tables_dir))


# ---- how much the figures can be trusted -------------------------------------------

def grade_share_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade shares per lead day with intervals that allow for each day's common weather."""
    return evidence.grade_share_intervals(scored_pairs(spark, tables_dir))


def locality_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Localities ranked by next-day accuracy, few forecasts putting none first or last."""
    return evidence.locality_ranking(scored_pairs(spark, tables_dir))


def forecast_quality_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which forecast quality changed for good, per horizon and measure."""
    return evidence.forecast_quality_shifts(rp.daily_mean_grade(scored_pairs(spark, tables_dir)))
