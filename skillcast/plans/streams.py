"""Incremental jobs over the landed and stored tables, run until caught up.

Each job's checkpoint and tables live in a fixed folder under the shared
checkpoint folder, so calling a job again resumes where the last run stopped
and returns the same result once every file has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillcast.operators.summaries import SUMMARY_COLUMNS
from skillcast.session import dataset_path
from skillcast.sources import bulletins as bl
from skillcast.sources import registry as rg
from skillcast.sources.stores import stored_observations, stored_table
from skillcast.sources.tables import FORECASTS, read_documents, table_path
from skillcast.streaming import ingest as si
from skillcast.streaming import late_readings as lr
from skillcast.streaming import summaries as ss


def table_files(tables_dir: str, name: str) -> str:
    """A glob naming a stored table's files, usable as a file-stream source."""
    path = table_path(tables_dir, name)
    folder, _, leaf = path.rpartition("/")
    return f"{folder}/{{{leaf}}}"


def stream_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The job's folder for one source folder: its checkpoint and tables live there."""
    return dataset_path(spark, tables_dir, "streams", name)


def observations_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed payloads into grid-aligned observations until caught up; return the table."""
    base = stream_folder(spark, "observations_incremental", tables_dir)
    stations = rg.station_dimension(read_documents(spark, tables_dir, "registry_docs"))
    si.ingest_observations_incrementally(
        spark,
        table_files(tables_dir, "reading_docs"),
        stations,
        f"{base}/observations",
        f"{base}/rejects",
        f"{base}/checkpoint",
    )
    return stored_observations(spark, f"{base}/observations", stations)


def forecasts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed bulletins into stored forecasts until caught up; return the table."""
    base = stream_folder(spark, "forecasts_incremental", tables_dir)
    stations = rg.station_dimension(read_documents(spark, tables_dir, "registry_docs"))
    si.ingest_forecasts_incrementally(
        spark, table_files(tables_dir, "bulletin_docs"), stations, f"{base}/forecasts", f"{base}/checkpoint"
    )
    return stored_table(spark, f"{base}/forecasts", FORECASTS).select(*bl.FORECAST_ROW, "loaded_at")


def streaming_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep 6-hour band summaries current as observation rows arrive; return them."""
    base = stream_folder(spark, "band_summary", tables_dir)
    ss.update_band_summaries(
        spark, table_files(tables_dir, "observations"), f"{base}/current", f"{base}/summaries", f"{base}/checkpoint"
    )
    return ss.read_band_summaries(spark, f"{base}/summaries")


def late_reading_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep 6-hour band summaries current, each late reading updating only its own band; return them."""
    base = stream_folder(spark, "late_readings", tables_dir)
    lr.update_late_readings(spark, table_files(tables_dir, "observations"), f"{base}/revisions", f"{base}/checkpoint")
    summaries = lr.summaries_of_revisions(spark.read.parquet(f"{base}/revisions"))
    return summaries.where("horizon = 'short'").select(*SUMMARY_COLUMNS)


def streaming_grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep by-lead grade shares current as observations and forecasts arrive; return them."""
    base = stream_folder(spark, "grade_distribution", tables_dir)
    ss.update_grade_shares(
        spark,
        table_files(tables_dir, "observations"),
        table_files(tables_dir, "forecasts"),
        f"{base}/state",
        f"{base}/checkpoint",
    )
    return ss.read_grade_shares(spark, f"{base}/state")
