"""The whole collection day in one job: ingest, scoring and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillcast.operators.scoring import verification_scoring
from skillcast.plans.ingest import update_forecasts, update_observations
from skillcast.plans.reporting import store_reports
from skillcast.session import dataset_path
from skillcast.sources.registry import station_dimension
from skillcast.sources.tables import FORECAST_COLUMNS, read_documents, read_table


def nightly_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in all landed documents, bring both histories up to date, rescore and report accuracy.

    Forecasts stored earlier are so graded against readings that landed later,
    and landed forecasts against either.  Each step stores its table in the
    job's own folder; a run without new documents leaves them as they are.
    """
    base = dataset_path(spark, tables_dir, "nightly")
    station_dimension(read_documents(spark, tables_dir, "registry_docs")).write.mode("overwrite").parquet(f"{base}/stations")
    stations = spark.read.parquet(f"{base}/stations")
    observations = update_observations(spark, tables_dir, stations, f"{base}/observations", f"{base}/rejects")
    landed = update_forecasts(spark, tables_dir, stations, f"{base}/forecasts").select(*FORECAST_COLUMNS)
    forecasts = read_table(spark, tables_dir, "forecasts").select(*FORECAST_COLUMNS).unionByName(landed)
    return store_reports(spark, verification_scoring(observations, forecasts), f"{base}/scored", f"{base}/reports")
