"""Incremental ingest of landed payloads and bulletins.

Each micro-batch goes through the same write paths as the batch ingest
(:mod:`skillcast.sources.stores`), so a stream that has caught up holds the
same table as one batch run over every landed file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillcast.session import cut_lineage
from skillcast.sources.stores import append_bulletins, merge_payloads
from skillcast.sources.tables import LANDED_DOCS
from skillcast.streaming.common import run_until_caught_up, stream_files


def ingest_forecasts_incrementally(
    spark: SparkSession,
    source: str,
    stations: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the forecast rows of newly landed bulletins to ``table`` (by day).

    A batch skips documents whose rows are already stored, so replays and
    re-landed copies add nothing.
    """
    localities = cut_lineage(stations.select("locality").distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_bulletins(spark, batch, localities, table)

    run_until_caught_up(stream_files(spark, source, LANDED_DOCS, max_files_per_trigger), handle, checkpoint)


def ingest_observations_incrementally(
    spark: SparkSession,
    source: str,
    stations: DataFrame,
    table: str,
    rejects: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Align newly landed payloads and replace the station-days they supersede."""
    dim = cut_lineage(stations.select("station_code", "locality"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_payloads(spark, batch, dim, table, rejects, source)

    run_until_caught_up(stream_files(spark, source, LANDED_DOCS, max_files_per_trigger), handle, checkpoint)
