"""Stream plumbing shared by the incremental jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skillcast.session import path_exists


FILES_PER_BATCH = 1000  # a first run over a long history is worked off in parts


def stream_files(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``source`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(source)


def run_until_caught_up(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"
) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    Progress is kept in ``checkpoint``; the next run resumes after the last
    committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions present in ``df``, a few well-sized files each."""
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def stored_or_none(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A state table, which may have no file yet; None before the first write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None
