"""Relational tables over JDBC: parallel reads and batched appends.

The caller supplies the URL and the connection properties (user, password,
driver class); nothing here names a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table; with a numeric or date ``partition_column`` the read is split
    into ``num_partitions`` range queries that run in parallel."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 10000) -> None:
    """Append rows in batches of ``batch_size`` per statement, from every partition."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.save()
