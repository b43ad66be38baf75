"""Stored fact tables fed by landed documents: appends and station-day merges.

These are the write paths of ingest.  The batch jobs call them once over all
landed documents; the incremental jobs call them per micro-batch.  Both are
idempotent: a document already stored adds nothing, and a station-day is only
replaced by a payload that wins over the stored one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skillcast.session import cut_lineage, path_exists
from skillcast.sources import bulletins as bl
from skillcast.sources import readings as rd
from skillcast.sources.partitions import batch_days, on_days
from skillcast.sources.registry import latest_documents
from skillcast.sources.tables import LANDED_DOCS

STORED_OBSERVATIONS = (
    "station_code string, locality string, day date, ts timestamp_ntz, temp_c double, rain_mm double, "
    "wind_ms double, wind_deg double, loaded_at timestamp_ntz, doc_sha string"
)
REJECT_KEY = ["source_key", "fetched_at", "doc_sha"]


def _stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The stored table, which may have no file yet; None before the first write."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The stored table; no rows before the first write."""
    stored = _stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def stored_observations(spark: SparkSession, path: str, stations: DataFrame) -> DataFrame:
    """Stored readings with the localities that ``stations`` give now, which may have changed since."""
    rows = stored_table(spark, path, STORED_OBSERVATIONS).drop("locality")
    return rows.join(stations.select("station_code", "locality"), "station_code", "left").select(*rd.OBSERVATION_ROW)


def _replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_bulletins(spark: SparkSession, docs: DataFrame, localities: DataFrame, table: str) -> None:
    """Append the forecast rows of bulletins not yet stored in ``table`` (by day).

    Rows carry their document's identity (key, fetch instant, body hash); only
    the touched days' identities are read back to skip what is stored already.
    Each row is looked up by itself, so a document offered again adds the rows
    of stations registered since, and those that an interrupted write left out.
    """
    key = ["day", "locality", "doc_id", "lead_day", "band"]
    rows = cut_lineage(bl.forecast_rows(docs, localities, with_doc_id=True))
    stored = _stored(spark, table, rows.schema)
    if stored is not None:
        seen = on_days(stored, batch_days(rows)).select(*(F.col(c).alias(f"_{c}") for c in key))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
        rows = rows.join(seen, same, "left_anti")
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(table)


def _stored_bodies(spark: SparkSession, source: str, keys: DataFrame) -> DataFrame:
    """Bodies of already-landed payloads, looked up by (source_key, fetched_at, doc_sha)."""
    landed = spark.read.schema(LANDED_DOCS).parquet(source)
    wanted = keys.select(
        F.col("station_code").alias("source_key"), F.col("loaded_at").alias("fetched_at"), F.col("stored_sha").alias("doc_sha")
    ).distinct()
    hit = landed.join(wanted.select("source_key", "fetched_at").distinct(), ["source_key", "fetched_at"], "left_semi")
    hit = hit.withColumn("doc_sha", F.sha2("body", 256)).join(wanted, REJECT_KEY, "left_semi")
    return hit.dropDuplicates(REJECT_KEY).select(
        F.col("source_key").alias("station_code"),
        F.col("fetched_at").alias("loaded_at"),
        F.col("doc_sha").alias("stored_sha"),
        F.col("body").alias("stored_body"),
    )


def merge_payloads(spark: SparkSession, batch: DataFrame, dim: DataFrame, table: str, rejects: str, source: str) -> None:
    """Align winning payloads and replace the station-days they supersede; append rejects.

    Per (station, target day) the latest well-formed dated payload wins, equal
    instants going to the greatest body; the stored winner's instant and hash
    are kept with its rows, and its body is looked up in the landed files at
    ``source`` only when a new payload ties with it.  A winning payload
    replaces the 96 rows of its station-day; other stations' rows of that day
    stay.  Rejected payloads are appended once each.
    """
    headers = rd.payload_headers(batch, keep_body=True).withColumn("doc_sha", F.sha2("body", 256))
    bad = headers.where(~F.col("well_formed") | F.col("target_day").isNull()).select(
        "source_key",
        "fetched_at",
        F.when(~F.col("well_formed"), F.lit("malformed XML")).otherwise(F.lit("no payload date")).alias("reason"),
        "doc_sha",
    ).dropDuplicates(REJECT_KEY)
    old_bad = _stored(spark, rejects, bad.schema)
    if old_bad is not None:
        bad = bad.join(old_bad.select(*REJECT_KEY), REJECT_KEY, "left_anti")
    bad.write.mode("append").parquet(rejects)

    dated = headers.where(F.col("well_formed") & F.col("target_day").isNotNull())
    best = latest_documents(dated.withColumnRenamed("source_key", "station_code"), ["station_code", "target_day"], F.lit(True))
    # The chosen payloads are read several times below; keep them rather than
    # repeat the exchange of their bodies (a lost copy is recomputed).
    chosen = best.withColumn("doc_sha", F.sha2("body", 256)).persist(StorageLevel.MEMORY_AND_DISK)
    held = [chosen]

    stored = _stored(spark, table, STORED_OBSERVATIONS)
    days = batch_days(chosen.select(F.col("target_day").alias("day")))
    if stored is not None:
        winners_now = (
            on_days(stored, days)
            .select("station_code", "day", "loaded_at", F.col("doc_sha").alias("stored_sha"))
            .distinct()
        )
        cand = chosen.join(
            winners_now.withColumnRenamed("day", "target_day"), ["station_code", "target_day"], "left"
        )
        ties = cand.where((F.col("fetched_at") == F.col("loaded_at")) & (F.col("doc_sha") != F.col("stored_sha")))
        if ties.isEmpty():
            cand = cand.withColumn("stored_body", F.lit(None).cast("string"))
        else:
            cand = cand.join(_stored_bodies(spark, source, ties), ["station_code", "loaded_at", "stored_sha"], "left")
        wins = (
            F.col("loaded_at").isNull()
            | (F.col("fetched_at") > F.col("loaded_at"))
            | ((F.col("fetched_at") == F.col("loaded_at")) & (F.col("body") > F.col("stored_body")))
        )
        chosen = cand.where(wins).select("station_code", "target_day", "fetched_at", "body", "doc_sha")
        chosen = chosen.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(chosen)
        # Only days with a winning payload are rewritten.
        days = batch_days(chosen.select(F.col("target_day").alias("day")))

    if days:
        aligned = rd.align_payloads(chosen).join(
            chosen.select("station_code", F.col("target_day").alias("day"), "doc_sha"), ["station_code", "day"]
        )
        rows = aligned.join(dim, "station_code", "left").select(*rd.OBSERVATION_ROW, "loaded_at", "doc_sha")
        if stored is not None:
            replaced = chosen.select("station_code", F.col("target_day").alias("day"))
            kept = on_days(stored, days).join(replaced, ["station_code", "day"], "left_anti")
            rows = kept.select(*rows.columns).unionByName(rows)
        # The kept rows come from the partitions being replaced: cut the lineage first.
        _replace_partitions(cut_lineage(rows), table, ["day"])
    for df in held:
        df.unpersist()
