"""Forecast bulletins: JSON documents to flat forecast rows.

A bulletin nests localities -> days -> bands.  The position of a day in its
locality's list is the lead day (0 = the issue day).  Codes may be written as
strings or numbers, so they are read as text and converted, which also accepts
'2.0'; -1 ("not available") is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillcast.functions.scales import forecast_locality
from skillcast.sources.documents import json_well_formed, parse_json, to_int_code

DAY_FORMAT = "yyyy-MM-dd"

# Band fields of a bulletin -> forecast columns, in stored column order.
BAND_FIELDS = (
    ("idPrecProb", "fc_rain_prob"),
    ("descPrecProb", "fc_rain_prob_desc"),
    ("idPrecInten", "fc_rain_class"),
    ("descPrecInten", "fc_rain_class_desc"),
    ("idVentoIntQuota", "fc_aloft_class"),
    ("descVentoIntQuota", "fc_aloft_class_desc"),
    ("idVentoDirQuota", "fc_aloft_sector"),
    ("descVentoDirQuota", "fc_aloft_sector_desc"),
    ("idVentoIntValle", "fc_wind_class"),
    ("descVentoIntValle", "fc_wind_class_desc"),
    ("idVentoDirValle", "fc_wind_sector"),
    ("descVentoDirValle", "fc_wind_sector_desc"),
)

_BAND_TYPE = ", ".join(["fasciaOre: STRING"] + [f"{f}: STRING" for f, _ in BAND_FIELDS])
BULLETIN_SCHEMA = (
    "dataPubblicazione STRING, previsione ARRAY<STRUCT<localita: STRING, giorni: ARRAY<STRUCT<"
    "giorno: STRING, tMinGiorno: STRING, tMaxGiorno: STRING, "
    f"fasce: ARRAY<STRUCT<{_BAND_TYPE}>>>>>>"
)
FORECAST_ROW = (
    "locality",
    "day",
    "lead_day",
    "fc_temp_min",
    "fc_temp_max",
    "band",
    *[c for _, c in BAND_FIELDS],
)


def bulletin_localities(bulletin_docs: DataFrame, keys=("source_key", "fetched_at")) -> DataFrame:
    """(keys..., locality) per previsione element of each well-formed bulletin."""
    parsed = bulletin_docs.where(json_well_formed("body")).select(
        *keys, parse_json("body", BULLETIN_SCHEMA).alias("j")
    )
    return parsed.select(*keys, F.explode("j.previsione.localita").alias("name")).select(
        *keys, forecast_locality("name").alias("locality")
    )


def flatten_bulletins(bulletin_docs: DataFrame) -> DataFrame:
    """One row per band of each day of each locality of every landed bulletin.

    Malformed bodies and empty band lists give no rows.  ``source_key`` and
    ``fetched_at`` of the landed row are kept.
    """
    return _flatten(bulletin_docs).drop("doc_sha", "place_pos", "band_pos")


def _flatten(bulletin_docs: DataFrame) -> DataFrame:
    """Flattened rows plus the document's SHA-256 and the row's place and band positions.

    Document hash and positions identify a row within its landed document, so
    copies of a document can be removed after flattening without moving bodies.
    """
    parsed = bulletin_docs.select(
        "source_key", "fetched_at", F.sha2("body", 256).alias("doc_sha"), parse_json("body", BULLETIN_SCHEMA).alias("j")
    )
    keys = ["source_key", "fetched_at", "doc_sha"]
    places = parsed.select(*keys, F.posexplode("j.previsione").alias("place_pos", "p"))
    days = places.select(
        *keys, "place_pos", F.col("p.localita").alias("localita"), F.posexplode("p.giorni").alias("lead_day", "g")
    )
    bands = days.select(*keys, "place_pos", "localita", "lead_day", "g", F.posexplode("g.fasce").alias("band_pos", "f"))
    return bands.select(
        forecast_locality("localita").alias("locality"),
        F.try_to_date(F.trim("g.giorno"), DAY_FORMAT).alias("day"),
        F.col("lead_day").cast("int").alias("lead_day"),
        to_int_code(F.col("g.tMinGiorno")).alias("fc_temp_min"),
        to_int_code(F.col("g.tMaxGiorno")).alias("fc_temp_max"),
        F.col("f.fasciaOre").alias("band"),
        *[
            (F.col(f"f.{field}") if column.endswith("_desc") else to_int_code(F.col(f"f.{field}"))).alias(column)
            for field, column in BAND_FIELDS
        ],
        "source_key",
        "fetched_at",
        "doc_sha",
        "place_pos",
        "band_pos",
    )


def forecast_rows(bulletin_docs: DataFrame, station_localities: DataFrame, with_doc_id: bool = False) -> DataFrame:
    """Stored forecast rows: distinct landed bulletins, localities with a station only.

    A landed row repeated with the same source_key, fetched_at and body counts
    once: copies are dropped after flattening by document hash and position.

    ``loaded_at`` is the bulletin's fetched_at.  The locality filter is a
    left-semi join against the (small) set of station localities.
    """
    flat = _flatten(bulletin_docs).dropDuplicates(
        ["source_key", "fetched_at", "doc_sha", "place_pos", "lead_day", "band_pos"]
    )
    kept = flat.join(station_localities.select("locality").distinct(), "locality", "left_semi")
    extra = [document_id("source_key", "fetched_at", "doc_sha").alias("doc_id")] if with_doc_id else []
    return kept.select(*FORECAST_ROW, F.col("fetched_at").alias("loaded_at"), *extra)


def document_id(source_key, fetched_at, doc_sha):
    """Identity of a landed document: its key, fetch instant and body hash."""
    return F.sha2(F.concat_ws("|", F.col(source_key), F.col(fetched_at).cast("string"), F.col(doc_sha)), 256)
