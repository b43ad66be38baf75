"""Station registry: XML documents to the station dimension.

A registry document lists ``stazione`` elements (namespace urn:x-meteo:obs) at
any depth, whatever the wrapper element names.  The dimension keeps, per feed,
only its latest well-formed fetch, and per station code its last element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillcast.functions.scales import station_locality
from skillcast.sources.documents import parse_record, records, to_int_code, xml_well_formed

STATION_ELEMENT = "stazione"
# Child elements of a station record and the columns they become.
STATION_FIELDS = {
    "codice": "station_code",
    "nome": "name",
    "nomebreve": "short_name",
    "quota": "altitude_m",
}
DIMENSION_COLUMNS = ("station_code", "name", "short_name", "locality", "source_key", "fetched_at")


def parse_stations(registry_docs: DataFrame, element: str = STATION_ELEMENT) -> DataFrame:
    """One row per station element of every well-formed registry document.

    ``position`` is the element's 0-based index within its document.
    """
    docs = registry_docs.where(xml_well_formed("body"))
    exploded = docs.select(
        "source_key",
        "fetched_at",
        F.posexplode(records("body", element)).alias("position", "rec"),
    )
    rec = parse_record(F.col("rec"), list(STATION_FIELDS))
    return exploded.select(
        "source_key",
        "fetched_at",
        "position",
        rec["codice"].alias("station_code"),
        rec["nome"].alias("name"),
        rec["nomebreve"].alias("short_name"),
        to_int_code(rec["quota"]).alias("altitude_m"),
        station_locality(rec["nome"]).alias("locality"),
    )


def station_registry_parse(registry_docs: DataFrame) -> DataFrame:
    return parse_stations(registry_docs).select(
        "source_key", "fetched_at", "station_code", "name", "short_name", "altitude_m", "locality"
    )


def latest_documents(docs: DataFrame, keys: list[str], well_formed) -> DataFrame:
    """Per key, the well-formed document with the greatest fetched_at, then greatest body.

    The partial aggregate keeps one document per key in each map task before
    the exchange, so copies of a document landed many times never travel
    together to one task.
    """
    latest = docs.where(well_formed).groupBy(*keys).agg(F.max(F.struct("fetched_at", "body")).alias("d"))
    return latest.select(*keys, F.col("d.fetched_at").alias("fetched_at"), F.col("d.body").alias("body"))


def station_dimension(registry_docs: DataFrame, exclude_codes=(), exclude_names=()) -> DataFrame:
    """One row per station code from the latest fetch of each registry feed.

    A code listed twice in a document keeps its last element; a code in
    several feeds keeps the latest fetch, then the greatest feed key.
    Stations whose code is in ``exclude_codes`` or whose name is in
    ``exclude_names`` are dropped as whole records, so codes and names can
    never be paired up wrongly.
    """
    latest = latest_documents(registry_docs, ["source_key"], xml_well_formed("body"))
    stations = parse_stations(latest).where(F.col("station_code").isNotNull())
    if exclude_codes:
        stations = stations.where(~F.col("station_code").isin(*exclude_codes))
    if exclude_names:
        stations = stations.where(~F.coalesce(F.col("name").isin(*exclude_names), F.lit(False)))
    pick = F.max(
        F.struct("fetched_at", "source_key", "position", "name", "short_name", "locality")
    ).alias("s")
    chosen = stations.groupBy("station_code").agg(pick)
    return chosen.select(
        "station_code",
        F.col("s.name").alias("name"),
        F.col("s.short_name").alias("short_name"),
        F.col("s.locality").alias("locality"),
        F.col("s.source_key").alias("source_key"),
        F.col("s.fetched_at").alias("fetched_at"),
    )


def registry_localities(registry_docs: DataFrame) -> DataFrame:
    """Distinct station localities named in any well-formed registry document."""
    return parse_stations(registry_docs).select("locality").where(F.col("locality").isNotNull()).distinct()
