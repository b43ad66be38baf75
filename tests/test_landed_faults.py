"""Faults in landed documents.  All documents here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skillcast.sources import documents as dc
from skillcast.sources import stores
from skillcast.sources.tables import LANDED_DOCS

AT = dt.datetime(2026, 8, 2, 6)


def landed(spark, *rows):
    return spark.createDataFrame(rows, LANDED_DOCS)


def payload(day="2026/08/02", *readings):
    series = "".join(f"<temperatura_aria><data>{t}</data><temperatura>{v}</temperatura></temperatura_aria>" for t, v in readings)
    return f"<dati><data>{day}</data>{series}</dati>"


@pytest.mark.parametrize(
    "body, valid",
    [('{"a":1}', True), ('{"a":1,"a":2}', True), ("[1, 2]", True), ("7", True),
     ('{"a":1} xyz', False), ("{'a':1}", False), ("1,2", False), ("", False), (None, False)],
)
def test_json_is_one_value(spark, body, valid):
    assert landed(spark, ("k", AT, body)).select(dc.json_well_formed("body").alias("ok")).first().ok is valid


def test_records_skip_comments_and_keep_what_follows_an_empty_one(spark):
    body = "<r><p /><p x='1'><v>2</v></p><!-- <p><v>3</v></p> --><p/></r>"
    found = landed(spark, ("k", AT, body)).select(dc.records("body", "p").alias("r")).first().r
    assert found == ["<p />", "<p x='1'><v>2</v></p>", "<p/>"]


def test_corrected_payload_of_the_same_instant_replaces_once(spark, scratch):
    first, second = payload("2026/08/02", ("2026-08-01T00:00:00", 1)), payload("2026/08/02", ("2026-08-01T00:00:00", 2))
    source = f"{scratch}/reading_docs"
    landed(spark, ("s", AT, first), ("s", AT, first), ("s", AT, second)).write.parquet(source)
    stations = spark.createDataFrame([("s", "here")], "station_code string, locality string")
    for batch in ([("s", AT, first)] * 2, [("s", AT, second)], [("s", AT, first)]):
        stores.merge_payloads(spark, landed(spark, *batch), stations, f"{scratch}/t", f"{scratch}/rejects", source)
    stored = spark.read.parquet(f"{scratch}/t")
    assert stored.count() == 96
    assert [r.temp_c for r in stored.where(F.col("temp_c").isNotNull()).collect()] == [2.0]


def test_bulletins_are_stored_once_and_late_stations_are_added(spark, scratch):
    band = '"fasce":[{"fasciaOre":"00-06"}]'
    days = f'[{{"giorno":"",{band}}},{{"giorno":"2026-08-02",{band}}}]'
    body = f'{{"previsione":[{{"localita":"Here","giorni":{days}}},{{"localita":"There","giorni":{days}}}]}}'
    docs = landed(spark, ("area", AT, body))
    counts = []
    for names in (["nowhere"], ["here"], ["here"], ["here", "there"]):
        localities = spark.createDataFrame([(n,) for n in names], "locality string")
        stores.append_bulletins(spark, docs, localities, f"{scratch}/f")
        stored = spark.read.schema("locality string, day date").parquet(f"{scratch}/f")
        counts.append(stored.count())
    assert counts == [0, 2, 2, 4]
