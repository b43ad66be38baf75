"""Landed documents parsed on Spark against a plain-Python reading of the same text."""

import datetime as dt

import pytest

from skillcast.sources import bulletins as bl
from skillcast.sources import registry as rg
from skillcast.sources.tables import LANDED_DOCS, read_table
from tests import xml_reference as ref

NS = 'xmlns="urn:x-meteo:obs"'
FETCH = dt.datetime(2021, 5, 9, 1, 0)


def payload(date_text, temps="", rains="", winds="", wrapper=("temperature", "precipitazioni", "venti"), tmin="7.5"):
    t = "".join(f"<temperatura_aria><data>{d}</data><temperatura>{v}</temperatura></temperatura_aria>" for d, v in temps)
    r = "".join(f"<precipitazione><data>{d}</data><pioggia>{v}</pioggia></precipitazione>" for d, v in rains)
    w = "".join(f"<vento_al_suolo><data>{d}</data><v>{v}</v><d>{b}</d></vento_al_suolo>" for d, v, b in winds)
    parts = [f"<{wrapper[0]}>{t}</{wrapper[0]}>", f"<{wrapper[1]}>{r}</{wrapper[1]}>"]
    if winds:
        parts.append(f"<{wrapper[2]}>{w}</{wrapper[2]}>")
    return (
        f'<?xml version="1.0" encoding="utf-8"?><datiOggi {NS}><data>{date_text}</data><tmin>{tmin}</tmin>'
        f"<tmax>20.1</tmax><rain></rain>{''.join(parts)}</datiOggi>"
    )


# Made-up payloads covering the awkward cases of real feeds.
GOOD = payload(
    "2021/05/09",
    temps=[
        ("2021-05-08T00:00:00", "10.5"),
        ("2021-05-08T00:10:00", "99"),  # off the grid
        ("2021-05-08T00:15:00", ""),  # empty value
        ("2021-05-08T00:30:00+02:00", "11.0"),  # offset is ignored
        ("2021-05-08T00:30:00", "11.5"),  # repeated: the later element wins
        ("2021-05-09T00:00:00", "3"),  # the payload's own day
    ],
    rains=[("2021-05-08T06:00:00", "0.4")],  # one-element series
)
WITH_WIND = payload(
    "2021/05/09",
    temps=[("2021-05-08T12:00:00", "-1.0")],
    winds=[("2021-05-08T12:00:00", "2.5", "350"), ("2021-05-08T12:00:00", "", "10"), ("2021-05-08T12:15:00", "1", "")],
    wrapper=("a", "b", "c"),
)
NO_DATE = payload("", temps=[("2021-05-08T00:00:00", "1")])
TRUNCATED = GOOD[: len(GOOD) // 2]
DOCS = [
    ("S1", FETCH, GOOD),
    ("S1", FETCH, GOOD),  # landed twice
    ("S2", FETCH, WITH_WIND),
    ("S3", FETCH, NO_DATE),
    ("S4", FETCH, TRUNCATED),
    ("S4", FETCH - dt.timedelta(hours=1), payload("2021/05/09", temps=[("2021-05-08T00:00:00", "5")])),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, LANDED_DOCS)


def test_registry_parse(spark):
    # Made-up registry with a changed wrapper, an empty element and a repeated code.
    body = (
        f'<?xml version="1.0"?><Anagrafica {NS}><lista><gruppo>'
        "<stazione><codice>A1</codice><nome>Alpha (North)</nome><nomebreve></nomebreve><quota>1200</quota></stazione>"
        "<stazione><codice>B2</codice><nome>Bèta(Est)</nome><nomebreve>B &amp; B</nomebreve><quota/></stazione>"
        "<stazione><codice>A1</codice><nome>Alpha (Sud)</nome><nomebreve>A</nomebreve><quota>1300</quota></stazione>"
        "</gruppo></lista></Anagrafica>"
    )
    docs = spark.createDataFrame(
        [("feed", FETCH, body), ("feed", FETCH - dt.timedelta(days=1), body.replace("Alpha", "Old")), ("feed", FETCH, "<broken")],
        LANDED_DOCS,
    )
    parsed = rg.station_registry_parse(docs).where("fetched_at = '2021-05-09 01:00:00'").collect()
    got = [(r.station_code, r.name, r.short_name, r.altitude_m, r.locality) for r in parsed]
    assert sorted(got) == sorted(
        [
            ("A1", "Alpha (North)", None, 1200, "alpha"),
            ("B2", "Bèta(Est)", "B & B", None, "bèta(est)"),
            ("A1", "Alpha (Sud)", "A", 1300, "alpha"),
        ]
    )
    dim = {r.station_code: (r.name, r.locality) for r in rg.station_dimension(docs).collect()}
    assert dim == {"A1": ("Alpha (Sud)", "alpha"), "B2": ("Bèta(Est)", "bèta(est)")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bulletins_match_python(spark, data_root, folder):
    import os

    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    docs = read_table(spark, path, "bulletin_docs")
    want = sorted(repr(row) for r in docs.collect() for row in ref.bulletin_rows(r.body))
    got = sorted(repr(tuple(r)[:18]) for r in bl.flatten_bulletins(docs).collect())
    assert got == want


def test_bulletin_codes_and_malformed(spark):
    # Made-up bulletins: numeric and '2.0' codes, an empty band list, a malformed body.
    good = (
        '{"previsione": [{"localita": "Alpha", "giorni": ['
        '{"giorno": "2021-05-08", "tMinGiorno": null, "tMaxGiorno": "20", "fasce": []},'
        '{"giorno": "2021-05-09", "tMinGiorno": 3, "tMaxGiorno": 21, "fasce": [{"fasciaOre": "00-06", '
        '"idPrecProb": 2, "descPrecProb": "x", "idPrecInten": "2.0", "idVentoIntQuota": "-1", '
        '"idVentoDirQuota": "abc", "idVentoIntValle": "3", "idVentoDirValle": 16}]}]}]}'
    )
    docs = spark.createDataFrame([("a", FETCH, good), ("a", FETCH, good[:40])], LANDED_DOCS)
    rows = bl.flatten_bulletins(docs).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.locality, r.day, r.lead_day, r.fc_temp_min, r.fc_temp_max) == ("alpha", dt.date(2021, 5, 9), 1, 3, 21)
    assert (r.fc_rain_prob, r.fc_rain_class, r.fc_aloft_class, r.fc_aloft_sector, r.fc_wind_class, r.fc_wind_sector) == (
        2, 2, -1, None, 3, 16
    )
    stations = spark.createDataFrame([("alpha",)], "locality string")
    twice = spark.createDataFrame([("a", FETCH, good), ("a", FETCH, good)], LANDED_DOCS)
    assert bl.forecast_rows(twice, stations).count() == 1


def test_station_exclusions_drop_whole_records(spark):
    # Made-up registry: excluding a code or a name drops that station's whole record.
    body = (
        f"<r {NS}><stazione><codice>A1</codice><nome>Alpha</nome></stazione>"
        "<stazione><codice>B2</codice><nome>Beta</nome></stazione>"
        "<stazione><codice>C3</codice><nome>Gamma</nome></stazione></r>"
    )
    docs = spark.createDataFrame([("feed", FETCH, body)], LANDED_DOCS)
    dim = rg.station_dimension(docs, exclude_codes=["A1"], exclude_names=["Gamma"])
    assert [(r.station_code, r.name) for r in dim.collect()] == [("B2", "Beta")]


def _registry_python(docs):
    """Stations per well-formed registry document, in element order."""
    import re

    out = []
    for r in docs:
        root = ref.parse_xml(r.body)
        if root is None:
            continue
        for i, el in enumerate(e for e in root.iter() if ref.local(e.tag) == "stazione"):
            code = ref.text_or_none(ref.child(el, "codice"))
            name = ref.text_or_none(ref.child(el, "nome"))
            loc = None if name is None else re.sub(r" \([^()]*\)", "", name).lower()
            out.append((r.source_key, r.fetched_at, i, code, name, ref.text_or_none(ref.child(el, "nomebreve")), loc))
    return out
