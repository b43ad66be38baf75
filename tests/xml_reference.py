"""Plain-Python readings of landed documents, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def parse_xml(body):
    try:
        return ET.fromstring(body.encode("utf-8"))
    except (ET.ParseError, AttributeError):
        return None


def text_or_none(el):
    if el is None or el.text is None or el.text == "":
        return None
    return el.text


def to_float(t):
    try:
        return float(t.strip())
    except (AttributeError, ValueError):
        return None


def to_ts(t):
    if t is None:
        return None
    t = t.strip()
    for cut in (19, 26):
        try:
            return dt.datetime.fromisoformat(t[:cut]) if len(t) >= 19 else None
        except ValueError:
            continue
    return None


def child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def series(body, element, fields):
    """[(position, ts, values...)] of every ``element`` record, or None when malformed."""
    root = parse_xml(body)
    if root is None:
        return None
    out = []
    for i, el in enumerate(e for e in root.iter() if local(e.tag) == element):
        ts = to_ts(text_or_none(child(el, "data")))
        out.append((i, ts, *[to_float(text_or_none(child(el, f))) for f in fields]))
    return out


def header(body):
    root = parse_xml(body)
    if root is None:
        return None
    first = {}
    for e in root.iter():
        first.setdefault(local(e.tag), e)
    date_text = text_or_none(first.get("data"))
    try:
        pdate = dt.datetime.strptime(date_text.strip(), "%Y/%m/%d").date() if date_text else None
    except ValueError:
        pdate = None
    return {
        "payload_date": pdate,
        **{h: to_float(text_or_none(first.get(h))) for h in ("tmin", "tmax", "rain")},
    }


def align(body):
    """{ts: (temp, rain, speed, bearing)} on the 96-slot grid of the target day."""
    h = header(body)
    if h is None or h["payload_date"] is None:
        return None
    day = h["payload_date"] - dt.timedelta(days=1)
    grid = {dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=15 * i): [None] * 4 for i in range(96)}
    for element, fields, slots in (
        ("temperatura_aria", ["temperatura"], [0]),
        ("precipitazione", ["pioggia"], [1]),
        ("vento_al_suolo", ["v", "d"], [2, 3]),
    ):
        for _, ts, *vals in series(body, element, fields):
            if ts in grid:
                for s, v in zip(slots, vals):
                    grid[ts][s] = v
    return {k: tuple(v) for k, v in grid.items()}


def bulletin_rows(body):
    """Flattened rows of one bulletin, or [] when malformed."""
    try:
        doc = json.loads(body)
    except ValueError:
        return []

    def code(v):
        if v is None:
            return None
        try:
            f = float(str(v).strip())
        except ValueError:
            return None
        return int(f) if f == int(f) else None

    out = []
    for place in doc.get("previsione") or []:
        for lead, day in enumerate(place.get("giorni") or []):
            for band in day.get("fasce") or []:
                out.append(
                    (
                        place["localita"].lower() if place.get("localita") is not None else None,
                        dt.date.fromisoformat(day["giorno"]) if day.get("giorno") else None,
                        lead,
                        code(day.get("tMinGiorno")),
                        code(day.get("tMaxGiorno")),
                        band.get("fasciaOre"),
                        code(band.get("idPrecProb")), band.get("descPrecProb"),
                        code(band.get("idPrecInten")), band.get("descPrecInten"),
                        code(band.get("idVentoIntQuota")), band.get("descVentoIntQuota"),
                        code(band.get("idVentoDirQuota")), band.get("descVentoDirQuota"),
                        code(band.get("idVentoIntValle")), band.get("descVentoIntValle"),
                        code(band.get("idVentoDirValle")), band.get("descVentoDirValle"),
                    )
                )
    return out
