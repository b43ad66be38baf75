"""Landed documents: the registry and station payloads (XML) and bulletins (JSON).

Landed rows have the shape ``(source_key, fetched_at, body)``.  Parsing stays
in the JVM: ``from_xml`` validates a whole XML body (a malformed one fills the
corrupt-record column), ``xpath_string`` reads header values at any depth, and
repeated record elements are cut out with ``regexp_extract_all`` and parsed
one record at a time with ``from_xml``, so the fields of one record can never
be paired with another's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAMESPACE = "urn:x-meteo:obs"
CORRUPT_RECORD = "_corrupt_record"
_XML_COMMENT = r"(?s)<!--.*?-->"
_XML_TAG = r"""(?s)<(?:[^!?>"']|"[^"]*"|'[^']*')(?:[^>"']|"[^"]*"|'[^']*')*>"""
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_XML_VALIDATE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
# Record fields keep their surrounding spaces; only empty elements become NULL.
_XML_RECORD_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xml_well_formed(body: Column | str) -> Column:
    """True when the text parses as one XML document."""
    parsed = F.from_xml(_col(body), f"{CORRUPT_RECORD} STRING", _XML_VALIDATE_OPTIONS)
    return parsed_whole(body, parsed)


def parsed_whole(body: Column | str, parsed: Column) -> Column:
    """True when ``from_xml`` found no fault and nothing but comments follows the root element.

    The parser stops at the end of the first element, so what comes after it
    is looked at here.
    """
    return F.when(_col(body).isNotNull() & parsed[CORRUPT_RECORD].isNull(), _single_root(body)).otherwise(False)


def _single_root(body: Column | str) -> Column:
    """True when the first element's end is the end of the text."""
    bare = F.regexp_replace(F.regexp_replace(_col(body), r"(?s)<!\[CDATA\[.*?\]\]>", ""), _XML_COMMENT, "")
    ended = F.rtrim(F.regexp_replace(F.regexp_replace(bare, r"(?s)<\?.*?\?>", ""), r"\s+", " ")).endswith(">")

    def close(seen: Column, tag: Column) -> Column:
        step = F.when(tag.startswith("</"), -1).when(tag.endswith("/>"), 0).otherwise(1)
        depth = seen["depth"] + step
        return F.struct(depth.alias("depth"), (seen["roots"] + (depth == 0).cast("int")).alias("roots"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("roots"))
    tags = F.regexp_extract_all(bare, F.lit(_XML_TAG), 0)
    return ended & F.aggregate(tags, start, close, lambda seen: seen["roots"] == 1)


def validate_options() -> dict:
    """``from_xml`` options that put a malformed document into the corrupt-record column."""
    return dict(_XML_VALIDATE_OPTIONS)


def json_well_formed(body: Column | str) -> Column:
    """True when the text parses as one JSON value, by the parser that also reads bulletins.

    The parser ignores what follows a value, so the text is read as the first
    element of a list that must have exactly one more.
    """
    listed = F.from_json(F.concat(F.lit("["), _col(body), F.lit(",0]")), "array<string>", _JSON_OPTIONS)
    return F.coalesce(F.size(listed) == 2, F.lit(False)) & _col(body).isNotNull()


def parse_json(body: Column | str, schema) -> Column:
    """The body read by ``schema``; NULL unless it is well-formed."""
    return F.when(json_well_formed(body), F.from_json(_col(body), schema, _JSON_OPTIONS))


def first_element_text(body: Column | str, name: str, well_formed: Column) -> Column:
    """Text of the first element called ``name`` at any depth (any namespace).

    Only evaluated for well-formed bodies; empty text gives NULL.
    """
    path = f"(//*[local-name()='{name}'])[1]"
    text = F.xpath_string(_col(body), F.lit(path))
    return F.when(well_formed, F.nullif(text, F.lit("")))


def record_pattern(element: str) -> str:
    """Java regex matching one whole ``element`` record, with or without a prefix."""
    tag = rf"(?:[\w.-]+:)?{element}"
    return rf"(?s)<{tag}(?:\s(?:[^>/]|/(?!>))*)?(?:/>|>.*?</{tag}\s*>)"


def records(body: Column | str, element: str) -> Column:
    """Array of the raw XML of every ``element`` record outside comments, in document order."""
    return F.regexp_extract_all(F.regexp_replace(_col(body), _XML_COMMENT, ""), F.lit(record_pattern(element)), 0)


def parse_record(record: Column, fields: list[str]) -> Column:
    """Struct of the record's child element texts; empty or absent gives NULL."""
    schema = ", ".join(f"`{f}` STRING" for f in fields)
    parsed = F.from_xml(record, schema, _XML_RECORD_OPTIONS)
    return F.struct(*[F.nullif(parsed[f], F.lit("")).alias(f) for f in fields])


def to_double(text: Column) -> Column:
    """Number text to double; empty or unparseable gives NULL."""
    return F.trim(text).try_cast("double")


def to_int_code(text: Column) -> Column:
    """Code text to integer: '2', '2.0' and ' 2 ' give 2; unparseable or fractional gives NULL."""
    d = to_double(text)
    return F.when(~F.isnan(d) & (d == F.floor(d)) & (F.abs(d) < 2**31), d.cast("long")).cast("int")


def wall_clock(text: Column) -> Column:
    """ISO timestamp text to wall-clock time; a zone offset is ignored."""
    return F.trim(text).try_cast("timestamp_ntz")
