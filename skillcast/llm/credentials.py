"""Secret scans that link the parts of a credential.

Some secrets show by their form alone: assigned passwords, access key ids and
long hexadecimal strings.  Weaker candidates (account names, opaque or short
values, service addresses) are common in harmless text; they are reported only
where complementary parts stand close together: a secret with an identifier or
an address.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.llm.text import DOCUMENT_COLUMNS, let, read_documents, whole_text
from skillcast.session import cut_lineage

SCOPE_CHARACTERS = 200
MASK = "[secret]"

# kind: pattern, whose group 1 is the value, and the fewest characters of that value.
# Spans are listed by start, then in this order.
_ASSIGNS = r"""["']?\x20*[:=]\x20*["']?"""
STRONG = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNS}([A-Za-z0-9+/_.=-]+)", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
WEAK = {
    "identifier": (rf"(?i:user_?name|user|login|client_?id|account){_ASSIGNS}([A-Za-z0-9._@-]+)", 3),
    "value": (rf"(?i:pass|pwd|passphrase|private_?key|auth|credential){_ASSIGNS}([^\x20\x09-\x0D\"']+)", 6),
    "endpoint": (r"((?i:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis)://[^\x20\x09-\x0D\"']+)", 8),
}
ORDER = {kind: i for i, kind in enumerate([*STRONG, *WEAK])}
SECRETS = [ORDER[k] for k in ("assign", "hex", "value")]
COUNTERPARTS = [ORDER[k] for k in ("access", "identifier", "endpoint")]

_SPANS = "array<struct<start:int,kind:int,stop:int>>"


def find_spans(text: Column, kind: str, pattern: str, fewest: int) -> Column:
    """Where a pattern matches, leftmost first and without overlap.

    Spark tells what matched but not where, so positions are summed up from the
    lengths of the matches and of the text between them.
    """
    regex = F.lit(pattern)
    pieces = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(1)).alias("value"),
    )

    def advance(seen: Column, piece: Column) -> Column:
        start = seen["at"] + F.length(piece["gap"])
        stop = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(ORDER[kind]).alias("kind"), stop.alias("stop"))
        wanted = F.coalesce(F.length(piece["value"]) >= fewest, F.lit(False))
        spans = F.when(wanted, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(stop.alias("at"), spans.cast(_SPANS).alias("spans"))

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, advance, lambda s: s["spans"])).otherwise(none)


def _all_spans(text: Column, kinds: dict[str, tuple[str, int]]) -> Column:
    return F.sort_array(F.concat(*(find_spans(text, k, *of) for k, of in kinds.items())))


def _linked(found: DataFrame, keys: list[str]) -> DataFrame:
    """The weak candidates of each text that have a complementary part within reach.

    Reach is counted from the end of one span to the start of the next, so a
    long value doesn't hide its neighbours.  Of the parts that start no later
    than a span, the one that ends last is nearest; of the others, the first.
    """
    by_text = Window.partitionBy(*keys)
    so_far = by_text.orderBy("span.start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = by_text.orderBy(F.desc("span.start")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def has(kinds: list[int]) -> Column:
        of_kind = F.col("span.kind").isin(kinds)
        before = F.max(F.when(of_kind, F.col("span.stop"))).over(so_far) >= F.col("span.start") - SCOPE_CHARACTERS
        after = F.min(F.when(of_kind, F.col("span.start"))).over(from_here) <= F.col("span.stop") + SCOPE_CHARACTERS
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    return (
        found.filter(F.size("weak") > 0)
        .dropDuplicates(keys)
        .select(*keys, F.explode(F.concat("strong", "weak")).alias("span"))
        .withColumn("complete", has(SECRETS) & has(COUNTERPARTS))
        .filter(F.col("complete") & (F.col("span.kind") >= len(STRONG)))
        .groupBy(*keys)
        .agg(F.collect_list("span").alias("linked"))  # the spans of one text
    )


def with_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, and the arrays ``strong`` and ``linked`` of spans in each text.

    A span has a start, a kind (its place in the list of kinds) and an exclusive
    stop, in code points.  Missing texts have no spans.  Rows with the same id
    and text have the same spans.
    """
    keys = ["doc_id", "text_key"]
    text = F.col("text")
    found = cut_lineage(
        docs.select("doc_id", whole_text().alias("text")).select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            _all_spans(text, STRONG).alias("strong"),
            _all_spans(text, WEAK).alias("weak"),
        )
    )
    linked = _linked(found, keys).select(*(F.col(k).alias(f"{k}_") for k in keys), "linked")
    same = F.col("doc_id").eqNullSafe(F.col("doc_id_")) & (F.col("text_key") == F.col("text_key_"))
    return found.join(linked, same, "left").select(
        *keys, "strong", F.coalesce("linked", F.array().cast(_SPANS)).alias("linked")
    )


def redacted(docs: DataFrame) -> DataFrame:
    """Documents with every reported span replaced by a mask; texts without one stay as they are."""

    def mask(text: Column, spans: Column) -> Column:
        def advance(seen: Column, span: Column) -> Column:
            gap = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
            inside = span["start"] < seen["at"]  # overlaps what is masked already
            return F.struct(
                F.greatest(seen["at"], span["stop"]).alias("at"),
                F.when(inside, seen["out"]).otherwise(F.concat(seen["out"], gap, F.lit(MASK))).alias("out"),
            )

        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
        return F.aggregate(spans, start, advance, rest)

    spans = with_spans(docs).filter(F.size("strong") + F.size("linked") > 0).dropDuplicates(["doc_id", "text_key"])
    spans = spans.select(
        F.col("doc_id").alias("_id"),
        F.col("text_key").alias("_key"),
        F.sort_array(F.concat("strong", "linked")).alias("_spans"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(mask(F.col("text"), F.col("_spans")))
    masked = docs.join(spans, same, "left").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return masked.select(*DOCUMENT_COLUMNS)


def as_string(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start, joined by commas."""
    names = F.array(*map(F.lit, ORDER))
    one = lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(F.sort_array(spans), one), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digests and positions of the secrets in all documents."""
    found = with_spans(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == ORDER[kind])).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(as_string(F.col("strong")), 256).alias("base_sha256"),
        as_string(F.concat("strong", "linked")).alias("spans"),
    )
