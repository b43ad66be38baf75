"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ascending array of the ``k`` smallest distinct 64-bit hashes of
a text's shingles.  Sketches of parts merge into the sketch of the whole, and
two sketches estimate resemblance, containment and distinct shingle counts.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.llm.text import let, read_documents, whole_text, words

SKETCH_SIZE = 256
SHINGLE_WORDS = 5


def shingle_hashes(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``shingle`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    def shingles(h: Column) -> Column:
        at_each_word = F.transform(
            h, lambda first, i: F.xxhash64(first, *(F.get(h, i + j) for j in range(1, shingle)))
        )
        return F.slice(at_each_word, 1, F.greatest(F.size(h) - (shingle - 1), F.lit(1)))

    return let(F.transform(words(text), lambda w: F.xxhash64(w)), shingles)


def _smallest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of a text; NULL and empty texts give an empty sketch."""
    text = F.coalesce(text, F.lit(""))
    return _smallest(F.array_distinct(shingle_hashes(text, shingle)), k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two shingle sets."""
    return _smallest(F.array_union(a, b), k)


def merge_by(df: DataFrame, keys: list[str], column: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of rows, under the name ``column``.

    Hashes are made distinct first, keyed by the hash itself, so a group that
    holds most rows is spread out; the rank limit then runs before the shuffle
    by group, which moves at most ``k`` hashes per task and group.  Groups
    whose sketches are all empty have no row.
    """
    hashes = df.select(*keys, F.explode(column).alias("_hash")).distinct()
    order = Window.partitionBy(*keys).orderBy("_hash")
    lowest = hashes.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k)
    return lowest.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def distinct_shingles(s: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    share = (F.element_at(s, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(s) < k, F.size(s).cast("double")).otherwise(F.lit(k - 1.0) / share)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard likeness of two shingle sets, 0 to 1; two empty sets are alike."""
    return let(
        merged(a, b, k),
        lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)
        ),
    )


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too, 0 to 1; an empty set is contained."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, k))
    )


def as_string(s: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, separated by spaces."""
    return F.array_join(F.transform(s, lambda h: F.lower(F.hex(h))), " ")


def _borders_passed(key: Column, borders: list[int]) -> Column:
    """How many of the ascending ``borders`` are at most ``key``, by binary search."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(max(1, len(borders).bit_length())))))
    ascending = F.array(*map(F.lit, borders)).cast("array<bigint>")
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(ascending, at + step - 1) <= key, at + step).otherwise(at)
    )


def _with_next_in_reach(docs: DataFrame) -> DataFrame:
    """Deal documents into ranges of ``doc_id``, each followed by the first row of the next range.

    Adds ``_range``, ``_key`` (the id; a missing one counts as the smallest)
    and ``_extra`` (true for the row lent by the next range, which after the
    last range is the first).  There are a few ranges per shuffle partition,
    with about equally many documents however the ids are spread; only their
    first ids, one row per range, are ever put in one order.
    """
    ranges = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    ids = docs.agg(
        F.min("doc_id").alias("low"), F.percentile_approx("doc_id", shares, 10 * ranges).alias("borders")
    ).first()
    dealt = docs.withColumn("_key", F.coalesce("doc_id", F.lit(ids["low"] or 0))).withColumn(
        "_range", _borders_passed(F.col("_key"), sorted(set(ids["borders"] or [])))
    )
    in_order = Window.partitionBy(F.lit(0)).orderBy("_range")
    firsts = (
        dealt.groupBy("_range")
        .agg(F.min("_key").alias("_key"))
        .withColumn("_before", F.lag("_range").over(in_order))
        .withColumn("_last", F.max("_range").over(Window.partitionBy(F.lit(0))))
        .select("_key", F.coalesce("_before", "_last").alias("_lent_to"))
    )
    lent = (
        dealt.join(F.broadcast(firsts), "_key")  # one small row per range
        .withColumn("_range", F.col("_lent_to"))
        .drop("_lent_to")
    )
    return dealt.withColumn("_extra", F.lit(False)).unionByName(
        lent.withColumn("_extra", F.lit(True))
    )


def fingerprint_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare it with its successor.

    The edited copy has its second half replaced by the start of the next
    document in ``doc_id`` order (after the last: the first).  Missing texts
    count as empty; rows that share an id follow each other in text order.
    """
    rows = _with_next_in_reach(docs.select("doc_id", whole_text().alias("text")))
    order = Window.partitionBy("_range").orderBy("_extra", "_key", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - half),
        F.substring(F.col("_next"), F.lit(1), half),
    )
    sketched = (
        rows.withColumn("_next", F.coalesce(F.lead("text").over(order), F.lit("")))
        .withColumn("_edited", edited)
        .select(
            "doc_id",
            "_range",
            "_key",
            "_extra",
            "text",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("_edited", 256).alias("edited_sha256"),
            sketch(F.col("text"), k).alias("_own"),
            F.when(~F.col("_extra"), sketch(F.col("_edited"), k)).alias("_edit"),
        )
    )
    compared = sketched.withColumn("_following", F.lead("_own").over(order)).filter(~F.col("_extra"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_string(F.col("_own")).alias("fingerprint"),
        as_string(F.col("_edit")).alias("edited_fingerprint"),
        resemblance(F.col("_own"), F.col("_edit"), k).alias("near_edited"),
        resemblance(F.col("_own"), F.col("_following"), k).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_edits(read_documents(spark, tables_dir))
