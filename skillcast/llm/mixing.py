"""Mixing sources to target weights.

The words of each source, in document order, are packed into blocks as long as a
training sequence.  The mixture is a row of output shards with equally many
slots, dealt to the sources as by a draw without replacement, so that all shards
together meet the sources' quotas exactly.  A source's slots walk through a
pseudorandom permutation of its block numbers, a new one for each pass, so all
blocks are taken once before any is taken again.  The last block taken is cut to
the words still due.  Blocks are joined by number.

One row per source is held by the driver, since weights are set per source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.llm.text import DOCUMENT_COLUMNS, WORD_ENDS, let, read_documents, whole_text, words
from skillcast.session import cut_lineage

BLOCK_WORDS = 1536  # a training sequence of 2,048 tokens holds about as many
SHARD_SLOTS = 1 << 11
MOST_TIMES = 3
WEIGHTS = (1, 2, 3)
SEED = 11


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_TIMES) -> DataFrame:
    """How many words the mixture should take from each source.

    ``sizes`` has ``source`` and ``size``.  Sources get ``weights`` in turn, in
    code-point order with a missing source last, and share the total by weight.
    None gets over ``most`` times its size; what that leaves is shared by the
    others.  Adds ``source_no``, counting from 0.
    """
    every = Window.partitionBy(F.lit(0))  # one row per source
    by_name, by_room = every.orderBy(F.asc_nulls_last("source")), every.orderBy("_room", "source_no")
    before, after = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    per_source = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)])
        .withColumn("_most", F.lit(most) * F.col("source_size"))
        .withColumn("_room", F.col("_most") / F.col("_weight"))
    )
    # The share of one unit of weight once the sources with less room are full.
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    shared = per_source.withColumn("_share", left / F.sum("_weight").over(after))
    share = F.max(F.when(F.col("_share") <= F.col("_room"), F.col("_share"))).over(every)
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.coalesce(share, F.lit(0.0)))
    return shared.withColumn("target", target).select("source", "source_no", "source_size", "target")


def permuted(n: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each number.

    A small Feistel network; numbers that leave the range go through it again.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng([key, size]).integers(1, 1 << 62, 4, dtype=np.uint64) | np.uint64(1)
    out = n.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        x = out[outside]
        a, b = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (b + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * k
            a, b = b, a ^ ((mixed >> np.uint64(33)) & mask)
        out[outside] = (a << np.uint64(half)) | b
        outside = out >= size
    return out.astype(np.int64)


def shard_slots(quotas: np.ndarray, shard: int, slots: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The source of each slot of a shard, and the slot's number among those of its source.

    A permutation of all slots deals them out, so every shard finds its own part alone.
    """
    ends = np.cumsum(quotas)
    total = int(ends[-1])
    at = permuted(np.arange(shard * slots, min(total, (shard + 1) * slots)), total, seed)
    source = np.searchsorted(ends, at, side="right")
    return source, at - (ends - quotas)[source]


def source_blocks(slots: np.ndarray, size: int, due: int, block: int, key: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pass, the block and how many words of it each slot of a source takes.

    ``size`` words make up the source, and ``due`` are to be taken.  The block
    at its end, which may be short, comes last in each pass.
    """
    passes, at = np.divmod(slots, -(-size // block))
    number = at.copy()
    for p in np.unique(passes):
        own = (passes == p) & (at < size // block)
        number[own] = permuted(at[own], size // block, key + int(p))
    left = due - passes * size - at * block
    return passes, number, np.minimum(left, block)


def block_uses(spark: SparkSession, targets: DataFrame, block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The blocks that each shard takes: ``shard``, ``source_no``, ``pass``, ``block`` and ``words`` from its start."""
    rows = targets.filter("source_size > 0").orderBy("source_no").collect()  # one per source
    due = [min(round(r.target), MOST_TIMES * r.source_size) for r in rows]
    whole = [divmod(d, r.source_size) for d, r in zip(due, rows, strict=True)]
    quotas = np.array([p * -(-r.source_size // block) + -(-rest // block) for (p, rest), r in zip(whole, rows, strict=True)], np.int64)
    shards = -(-int(quotas.sum()) // SHARD_SLOTS)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (s for batch in batches for s in batch["id"]):
            sources, slots = shard_slots(quotas, shard, SHARD_SLOTS, seed)
            for s in np.unique(sources):
                key = seed + 1_000_003 * (rows[s].source_no + 1)
                passes, number, taken = source_blocks(slots[sources == s], rows[s].source_size, due[s], block, key)
                yield pd.DataFrame(
                    {"shard": shard, "source_no": rows[s].source_no, "pass": passes, "block": number, "words": taken}
                )

    return spark.range(0, shards, 1, max(1, min(shards, 10_000))).mapInPandas(
        draw, "shard long, source_no int, pass int, block long, words long"
    )


def _placed(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents with ``start``, the number of words before them in their source.

    Words are summed up within parts of a source first, so none is ever counted in one task.
    """
    parts = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    docs = docs.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    docs = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    in_source = Window.partitionBy("source_no").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.groupBy("source_no", "_part")
        .agg(F.sum("size").alias("_size"))
        .select("source_no", "_part", F.coalesce(F.sum("_size").over(in_source), F.lit(0)).alias("_offset"))
    )
    in_part = Window.partitionBy("source_no", "_part").orderBy("doc_id", "size", "text_key")
    before = F.coalesce(F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = docs.withColumn("_before", before).join(offsets, ["source_no", "_part"])
    return placed.withColumn("start", F.col("_offset") + F.col("_before")).drop("_offset", "_before", "_part")


def _pieces(placed: DataFrame, uses: DataFrame, length: int) -> DataFrame:
    """The parts of documents that lie in taken blocks: ``low`` and ``high`` words, for each ``pass``."""
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)
    spread = placed.filter("size > 0").select("source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.col("block") * length - F.col("start")
    # Uses grow with the corpus, which the planner can't tell from the few shards they are drawn for.
    pieces = spread.join(uses.hint("merge"), ["source_no", "block"]).select(
        "source_no", "start", "pass",
        F.greatest(begin, F.lit(0)).alias("low"),
        F.least(begin + F.col("words"), F.col("size")).alias("high"),
    )
    return pieces.filter("low < high")


def _sized(docs: DataFrame, *columns: str) -> DataFrame:
    text = whole_text()
    return docs.select("doc_id", "source", *columns, F.size(words(text)).cast("long").alias("size"), F.xxhash64(text).alias("text_key"))


def words_taken(docs: DataFrame, block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mixture takes, repeats counted.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source)
    and ``taken``.  Missing texts have no words.
    """
    sized = cut_lineage(_sized(docs))
    targets = source_targets(sized)
    placed = _placed(sized, targets)
    taken = (
        _pieces(placed, block_uses(docs.sparkSession, targets, block, seed), block)
        .groupBy("source_no", "start")
        .agg(F.sum(F.col("high") - F.col("low")).alias("taken"))
    )
    # Documents without words share a start with the next; they take nothing.
    found = placed.join(taken.hint("merge"), ["source_no", "start"], "left")
    of_doc = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return found.select("doc_id", "size", "source_size", "target", of_doc.alias("taken"))


def _runs(pieces: Column) -> Column:
    """Pieces of one document, in order, with those that follow on each other joined."""
    begins = F.filter(pieces, lambda p, i: ~F.get(pieces, i - 1)["high"].eqNullSafe(p["low"]))
    ends = F.filter(pieces, lambda p, i: ~F.get(pieces, i + 1)["low"].eqNullSafe(p["high"]))
    return F.arrays_zip(begins["low"].alias("low"), ends["high"].alias("high"))


def _cut(text: Column, runs: Column) -> Column:
    """The parts of a text that hold each run of words, white space included.

    White space belongs to the word after it, and at the end of the text to the last word.
    """

    def parts(w: Column) -> Column:
        # One element more than the words asked for reaches the white space at the end, if there is any.
        return F.transform(runs, lambda r: F.array_join(
            F.slice(w, (r["low"] + 1).cast("int"), (r["high"] - r["low"] + (r["high"] == F.col("size")).cast("int")).cast("int")), ""
        ))

    return let(F.split(text, WORD_ENDS), parts)


def mixed(docs: DataFrame, block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mixture as documents: in each pass, one row for each unbroken part of a document that is taken.

    Parts are cut from the text as it stands, so a document taken whole keeps
    its text.  Documents of which nothing is taken have no row.
    """
    sized = cut_lineage(_sized(docs))
    targets = source_targets(sized)
    placed = _placed(sized, targets)
    pieces = _pieces(placed, block_uses(docs.sparkSession, targets, block, seed), block)
    passes = (
        pieces.groupBy("source_no", "start", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("pieces"))  # of one document
    )
    chosen = placed.filter("size > 0").join(passes.hint("merge"), ["source_no", "start"]).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "text_key", "size", _runs(F.col("pieces")).alias("runs")
    )
    # Each of several equal rows has passes of its own, so one copy of the text serves them all.
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    whole = F.col("runs")[0]["high"] - F.col("runs")[0]["low"] == F.col("size")
    parts = F.when(whole, F.array("text")).otherwise(_cut(F.col("text"), F.col("runs")))
    distinct = docs.select(*DOCUMENT_COLUMNS).withColumn("_key", F.xxhash64(whole_text())).dropDuplicates(["doc_id", "source", "_key"])
    out = distinct.join(chosen.hint("merge"), same & (F.col("_key") == F.col("text_key"))).withColumn("text", F.explode(parts))
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mixture of all documents takes from each."""
    return words_taken(read_documents(spark, tables_dir))
