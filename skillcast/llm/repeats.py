"""Removing long passages that occur more than once, by prefix-free parsing.

A rolling hash of a few bytes triggers phrase borders, so equal passages are cut
alike wherever they stand.  Every window of ``length`` bytes is then known by
the first trigger in it.  Bringing the triggers into the order of what follows
them puts equal contexts side by side, as a suffix array of the parse would, and
settles most windows without looking at them one by one:

* the bytes after a trigger that all its windows share occur once: no window repeats;
* the whole stretch that its windows cover occurs again: all of them repeat;
* else (at the edges of a repeated passage) each window is compared by itself.

Spark does the ordering and the comparing; tasks only hash the texts they hold.
Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.llm.text import read_documents, whole_text

LENGTH = 400
TRIGGER_BYTES = 20
PHRASE_BYTES = 40  # on average, from trigger to trigger
SHARED = 0.4  # of a window's length lies after its first trigger, if that is in reach

# A range of windows is one number, first << RANGE_BITS | windows after the first: less to shuffle.
RANGE_BITS = 12

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(2 * n, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


class Hashes:
    """Hashes of any stretch of a text, from sums over its prefixes."""

    def __init__(self, text: bytes):
        values = _BYTE_VALUES[np.frombuffer(text, np.uint8)]
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(text)), out=self._sums[1:])
        self._back = _power(_INVERSE, len(text) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        x = (self._sums[stop] - self._sums[start]) * self._back[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _stretches(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` to its ``last``."""
    sizes = np.maximum(last - first + 1, 0)
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def parse(text: bytes, length: int) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Triggers of a text with the first and last window that each is first in, and the windows without one in reach."""
    hashes, n = Hashes(text), len(text)
    reach = length - int(length * SHARED)
    at = np.arange(n - TRIGGER_BYTES + 1)
    triggers = at[hashes.of(at, at + TRIGGER_BYTES) % np.uint64(PHRASE_BYTES) == 0]
    before = np.concatenate([[-1], triggers])
    after = np.concatenate([triggers, [n + length]])
    bare = _stretches(before + 1, np.minimum(after - reach, n - length))
    first = np.maximum(before[:-1] + 1, triggers - reach + 1)
    last = np.minimum(triggers, n - length)
    used = first <= last
    return hashes, triggers[used], first[used], last[used], bare


def _contexts(length: int):
    """Rows for triggers: the hash of what its windows share, and of all they cover."""
    shared = int(length * SHARED)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for owner, text in zip(batch["owner"].to_pylist(), batch["text"], strict=True):
                text = text.as_py().encode()
                if len(text) < length:
                    continue
                hashes, triggers, first, last, bare = parse(text, length)
                alone, at = np.unique(hashes.of(bare, bare + length), return_index=True)
                first, last = np.append(first, bare[at]), np.append(last, bare[at])
                core = np.append(hashes.of(triggers, triggers + shared), alone)
                whole = np.append(hashes.of(first[: len(triggers)], last[: len(triggers)] + length), alone)
                out.append((np.full(len(core), owner), first << RANGE_BITS | last - first, core.view(np.int64), whole.view(np.int64)))
            if out:
                columns = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["owner", "range", "core", "whole"])

    return rows


def _ranges(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First and last windows from the column ``windows``, row by row."""
    for row in batch["windows"]:
        ranges = np.array([], np.int64) if row.values is None else row.values.to_numpy()
        first = ranges >> RANGE_BITS
        yield first, first + (ranges & ((1 << RANGE_BITS) - 1))


def _single_windows(length: int):
    """Rows for each window in the listed ranges: owner, the window as a range, and hash."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, text, (first, last) in zip(batch["owner"].to_pylist(), batch["text"], _ranges(batch), strict=True):
                at = _stretches(first, last)
                found = Hashes(text.as_py().encode()).of(at, at + length).view(np.int64)
                columns = [pa.array(np.full(len(at), owner)), pa.array(at << RANGE_BITS), pa.array(found)]
                yield pa.RecordBatch.from_arrays(columns, ["owner", "range", "hash"])

    return rows


def _cut(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """A text without its repeated windows, the number of bytes removed and of runs removed."""
    if len(text) < length:
        return text, 0, 0
    hashes, _, _, _, bare = parse(text, length)
    _, which, times = np.unique(hashes.of(bare, bare + length), return_inverse=True, return_counts=True)
    within = bare[times[which] > 1]  # windows without a trigger that repeat within the text
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, np.append(first, within), 1)
    np.add.at(edges, np.append(last, within) + length, -1)
    removed = np.cumsum(edges[:-1]) > 0
    kept = np.frombuffer(text, np.uint8)[~removed].tobytes()
    return kept, int(removed.sum()), int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())


def _remains(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode() for t in batch["text"]]
            cut = [_cut(t, *r, length) for t, r in zip(texts, _ranges(batch), strict=True)]
            kept, removed, spans = ([c[i] for c in cut] for i in range(3))
            columns = [batch["doc_id"], pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64())]
            columns += [pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows


def _by_owner(windows: DataFrame) -> DataFrame:
    """The windows of each text in one list, which the text's length bounds."""
    return windows.groupBy("owner").agg(F.collect_list("range").alias("windows"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    All occurrences go, the first one too; both may lie in one document, and may
    overlap.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the
    remaining bytes as ``kept`` (a cut may split a character).  Missing texts
    count as empty; shorter ones stay whole.  ``length`` is under 4,096.
    """
    if not TRIGGER_BYTES <= int(length * SHARED) or length >= 1 << RANGE_BITS:
        raise ValueError(f"length {length} is out of range")
    texts = docs.select("doc_id", whole_text().alias("text")).select(
        F.xxhash64("doc_id", "text").alias("owner"), "doc_id", "text"
    )
    alike: list[Column] = [F.col("core"), F.col("whole")]
    contexts = (
        texts.select("owner", "text")
        .mapInArrow(_contexts(length), "owner long, range long, core long, whole long")
        .repartition("core")
        .withColumn("same", F.count("*").over(Window.partitionBy(*alike)))
        .withColumn("nth", F.row_number().over(Window.partitionBy(*alike).orderBy("owner", "range")))
        .withColumn("open", F.sum((F.col("same") == 1).cast("int")).over(Window.partitionBy("core")))
        .withColumn("shared", F.count("*").over(Window.partitionBy("core")))
        .filter("shared > 1")
        .select("owner", "range", "same", ((F.col("open") > 0) & (F.col("nth") == 1)).alias("compare"))
    )
    settled = contexts.filter("same > 1").select("owner", "range")
    compared = (
        texts.join(_by_owner(contexts.filter("compare")), "owner")
        .mapInArrow(_single_windows(length), "owner long, range long, hash long")
        .withColumn("same", F.count("*").over(Window.partitionBy("hash")))
        .filter("same > 1")
        .select("owner", "range")
    )
    repeated = _by_owner(settled.union(compared))
    return texts.join(repeated, "owner", "left").mapInArrow(
        _remains(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of all documents without passages of 400 bytes that repeat."""
    found = without_repeats(read_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
