"""Language-model scores from an n-gram trie in compact, memory-mapped files.

Each level of the trie is an Elias-Fano list: the low bits of its keys as they
are, and the high bits as unary counts, which also serve as pointers from an
n-gram to the words seen after it.  A word is found by successor search among
those of its context alone.  Counts are kept as rounded logarithms of one byte.

The trie is split by a hash of an n-gram's first two words, so that no word,
however common, has all its n-grams in one place.  The number of parts grows
with the text.  Each is built in a task of its own from n-grams counted before
the shuffle, and written to the shared folder, as are the exact counts of single
words.  Scoring maps the parts it needs into memory and moves no n-grams.

The probability of a word after a context is its share there, smoothed by its
probability after the context without the first word as if that had been seen
``PRIOR`` times (Dirichlet smoothing).  It is worked out from the counts when
scoring, since the total of a one-word context is spread over the parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.llm.text import SPACE_CHARACTERS, read_documents, whole_text
from skillcast.session import output_path

ORDER = 3
PRIOR = 5.0
CHUNK_BYTES = 1 << 22
PART_BYTES = 1 << 23  # text for each part of the trie
STEPS = 20  # of a rounded logarithm, for each power of ten

_LOWER = np.frombuffer(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256)), np.uint8)
_SPACE = np.isin(np.arange(256), [ord(c) for c in SPACE_CHARACTERS])
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NOTHING, START, END = np.uint64(0), np.uint64(1 << 32), np.uint64(2 << 32)  # beyond, before and after the words of a text


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and the hash of each token: a start, the words and an end for every text."""
    offsets = np.concatenate([[0], np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    data = _LOWER[np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8)]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]  # no word reaches into the next text
    start = np.flatnonzero(begins)
    at = np.flatnonzero(inside)
    word = np.cumsum(begins)[at] - 1
    place = at - start[word]
    powers = np.full(int(place.max(initial=0)) + 1, _MULTIPLIER)
    powers[0] = 1
    hashes = _VALUES[data[at]] * np.multiply.accumulate(powers)[place]
    hashes = _mixed(np.add.reduceat(hashes, np.searchsorted(at, start))) if len(start) else np.array([], np.uint64)
    owner = np.searchsorted(offsets, start, side="right") - 1
    every = np.arange(len(texts))
    borders = np.stack([np.searchsorted(owner, every), np.searchsorted(owner, every, side="right")], 1).ravel()
    hashes = np.insert(hashes, borders, np.tile([START, END], len(texts)))
    return np.insert(owner, borders, np.repeat(every, 2)), hashes


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about CHUNK_BYTES together; a longer text stands alone."""
    sizes = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = (sizes[start - 1] if start else 0) + CHUNK_BYTES
        stop = max(start + 1, int(np.searchsorted(sizes, limit, side="right")))
        yield texts[start:stop]
        start = stop


def _short(words: np.ndarray) -> np.ndarray:
    """The 32 bits by which a word is known within n-grams."""
    return (words >> np.uint64(32)).astype(np.uint32)


def _word_part(words: np.ndarray, parts: int) -> np.ndarray:
    return ((words & np.uint64(0xFFFF)) * np.uint64(parts) >> np.uint64(16)).astype(np.int64)


def _sorted_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order of rows by 32-bit columns, the first one foremost."""
    padded = [*columns, np.zeros_like(columns[0])] if len(columns) % 2 else columns
    pairs = zip(padded[::2], padded[1::2], strict=True)
    return np.lexsort([a.astype(np.uint64) << np.uint64(32) | b for a, b in pairs][::-1])


def windows(owner: np.ndarray, words: np.ndarray, order: int, parts: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The n-gram that begins at each token but a text's end: its part, its words, and where it begins.

    Rows are sorted by part, then by words.  Past the end of a text comes nothing.
    """
    at = np.flatnonzero(words != END)
    part = _mixed(words[at] * _MULTIPLIER + words[at + 1]) >> np.uint64(32)
    part = (part * np.uint64(parts) >> np.uint64(32)).astype(np.uint32)
    columns = [part, _short(words[at]), _short(words[at + 1])]
    for ahead in range(2, order):
        there = np.minimum(at + ahead, len(words) - 1)
        same = (owner[there] == owner[at]) & (there == at + ahead)
        columns.append(_short(np.where(same, words[there], NOTHING)))
    by_part = _sorted_order(columns)
    part, *grams = (c[by_part] for c in columns)
    return part, grams, at[by_part]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where the rows of sorted columns change."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


class Level:
    """An Elias-Fano list of keys, each with a bucket (its high bits) and 32 low bits."""

    def __init__(self, unary: np.ndarray, low: np.ndarray):
        self.unary, self.low = unary, low
        self._zeros = np.cumsum(64 - np.bitwise_count(unary).astype(np.int64))

    @staticmethod
    def unary_counts(buckets: np.ndarray, n: int) -> np.ndarray:
        """For each of ``n`` buckets as many ones as it has keys, then a zero."""
        bits = np.zeros(-(-(len(buckets) + n + 1) // 64) * 64, np.uint8)
        bits[buckets + np.arange(len(buckets)) + 1] = 1  # a zero stands before the first bucket
        return np.packbits(bits, bitorder="little").view(np.uint64)

    def _starts(self, bucket: np.ndarray) -> np.ndarray:
        """How many keys lie before a bucket: the ones before its zero."""
        word = np.searchsorted(self._zeros, bucket, side="right")
        rest = bucket - np.where(word > 0, self._zeros[word - 1], 0)
        bits, at = ~self.unary[word], np.zeros(len(bucket), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # which half holds the zero
            here = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            over = rest >= here
            rest -= np.where(over, here, 0)
            at += np.where(over, width, 0)
            bits = np.where(over, bits >> np.uint64(width), bits)
        return word * 64 + at - bucket

    def sizes(self, bucket: np.ndarray) -> np.ndarray:
        return self._starts(bucket + 1) - self._starts(bucket)

    def find(self, bucket: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The number of each key, or -1, by successor search within its bucket."""
        left, stop = self._starts(bucket), self._starts(bucket + 1)
        right = stop.copy()
        for _ in range(int((right - left).max(initial=0)).bit_length()):
            middle = (left + right) // 2
            open_ = left < right
            less = open_ & (self.low[np.where(open_, middle, 0)] < low)
            left, right = np.where(less, middle + 1, left), np.where(open_ & ~less, middle, right)
        found = left < stop
        found[found] = self.low[left[found]] == low[found]
        return np.where(found, left, -1)


BUCKETS = 1 << 16


def build_words(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
    """A list of words with exact counts, from counted words that may repeat."""
    order = _sorted_order([high, low])
    high, low, n = high[order], low[order], n[order]
    first = _runs(high, low)
    return {
        "unary": Level.unary_counts(high[first].astype(np.int64), BUCKETS),
        "low": low[first],
        "counts": np.add.reduceat(n, first) if len(first) else n,
    }


def build_grams(grams: list[np.ndarray], n: np.ndarray) -> dict[str, np.ndarray]:
    """The levels of one part of the trie, from counted n-grams that may repeat."""
    order = _sorted_order(grams)
    grams, n = [g[order] for g in grams], n[order]
    above = _runs(grams[0])
    first = grams[0][above]
    arrays = {
        "unary1": Level.unary_counts((first >> np.uint32(16)).astype(np.int64), BUCKETS),
        "low1": first & np.uint32(0xFFFF),
    }
    for depth in range(2, len(grams) + 1):
        nodes = _runs(*grams[:depth])
        parent = np.searchsorted(above, nodes, side="right") - 1
        arrays[f"unary{depth}"] = Level.unary_counts(parent, len(above))
        arrays[f"low{depth}"] = grams[depth - 1][nodes]
        arrays[f"logs{depth}"] = np.minimum(np.rint(np.log10(np.add.reduceat(n, nodes)) * STEPS), 255).astype(np.uint8)
        above = nodes
    return arrays


class Words:
    """One part of the list of words."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.level, self.counts = Level(arrays["unary"], arrays["low"]), arrays["counts"]

    def count(self, words: np.ndarray) -> np.ndarray:
        """How often each word was seen."""
        at = self.level.find((words >> np.uint64(48)).astype(np.int64), (words >> np.uint64(16)).astype(np.uint32))
        return np.where(at >= 0, self.counts[at], 0)


class Grams:
    """One part of the trie."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        depths = range(1, 1 + sum(name.startswith("low") for name in arrays))
        self.levels = [Level(arrays[f"unary{d}"], arrays[f"low{d}"]) for d in depths]
        self.logs = [arrays[f"logs{d}"] for d in depths[1:]]

    def counts(self, grams: list[np.ndarray]) -> Iterator[np.ndarray]:
        """How often the first two words of each n-gram were seen, then the first three, and so on."""
        at = self.levels[0].find((grams[0] >> np.uint32(16)).astype(np.int64), grams[0] & np.uint32(0xFFFF))
        for level, logs, words in zip(self.levels[1:], self.logs, grams[1:], strict=True):
            known = np.flatnonzero(at >= 0)
            below = np.full(len(at), -1)
            below[known] = level.find(at[known], words[known])
            at = below
            yield np.where(at >= 0, 10.0 ** (logs[at] / STEPS), 0.0)


def _write(folder: str, name: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays as one file that can be mapped into memory."""
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    whole = lambda a: pa.Array.from_buffers(pa.large_binary(), 1, [None, pa.py_buffer(np.array([0, a.nbytes])), pa.py_buffer(a)])
    row = pa.record_batch({f"{k}:{a.dtype.str}": whole(a) for k, a in arrays.items()})
    own = f"{root}/{name}.{uuid.uuid4().hex}"  # a repeated task never leaves half a file
    with files.open_output_stream(own) as out, pa.ipc.new_file(out, row.schema) as writer:
        writer.write_batch(row)
    files.move(own, f"{root}/{name}")


@lru_cache(maxsize=4096)
def _read(folder: str, part: int) -> pa.Buffer:
    files, root = FileSystem.from_uri(folder)
    return pa.py_buffer(files.open_input_file(f"{root}/{part}").read())


def _open(folder: str, part: int) -> Words | Grams:
    """A part's file, mapped into memory for as long as it is used; where the shared folder isn't mounted, read once."""
    files, root = FileSystem.from_uri(folder)
    mounted = isinstance(files, LocalFileSystem)
    source = pa.memory_map(f"{root}/{part}") if mounted else pa.BufferReader(_read(folder, part))
    row, arrays = pa.ipc.open_file(source).get_batch(0), {}
    for column in row.schema.names:
        name, kind = column.split(":")
        arrays[name] = np.frombuffer(row[column][0].as_buffer(), kind)
    return Words(arrays) if part < 0 else Grams(arrays)


@dataclass(frozen=True)
class Model:
    """Where a trie lies, and the sums over all of it."""

    folder: str
    order: int
    parts: frozenset[int]  # those that exist; lists of words have negative numbers
    of: int
    tokens: int
    distinct: int

    @property
    def whole(self) -> float:
        """What counts are divided by, with half a count for each word and one unseen."""
        return self.tokens + 0.5 * (self.distinct + 1)


def _packed_rows(part: np.ndarray, columns: list[np.ndarray], n: np.ndarray, width: int) -> Iterator[list]:
    """One row for each run of equal parts: the part, its columns and its counts as bytes."""
    cuts = _runs(part)
    for a, b in zip(cuts, np.append(cuts[1:], len(part)), strict=True):
        packed = [c[a:b].tobytes() for c in columns]
        yield [int(part[a]), n[a:b].astype(np.uint32).tobytes(), *packed, *[b""] * (width - len(packed))]


def _counted(order: int, parts: int):
    """Counted words and n-grams of some texts, packed for each part."""
    names = ["part", "counts", *(f"word{d}" for d in range(order))]
    kinds = [pa.int64(), *[pa.binary()] * (order + 1)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (c for b in batches for c in _chunks(b["text"])):
            owner, words = tokens(texts)
            part, grams, _ = windows(owner, words, order, parts)
            first = _runs(part, *grams)
            n = np.diff(first, append=len(part))
            out = list(_packed_rows(part[first], [g[first] for g in grams], n, order))
            seen, n = np.unique(words[words != START], return_counts=True)
            part = _word_part(seen, parts)
            by_part = np.argsort(part, kind="stable")
            seen = seen[by_part]
            keys = [(seen >> np.uint64(48)).astype(np.uint32), (seen >> np.uint64(16)).astype(np.uint32)]
            out += _packed_rows(-1 - part[by_part], keys, n[by_part], order)
            arrays = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return rows, ", ".join(f"{n} {'long' if n == 'part' else 'binary'}" for n in names)


def _write_part(folder: str, order: int):
    def write(group: pd.DataFrame) -> pd.DataFrame:
        joined = lambda name: np.frombuffer(b"".join(group[name]), np.uint32)
        part, n = int(group["part"].iloc[0]), joined("counts").astype(np.int64)
        if part < 0:
            arrays = build_words(joined("word0"), joined("word1"), n)
            sums = {"words": len(arrays["counts"]), "tokens": int(n.sum())}
        else:
            arrays, sums = build_grams([joined(f"word{d}") for d in range(order)], n), {"words": 0, "tokens": 0}
        _write(folder, str(part), arrays)
        pa.default_memory_pool().release_unused()  # the worker goes on to score texts
        return pd.DataFrame([{"part": part, **sums}])

    return write


def fit(docs: DataFrame, order: int = ORDER, part_bytes: int = PART_BYTES) -> Model:
    """Count the n-grams of all texts, of up to ``order`` words (two at least), and write the trie to the shared folder."""
    if order < 2:
        raise ValueError("the order of a model is two words at least")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // part_bytes
    folder = output_path(docs.sparkSession, "ngrams", uuid.uuid4().hex)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    packed = docs.select(whole_text().alias("text")).mapInArrow(*_counted(order, parts))
    built = packed.groupBy("part").applyInPandas(_write_part(folder, order), "part long, words long, tokens long")
    rows = built.collect()  # one for each part
    return Model(folder, order, frozenset(r.part for r in rows), parts, sum(r.tokens for r in rows), sum(r.words for r in rows))


def _word_counts(words: np.ndarray, model: Model) -> np.ndarray:
    part, counts = -1 - _word_part(words, model.of), np.zeros(len(words), np.int64)
    for p in model.parts.intersection(np.unique(part).tolist()):
        own = np.flatnonzero(part == p)
        counts[own] = _open(model.folder, p).count(words[own])
    return counts


def _gram_counts(owner: np.ndarray, words: np.ndarray, model: Model) -> np.ndarray:
    """For each token and length from two words on, how often the n-gram that begins there was seen."""
    part, grams, at = windows(owner, words, model.order, model.of)
    first = _runs(part, *grams)
    found = np.zeros((model.order - 1, len(first)), np.float32)
    of_first, distinct = part[first], [g[first] for g in grams]
    for p in model.parts.intersection(np.unique(of_first).tolist()):
        own = slice(*np.searchsorted(of_first, [p, p + 1]))
        for length, counts in enumerate(_open(model.folder, p).counts([g[own] for g in distinct])):
            found[length, own] = counts
    out = np.zeros((model.order - 1, len(words)), np.float32)
    out[:, at] = np.repeat(found, np.diff(first, append=len(part)), axis=1)
    return out


def score_texts(texts: pa.Array, model: Model) -> dict[str, np.ndarray]:
    """Token counts and log10 probabilities of some texts."""
    owner, words = tokens(texts)
    distinct, which = np.unique(words, return_inverse=True)
    distinct[distinct == START] = END  # as many texts start as end
    seen = _word_counts(distinct, model)[which].astype(np.float64)
    grams = _gram_counts(owner, words, model)
    alone = (seen + 0.5) / model.whole
    chance = alone.copy()
    for length in range(1, model.order):  # of the context
        whole = seen if length == 1 else grams[length - 2]
        here = np.flatnonzero(owner[length:] == owner[:-length])  # where n-grams begin
        context = whole[here].astype(np.float64)
        share = np.minimum(grams[length - 1][here], context)  # rounding never lifts a part over the whole
        chance[here + length] = (share + PRIOR * chance[here + length]) / (context + PRIOR)
    real = words != START
    owner, seen = owner[real], seen[real]
    total = lambda values: np.bincount(owner, values, len(texts))
    return {
        "n_tokens": np.bincount(owner, minlength=len(texts)),
        "n_known": total(seen > 0).astype(np.int64),
        "base_score": total(np.log10(alone[real])),
        "score": total(np.log10(chance[real])),
    }


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Score each text: ``doc_id``, token counts, and log10 probabilities by words alone and by the model.

    A missing or empty text consists of its end only.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in _chunks(batch["text"]):
                found = {k: pa.array(v) for k, v in score_texts(texts, model).items()}
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][done : done + len(texts)], **found})
                done += len(texts)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        rows, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, kept from learning; a missing id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of those that aren't held out."""
    docs, out = read_documents(spark, tables_dir), held_out(F.col("doc_id"))
    model = fit(docs.filter(~out))
    return with_scores(docs, model).select(
        "doc_id",
        out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
