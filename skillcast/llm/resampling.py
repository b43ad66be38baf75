"""Drawing the documents that are most like a target collection, by importance resampling.

Runs of words are hashed into buckets.  An array holds what each bucket speaks
for the target, and a document's weight is the mean over its features.  Noise
that depends on the document's id alone turns the highest scores into a random
draw in which likelier documents win more often (Gumbel top-k).

Exact ranks come from parallel sorting by regular sampling: every partition is
a locally sorted run that gives keys at regular distances; these give the
borders of segments; segments are sorted by themselves, and the counts of those
before them turn places within a segment into ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.llm.text import read_documents
from skillcast.session import cut_lineage
from skillcast.sources.tables import table_path

BUCKETS = 10_000
LONGEST = 2  # words in a feature
SHARE = 25  # per cent of the eligible documents
FEWEST_WORDS = 20
SEED = 7
SAMPLED_KEYS = 500_000  # the most that all runs send to the driver, whatever their number
PIECE_BYTES = 1 << 20

# Words are runs of letters, digits and whatever isn't ASCII; A-Z count as a-z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: bytes, buckets: int = BUCKETS, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the bucket of every feature of a text, piece by piece; a long text so needs little memory."""
    folded, before, at = text.translate(_FOLD), [], 0
    while at < len(folded):
        end = folded.find(b" ", at + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        words = before + folded[at:end].split()
        sums = list(map(crc32, words))
        found = sums[len(before) :]
        spaced = [b" " + w for w in words]
        for n in range(1, longest):
            sums = list(map(crc32, spaced[n:], sums))
            found += sums[max(0, len(before) - n) :]  # those before ended in the last piece
        yield len(words) - len(before), np.array(found, dtype=np.int64) % buckets
        before, at = words[max(0, len(words) - longest + 1) :], end


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py() or b"", buckets, longest):
                    totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used]})

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, dtype=np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():  # one row a bucket
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    all_corpus, all_target, size = int(corpus.sum()), int(target.sum()), len(corpus)
    gains = [
        math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ]
    return np.array(gains, dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """Each document's id with ``n_words``, ``n_features`` and ``weight``, the mean gain of its features."""
    gains = docs.sparkSession.sparkContext.broadcast(gains)  # one number a bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = features = total = 0
                for n, found in feature_buckets(text.as_py() or b"", len(gains.value), longest):
                    words += n
                    features += len(found)
                    total += int(gains.value[found].sum())
                rows.append((words, features, total // features if features else 0))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            names = ["doc_id", "n_words", "n_features", "weight"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """A thousand times a Gumbel variate, rounded down; the same for equal ids and seeds."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _segment_of(borders: list[tuple[int, int]]) -> Callable:
    @F.pandas_udf("int")
    def segment(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, key) for key in zip(first, second, strict=True)], dtype="int32")

    return segment


def with_ranks(rows: DataFrame, first: Column, second: Column, segments: int | None = None) -> DataFrame:
    """Add ``rank``, 1 for the smallest pair of whole numbers (``first``, ``second``), without gaps.

    ``rows`` are read several times and should be stored.  Repeated rows get
    successive ranks.  A segment holds about ``rows / segments`` rows, and at most
    as many more as lie between two sampled keys of every run.
    """
    segments = segments or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = max(1, rows.rdd.getNumPartitions())
    per_run = max(1, min(segments, SAMPLED_KEYS // runs))
    keys = rows.select(first.cast("long").alias("first"), second.cast("long").alias("second"))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if found := list(batches):
            run = pd.concat(found).sort_values(["first", "second"])
            yield run.iloc[np.unique(np.arange(per_run) * len(run) // per_run)[: len(run)]]

    sampled = sorted(map(tuple, keys.mapInPandas(sample, "first long, second long").collect()))
    borders = [sampled[len(sampled) * i // segments] for i in range(1, segments)] if sampled else []
    dealt = rows.withColumn("_segment", _segment_of(borders)(first.cast("long"), second.cast("long")))
    sizes = dict(dealt.groupBy("_segment").count().collect())  # one row a segment
    before, offsets = 0, []
    for segment in range(segments):
        offsets.append(before)
        before += sizes.get(segment, 0)
    place = F.row_number().over(Window.partitionBy("_segment").orderBy(first, second))
    starts = rows.sparkSession.createDataFrame(list(enumerate(offsets)), "_segment int, _before long")
    return (
        dealt.withColumn("_place", place)
        .join(F.broadcast(starts), "_segment")
        .withColumn("rank", F.col("_before") + F.col("_place"))
        .drop("_segment", "_place", "_before")
    )


def resampled(docs: DataFrame, target: DataFrame, share: int = SHARE, fewest_words: int = FEWEST_WORDS, seed: int = SEED) -> DataFrame:
    """Every document with its score, and its ``rank`` if it is drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns
    are ignored.  ``share`` per cent of the documents with at least
    ``fewest_words`` words are drawn, equal scores by the smaller id.  A missing
    text has no features and weighs 0.  A missing id gets noise of its own and
    loses ties.  Repeated rows are drawn each by itself.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = with_weights(docs, gains)
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)))
    eligible = scored.filter(F.col("n_words") >= fewest_words)
    drawn = share * eligible.count() // 100
    by_id = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    ranked = with_ranks(eligible, -F.col("score"), by_id)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.filter(F.col("n_words") < fewest_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others)


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, those likeliest in the benchmark's texts, with the scores of all."""
    target = spark.read.parquet(table_path(tables_dir, "benchmark")).select("text")
    return resampled(read_documents(spark, tables_dir), target).select("doc_id", "n_features", "weight", "score", "rank")
