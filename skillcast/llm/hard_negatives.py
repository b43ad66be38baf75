"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole-number vectors.  Most pairs never get one.
Every row keeps the angles between its vector and a few reference directions.
By the triangle inequality these bound the angle between any two rows, and with
both lengths the score.  Only pairs whose bounds reach into the wanted window
are scored.

Anchors are a stated set of queries.  Packed into blocks, they meet packed
blocks of all rows; each meeting gives its best few, and these are merged.
Where there are few blocks of anchors, the rows are dealt into slices as well,
each with its own copy of the anchors, so that all tasks have work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 10
LOWEST, HIGHEST = 30, 90  # per cent of the positive's score
SCALE = 256
DIRECTIONS = 16
SAMPLED_ROWS = 1_024  # the reference directions are chosen among
BLOCK_ROWS = 2_048
BLOCK_ANCHORS = 512
SLACK = 1e-7  # of both lengths' product; more than rounding can add up to
EXACT = 2.0**52  # sums of whole numbers up to here have no rounding


@dataclass
class Block:
    """Some rows' ids, labels and vectors, with the cosines and sines of their stored angles.

    Components are whole numbers, kept as floats, whose products are quicker to add up.  Cosines
    and sines have a line for each direction, so that all rows are compared direction by direction.
    In blocks of queries each row also has a positive and its score; a query's rows are neighbours.
    """

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    cosines: np.ndarray
    sines: np.ndarray
    positives: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, rows: pd.DataFrame, directions: np.ndarray) -> Block:
        width = max(map(len, rows["vector"]), default=0)
        values = np.zeros((len(rows), width))
        for row, vector in enumerate(rows["vector"]):
            values[row, : len(vector)] = np.floor(np.asarray(vector, dtype=float) * SCALE)
        lengths = np.sqrt((values * values).sum(axis=1))
        both = min(width, directions.shape[1])
        cosines = directions[:, :both] @ values[:, :both].T / np.maximum(lengths, 1.0)
        cosines = np.clip(cosines, -1.0, 1.0)
        extra = [rows[c].to_numpy(np.int64) if c in rows else np.zeros(len(rows), np.int64) for c in ("positive_id", "positive_score")]
        ids, labels = rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        return cls(ids, labels, values, lengths, cosines, np.sqrt(1.0 - cosines * cosines), *extra)

    def packed(self) -> pd.DataFrame:
        return pd.DataFrame({f.name: [getattr(self, f.name).tobytes()] for f in fields(self)})

    @classmethod
    def unpacked(cls, row: dict[str, bytes]) -> Block:
        kinds = dict.fromkeys(("values", "lengths", "cosines", "sines"), float)
        arrays = {f.name: np.frombuffer(row[f.name], kinds.get(f.name, np.int64)) for f in fields(cls)}
        arrays["values"] = arrays["values"].reshape(len(arrays["ids"]), -1)
        for name in ("cosines", "sines"):
            arrays[name] = arrays[name].reshape(-1, len(arrays["ids"]))
        return cls(**arrays)


PACKED = [f.name for f in fields(Block)]


def score_bounds(
    queries: Block, query: int, rows: Block, chosen: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that a query can have with each chosen row, or with every row.

    An angle between two rows is at least the difference and at most the sum of
    their angles to any one direction.
    """
    cosines, sines, lengths = (a if chosen is None else a.take(chosen, axis=-1) for a in (rows.cosines, rows.sines, rows.lengths))
    along = cosines * queries.cosines[:, query, None]
    across = sines * queries.sines[:, query, None]
    size = lengths * queries.lengths[query]
    slack = SLACK * size + 1.0
    return (along - across).max(axis=0) * size - slack, (along + across).min(axis=0) * size + slack


def exact_scores(queries: Block, query: int, rows: Block, chosen: np.ndarray) -> np.ndarray:
    width = min(queries.values.shape[1], rows.values.shape[1])  # what is missing counts as zeros
    mine, theirs = rows.values[chosen, :width], queries.values[query, :width]
    # No part of the sum exceeds the product of both lengths.
    if queries.lengths[query] * rows.lengths.max(initial=0.0) < EXACT:
        return (mine @ theirs).astype(np.int64)
    return mine.astype(np.int64) @ theirs.astype(np.int64)


def closest_of_label(queries: Block, rows: Block, most: int = POSITIVES) -> Iterator[tuple[np.ndarray, ...]]:
    """The best rows of each query's own label in one block."""
    for query in range(len(queries.ids)):
        chosen = np.flatnonzero((rows.labels == queries.labels[query]) & (rows.ids != queries.ids[query]))
        if len(chosen) > most:
            low, high = score_bounds(queries, query, rows, chosen)
            chosen = chosen[high >= np.partition(low, -most)[-most]]
        scores = exact_scores(queries, query, rows, chosen)
        best = np.lexsort((rows.ids[chosen], -scores))[:most]
        yield np.full(len(best), queries.ids[query]), rows.ids[chosen[best]], scores[best]


def within_windows(queries: Block, rows: Block, most: int, lowest: int, highest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each query and positive, the best rows of other labels whose score lies in the positive's window."""
    firsts = np.flatnonzero(np.diff(queries.ids, prepend=queries.ids[:1] - 1))
    for start, stop in zip(firsts, np.append(firsts[1:], len(queries.ids)), strict=True):
        positive = queries.scores[start:stop]
        least, greatest = -(-lowest * positive // 100), highest * positive // 100
        wanted = np.flatnonzero(least <= greatest)
        if not len(wanted):
            continue
        low, high = score_bounds(queries, start, rows)
        in_reach = (high >= least[wanted].min()) & (low <= greatest[wanted].max())
        chosen = np.flatnonzero(in_reach & (rows.labels != queries.labels[start]))
        scores = exact_scores(queries, start, rows, chosen)
        # What is below the best few of the lowest window is among the best of none, and needn't be sorted.
        below = scores[scores <= greatest[wanted].min()]
        worst = np.partition(below, -most)[-most] if len(below) > most else least[wanted].min()
        kept = (scores >= worst) & (scores <= greatest[wanted].max())
        chosen, scores = chosen[kept], scores[kept]
        order = np.lexsort((rows.ids[chosen], -scores))
        chosen, scores = chosen[order], scores[order]
        for i in wanted:
            begin = np.searchsorted(-scores, -greatest[i])
            end = min(begin + most, np.searchsorted(-scores, -least[i], side="right"))
            found = slice(begin, end)
            n = len(scores[found])
            yield (
                np.full(n, queries.ids[start]),
                np.full(n, queries.positives[start + i]),
                np.full(n, positive[i]),
                rows.ids[chosen[found]],
                scores[found],
            )


def reference_directions(vectors: DataFrame, most: int = DIRECTIONS) -> np.ndarray:
    """Directions that lie far apart, chosen among a bounded sample of the rows."""
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit("direction")), "vec_id").limit(SAMPLED_ROWS)
    found = [np.asarray(r.vector, dtype=float) for r in sample.select("vector").collect()]
    width = max(map(len, found), default=0)
    units = np.array([np.pad(v, (0, width - len(v))) for v in found]).reshape(len(found), width)
    largest = np.abs(units).max(axis=1, initial=0.0)
    units = units[largest > 0] / largest[largest > 0, None]
    units /= np.sqrt((units * units).sum(axis=1, keepdims=True))
    chosen: list[int] = []
    nearest = np.full(len(units), -1.0)
    while len(units) and len(chosen) < min(most, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, np.abs(units @ units[chosen[-1]]))
    return units[chosen] if chosen else np.zeros((1, width))


def _meet(rows: DataFrame, queries: DataFrame, blocks: int, slices: int, find, columns: list[str]) -> DataFrame:
    """Let every packed block of rows meet every block of queries; ``find`` gives the best of each meeting."""
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                mine, theirs = ({n: row[p + n] for n in PACKED} for p in ("", "q_"))
                found = list(find(Block.unpacked(theirs), Block.unpacked(mine)))
                if found:
                    arrays = [np.concatenate(column) for column in zip(*found, strict=True)]
                    yield pd.DataFrame(dict(zip(columns, arrays, strict=True)))

    asked = queries.select(upto(slices).alias("slice"), "block", *(F.col(n).alias(f"q_{n}") for n in PACKED))
    dealt = rows.select((F.col("block") % slices).alias("slice"), upto(blocks).alias("block"), *PACKED)
    return dealt.join(asked, ["block", "slice"]).drop("block", "slice").mapInPandas(compare, ", ".join(f"{c} long" for c in columns))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """The best negatives for every anchor and each of its closest positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  A component ``x`` counts as ``floor(256 x)``.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    scores; its negatives have another label and ``lowest`` to ``highest`` per
    cent of the positive's score.  Equal scores go by the smaller id.

    Rows without id, label or vector, or with a component that isn't a finite
    number, take no part.  Of rows with the same id only the smallest (by label,
    then vector) counts.  Vectors of unequal length are filled up with zeros.
    Scores must fit into 64 bits.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
    one = F.min(F.struct("label", F.col("embedding").alias("vector"))).alias("row")
    rows = known.groupBy("vec_id").agg(one).select("vec_id", "row.label", "row.vector")
    anchors = rows.filter(is_anchor)
    directions = reference_directions(known.withColumnRenamed("embedding", "vector"))
    row_blocks, blocks = (-(-n // size) or 1 for n, size in ((rows.count(), BLOCK_ROWS), (anchors.count(), BLOCK_ANCHORS)))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = min(row_blocks, -(-tasks // blocks))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return Block.of(group.sort_values("vec_id"), directions).packed().assign(block=group["block"].iloc[0])

    def in_blocks(rows: DataFrame, count: int) -> DataFrame:
        """Packed blocks of even size, since every id occurs once (and an anchor's a few times)."""
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(count)).cast("int"))
        return dealt.groupBy("block").applyInPandas(pack, ", ".join(f"{n} binary" for n in PACKED) + ", block int")

    packed = in_blocks(rows, row_blocks)
    best = _meet(
        packed,
        in_blocks(anchors, blocks),
        blocks,
        slices,
        lambda q, r: closest_of_label(q, r, positives),
        ["vec_id", "positive_id", "positive_score"],
    )
    by_score = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    best = best.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= positives).drop("place")
    found = _meet(
        packed,
        in_blocks(anchors.join(best, "vec_id"), blocks),
        blocks,
        slices,
        lambda q, r: within_windows(q, r, negatives, lowest, highest),
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
    )
    in_order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
