import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from skillcast.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute_force(rows, step, positives=5, negatives=10):
    usable = {}
    for i, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.setdefault(i, (label, [math.floor(256 * x) for x in vector]))
    score = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1]))
    out = set()
    for a in (i for i in usable if i % step == 0):
        scored = sorted((-score(a, b), b) for b in usable if b != a)
        for p, positive in [s for s in scored if usable[s[1]][0] == usable[a][0]][:positives]:
            window = [
                (-n, b) for n, b in scored if usable[b][0] != usable[a][0] and 30 * -p <= 100 * -n <= 90 * -p
            ]
            out |= {(a, positive, r, b, -p, n) for r, (n, b) in enumerate(window[:negatives], 1)}
    return out


def vectors(count, width=12, seed=1):
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        label = 0 if i % 3 == 0 else pick.randrange(4)
        # Halves are exact in 32 bits, and make ties likely.
        rows.append((i, label, [round(c + pick.gauss(0, 0.7)) / 2 for c in centres[label]]))
    return rows


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 8)
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    rows = vectors(600)
    rows += [(700, None, [1.0] * 12), (720, 1, None), (740, 1, [1.0, None]), (760, 2, [float("nan")] * 12)]
    rows += [(780, 1, []), (800, 1, [0.0] * 12), (820, 2, [3.0, 1.5]), (840, 3, [float("inf")]), rows[20], rows[0]]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"rank": F.lit(1), "block": F.lit("x")})
    got = hn.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()
    assert len(got) > 500 and len(set(got)) == len(got)
    assert {tuple(r) for r in got} == brute_force(rows, 20)


def test_bounds_hold_and_spare_most_scores(spark):
    rows = spark.createDataFrame(vectors(400), SCHEMA).withColumnRenamed("embedding", "vector")
    directions = hn.reference_directions(rows)
    block = hn.Block.of(rows.toPandas(), directions)
    every = range(len(block.ids))
    for query in range(0, 400, 37):
        low, high = hn.score_bounds(block, query, block, list(every))
        exact = hn.exact_scores(block, query, block, list(every))
        assert (low <= exact).all() and (exact <= high).all()
        assert (high < 0.9 * exact.max()).mean() > 0.3


def test_scores_too_large_for_floats_are_exact(spark, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 50)
    rows = [(i, label, [vector[0] * 2.0**18 + (i + 1) % 16 / 256, *(x * 2.0**18 for x in vector[1:])]) for i, label, vector in vectors(200)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    want = brute_force(rows, 20)
    assert any(positive > 2**53 and positive % 2 for *_, positive, _ in want)
    assert {tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 20 == 0).collect()} == want


def test_bounds_of_every_row_and_of_chosen_rows_agree():
    rows = pd.DataFrame(vectors(60), columns=["vec_id", "label", "vector"])
    block = hn.Block.of(rows, np.eye(3, 12))
    assert block.cosines.shape == block.sines.shape == (3, 60)
    chosen = np.array([4, 9, 33])
    for every, some in zip(hn.score_bounds(block, 7, block), hn.score_bounds(block, 7, block, chosen)):
        assert (every[chosen] == some).all()


def test_no_rows_or_no_anchors(spark):
    rows = spark.createDataFrame(vectors(20), SCHEMA)
    assert hn.hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(rows, F.lit(False)).count() == 0
