import hashlib
import math
import random
import re
from zlib import crc32

from pyspark.sql import functions as F

from skillcast.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(docs, targets):
    """Brute force: one dictionary of counts, one sort."""
    bucket = lambda f: crc32(f.encode()) % 10_000
    corpus, target = [0] * 10_000, [0] * 10_000
    for counts, texts in ((corpus, [t for _, t in docs]), (target, targets)):
        for text in texts:
            for f in features(text)[1]:
                counts[bucket(f)] += 1
    top, bottom = sum(corpus) + 10_000, sum(target) + 10_000
    rows = {}
    for i, text in docs:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * top / ((corpus[b] + 1) * bottom))) for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows[i] = [len(found), weight, score, None, len(words)]
    eligible = sorted((-r[2], i) for i, r in rows.items() if r[4] >= 20)
    for rank, (_, i) in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def corpus():
    pick = random.Random(5)
    words = ["".join(pick.choices("aeioublmnrstÄé", k=pick.randrange(1, 7))) for _ in range(200)]
    joins = [" ", " ", "  ", ", ", "\n", "-", ". The "]
    text = lambda n: "".join(w + pick.choice(joins) for w in pick.choices(words, k=n))
    docs = [text(pick.randrange(0, 90)) for _ in range(400)] + [None, "", "---", text(30), text(20_000)]
    docs.append(docs[-2])
    return docs, [text(40) for _ in range(20)] + [None]


def test_matches_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 1000)
    docs, targets = corpus()
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    out = resampling.resampled(documents(docs).withColumns({"rank": F.lit("x"), "_segment": F.lit(1)}), target).collect()
    got = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in out}
    assert len(out) == len(docs) and got == expected(list(enumerate(docs)), targets)


def test_ranks_of_ties_and_hot_keys(spark):
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, 7, id % 50) AS a", "id % 10 AS b").repartition(5).checkpoint()
    ranked = resampling.with_ranks(rows, F.col("a"), F.col("b"), segments=7).collect()
    assert sorted(r.rank for r in ranked) == list(range(1, 3001))
    in_order = sorted(ranked, key=lambda r: r.rank)
    assert [(r.a, r.b) for r in in_order] == sorted((r.a, r.b) for r in ranked)


def test_empty_tables(spark, documents):
    none = documents([]).limit(0)
    assert resampling.resampled(none, none).count() == 0
    assert resampling.resampled(documents(["a b"] * 3), none).filter("rank IS NULL").count() == 3
