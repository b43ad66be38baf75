import hashlib

from pyspark.sql import functions as F

from skillcast.llm import fingerprints as fp


def shingles(text, n=5):
    w = text.split()
    return {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def likeness(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_match_brute_force(documents):
    texts = ["", None, "one two", "x " * 3000, "é ü  ß\tword", " ".join(map(str, range(120)))]
    texts += [" ".join(map(str, range(40, 150))), "one two", "one two"]
    rows = fp.fingerprint_edits(documents(texts)).orderBy("doc_id").collect()
    whole = [t or "" for t in texts]
    assert len(rows) == len(whole)
    for i, (row, text) in enumerate(zip(rows, whole, strict=True)):
        after = whole[(i + 1) % len(whole)]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(row.near_edited - likeness(shingles(text), shingles(edited))) < 1e-9
        assert abs(row.near_next - likeness(shingles(text), shingles(after))) < 1e-9
    assert rows[2].fingerprint == rows[7].fingerprint


def test_missing_and_repeated_ids_and_extra_columns(documents):
    rows = [(None, "a b", "s"), (7, "c d", "s"), (7, "c d", "s"), (9, None, "s")]
    docs = documents(rows).withColumn("_range", F.lit("clash")).withColumn("half", F.lit(1))
    assert fp.fingerprint_edits(docs).count() == 4
    assert fp.fingerprint_edits(documents([]).limit(0)).count() == 0


def test_ranges_hold_equally_many_documents_however_ids_are_spread(documents):
    ids = [*range(400), *range(10**12, 10**12 + 400), 2**62]
    dealt = fp._with_next_in_reach(documents([(i, "a b", "s") for i in ids])).filter("not _extra")
    ranges = dealt.groupBy("_range").agg(F.count("*").alias("n"), F.min("_key").alias("low"), F.max("_key").alias("high"))
    found = ranges.orderBy("_range").collect()
    assert sum(r.n for r in found) == len(ids) and max(r.n for r in found) <= 60
    assert all(a.high < b.low for a, b in zip(found, found[1:], strict=False))


def test_sketches_merge_and_estimate(spark):
    a, b = range(0, 6000), range(2000, 9000)
    part = spark.createDataFrame(
        [("g", " ".join(map(str, a))), ("g", " ".join(map(str, b))), ("none", "")], "k string, t string"
    ).withColumn("s", fp.sketch(F.col("t")))
    whole = fp.merge_by(part, ["k"], "s")
    assert [r.k for r in whole.collect()] == ["g"]
    s = spark.createDataFrame([(" ".join(map(str, a)), " ".join(map(str, b)))], "a string, b string")
    s = s.select(fp.sketch(F.col("a")).alias("a"), fp.sketch(F.col("b")).alias("b"))
    row = s.select(
        fp.merged(F.col("a"), F.col("b")).alias("m"),
        fp.resemblance(F.col("a"), F.col("b")).alias("r"),
        fp.containment(F.col("a"), F.col("b")).alias("c"),
        fp.distinct_shingles(F.col("a")).alias("n"),
    ).first()
    assert row.m == whole.first().s
    assert abs(row.r - 4000 / 9000) < 0.12
    assert abs(row.c - 4000 / 6000) < 0.2
    assert abs(row.n - 6000) < 1200
