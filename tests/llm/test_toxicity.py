import random

from pyspark.sql import functions as F

from skillcast.llm import toxicity


def test_held_out_accuracy(spark, documents):
    # Made-up insults among made-up words.
    pick = random.Random(2)
    words = ["".join(pick.choices("aeioulmnrst", k=6)) for _ in range(300)]
    texts, labels = [], []
    for i in range(900):
        text = pick.choices(words, k=pick.randrange(5, 80))
        toxic = i % 5 == 0
        if toxic:
            text[pick.randrange(len(text))] = "you grubbler" + pick.choice(["", "s", "ly!"])
        texts.append(" ".join(text))
        labels.append((i, int(toxic)))
    docs = documents([*texts, None, ""])
    known = spark.createDataFrame([*labels, (None, 1), (99_999, 1), (3, None)], "doc_id long, toxic int")
    out = F.col("doc_id") % 3 == 0
    model = toxicity.fit(docs, known.filter(~out))
    rows = toxicity.with_scores(docs.filter(out | (F.col("doc_id") >= 900)), model).collect()
    assert all(0 <= r.toxicity <= 1 for r in rows)
    wrong = [r for r in rows if r.doc_id < 900 and (r.toxicity >= 0.5) != (r.doc_id % 5 == 0)]
    assert len(rows) == 302 and len(wrong) <= 6
    assert all(r.toxicity < 0.5 for r in rows if r.doc_id >= 900)


def test_without_labels_or_documents(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(["a b", None, (2, "c", None)][:2])
    assert toxicity.without_toxic(docs, none).count() == 2
    assert toxicity.without_toxic(docs.limit(0), none).count() == 0


def test_few_labels_still_tell_texts_apart(spark, documents):
    # Made-up insults: ten toxic and sixty clean texts.
    pick = random.Random(7)
    words = ["".join(pick.choices("aeioulmnrst", k=6)) for _ in range(300)]
    texts = []
    for i in range(140):
        text = pick.choices(words, k=30)
        if i % 7 == 0:
            text[3:3] = ["you", "grubbler", "you", pick.choice(["snivelwit", "grubbler"])]
        texts.append(" ".join(text))
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(70)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_scores(docs, toxicity.fit(docs, labels)).collect()}
    held = {kind: [scores[i] for i in range(70, 140) if (i % 7 == 0) == kind] for kind in (True, False)}
    assert min(held[True]) > max(held[False])
