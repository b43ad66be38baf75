import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from skillcast.llm import language

# Made-up languages: each has its own syllables, and all share some.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tar"], "bb": ["sch", "ung", "ter", "mi"], "cc": ["çou", "eux", "lo", "ié"]}


def sentence(pick, lang, n):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(2, 5))) for _ in range(n))


def labelled(pick, count):
    return [(i, sentence(pick, lang := pick.choice("abc") * 2, pick.randrange(3, 60)), lang) for i in range(count)]


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    fresh = np.array([True, False, False, False, True, False, True])
    labels, moves = language.forward_backward(scores, fresh, transitions, count_moves=True)
    want, want_moves, total = np.zeros((7, 3)), np.zeros((3, 3)), 0.0
    for path in product(range(3), repeat=7):
        steps = [(path[i - 1], path[i]) for i in range(1, 7) if not fresh[i]]
        weight = np.exp(sum(scores[i, s] for i, s in enumerate(path)) + sum(transitions[s] for s in steps))
        total += weight
        want[np.arange(7), path] += weight
        for s in steps:
            want_moves[s] += weight
    assert np.allclose(labels, want / total) and np.allclose(moves, want_moves / total)


def test_held_out_accuracy_and_odd_texts(spark):
    pick = random.Random(3)
    rows = labelled(pick, 600)
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 -- €!", "bb"), (1003, sentence(pick, "cc", 30_000), None)]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    model = language.fit(docs.filter("doc_id % 4 != 2"))
    held = docs.filter("doc_id % 4 = 2 OR doc_id >= 1000").withColumn("lang_share", F.lit("x"))
    out = {r.doc_id: r for r in language.with_language(held, model).collect()}
    tested = [(i, lang) for i, _, lang in rows if i % 4 == 2]
    assert sum(out[i].lang_pred == lang for i, lang in tested) >= 0.98 * len(tested)
    assert [out[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "cc"]
    assert all(0 <= r.lang_share <= 1 for r in out.values())


def test_words_of_mixed_texts_are_labelled_one_by_one(spark):
    pick = random.Random(4)
    docs = spark.createDataFrame(labelled(pick, 600), "doc_id long, text string, lang string")
    model = language.fit(docs)
    text = " ".join([sentence(pick, "aa", 30), sentence(pick, "bb", 40)]).encode()
    fresh = np.arange(70) == 0
    labels, _ = language.forward_backward(model.word_scores(b" " + text + b" "), fresh, model.transitions)
    assert (labels[:30].argmax(axis=1) == 0).mean() > 0.9 and (labels[30:].argmax(axis=1) == 1).mean() > 0.9


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, None, "aa")], "doc_id long, text string, lang string")
    out = language.with_language(docs, language.fit(docs)).collect()
    assert [r.lang_pred for r in out] == ["und", "und"]
    assert language.with_language(docs.limit(0), language.fit(docs.limit(0))).count() == 0
    one = docs.withColumn("lang", F.lit("aa"))
    assert [r.lang_pred for r in language.with_language(one, language.fit(one)).orderBy("doc_id").collect()] == ["aa", "und"]
