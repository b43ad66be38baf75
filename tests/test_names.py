"""Name suggestions against a plain search over all pairs.  All names are made up."""

import random

from skillcast.operators import names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(left, right, least=0.5):
    pairs = {(1 - edits(a, b) / max(len(a), len(b)), a, b) for a in left for b in right}
    return {p for p in pairs if p[0] >= least}


def made_up_names():
    pick = random.Random(12)
    right = {"".join(pick.choices(["va", "lle", "ro", "sa", " ", "é", "x", "monte"], k=pick.randrange(1, 6))) for _ in range(120)}
    left = set()
    for name in pick.choices(sorted(right), k=80):
        letters = list(name)
        for _ in range(pick.randrange(1, 5)):
            letters[pick.randrange(len(letters))] = pick.choice(["", "a", "o", "𝛼", "rr"])
        left.add("".join(letters))
    return sorted(left - {""} - right), sorted(right)


def test_matches_a_search_over_all_pairs(spark):
    left, right = made_up_names()
    unknown = spark.createDataFrame([(n,) for n in [*left, None, "", left[0], left[0].upper()]], "locality string")
    registered = spark.createDataFrame([(n,) for n in [*right, None, ""]], "locality string")
    pairs = all_pairs(left, right)
    found = names.like_pairs(unknown.selectExpr("lower(locality) AS left").distinct(), registered.selectExpr("locality AS right"))
    assert {(r.likeness, r.left, r.right) for r in found.collect()} == pairs
    want, taken = {n: (None, None) for n in left}, set()
    for likeness, a, b in sorted(pairs, key=lambda p: (-p[0], p[1], p[2])):
        if want[a][0] is None and b not in taken:
            want[a] = (b, likeness)
            taken.add(b)
    got = names.name_suggestions(unknown, registered).collect()
    assert len(got) == len(left) and {r.locality: (r.suggestion, r.likeness) for r in got} == want


def test_nothing_to_match(spark):
    none = spark.createDataFrame([], "locality string")
    one = spark.createDataFrame([("alpha",)], "locality string")
    assert names.name_suggestions(none, one).count() == 0
    assert [tuple(r) for r in names.name_suggestions(one, none).collect()] == [("alpha", None, None)]
