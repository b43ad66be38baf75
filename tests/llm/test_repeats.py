import random
from collections import Counter

import pytest

from skillcast.llm import repeats


def by_brute_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return out


@pytest.mark.parametrize("length", [60, 400])
def test_matches_brute_force(documents, length):
    pick = random.Random(length)
    make = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))
    passages = [make(length + n) for n in (-6, -1, 0, 1, 30, 500, 900)]
    texts = [None, "", "short", "x" * (length * 3), "ab" * length, "the same " * length, make(3000)]
    for _ in range(60):
        parts = [make(pick.randrange(0, 150)) for _ in range(4)]
        for _ in range(2):
            p = pick.choice(passages)
            parts.insert(pick.randrange(4), p[pick.randrange(9) :])
        texts.append("".join(parts))
    texts += [texts[-1], texts[-1][:-30], texts[6][:1500] + "#" + texts[6][1501:]]
    rows = repeats.without_repeats(documents(texts), length).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == by_brute_force(texts, length)


def test_repeated_rows_and_empty_table(documents):
    text = "".join(map(str, range(400)))
    rows = repeats.without_repeats(documents([(1, text, "a"), (1, text, "a"), (None, "b", None)])).collect()
    assert sorted(r.n_removed for r in rows) == [0, len(text), len(text)]
    assert repeats.without_repeats(documents([]).limit(0)).count() == 0
