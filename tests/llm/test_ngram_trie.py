import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from skillcast.llm import ngram_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*WORD.findall(lower), None]


def test_levels_find_every_key():
    pick = np.random.default_rng(1)
    keys = np.unique(np.stack([pick.integers(0, 300, 5000), pick.integers(0, 1 << 32, 5000)], 1), axis=0)
    bucket, low = keys[:, 0], keys[:, 1].astype(np.uint32)
    level = ngram_trie.Level(ngram_trie.Level.unary_counts(bucket, 300), low)
    assert (level.find(bucket, low) == np.arange(len(keys))).all()
    assert (level.sizes(np.arange(300)) == np.bincount(bucket, minlength=300)).all()
    assert (level.find(bucket, low ^ np.uint32(1)) == -1).mean() > 0.99


@pytest.mark.parametrize(("order", "part_bytes"), [(2, 1 << 25), (3, 2000), (5, 500)])
def test_scores_match_brute_force(documents, order, part_bytes):
    pick = random.Random(4)
    words = [f"Wörd{i}" for i in range(12)] + ["a", "A", "b"]
    texts = [" \t".join(pick.choices(words, k=pick.randrange(60))) for _ in range(200)]
    texts += [None, "", "  ", "x" * 5000, "new words only", texts[0]]
    docs = documents(texts)
    model = ngram_trie.fit(docs.filter("doc_id < 150"), order, part_bytes)
    rows = ngram_trie.with_scores(docs, model).orderBy("doc_id").collect()
    counts, after, contexts = Counter(), Counter(), Counter()
    for text in texts[:150]:
        found = ["<s>", *split(text)]
        counts.update(found[1:])
        for i in range(1, len(found)):
            for length in range(1, min(order - 1, i) + 1):
                after[tuple(found[i - length : i + 1])] += 1
                contexts[tuple(found[i - length : i])] += 1
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    for row, text in zip(rows, texts, strict=True):
        found = ["<s>", *split(text)]
        alone = [(counts[w] + 0.5) / (total + 0.5 * (distinct + 1)) for w in found[1:]]
        assert (row.n_tokens, row.n_known) == (len(alone), sum(counts[w] > 0 for w in found[1:]))
        assert math.isclose(row.base_score, sum(map(math.log10, alone)), rel_tol=1e-9)
        score = 0.0
        for i, p in enumerate(alone, 1):
            for length in range(1, min(order - 1, i) + 1):
                seen, whole = after[tuple(found[i - length : i + 1])], contexts[tuple(found[i - length : i])]
                p = (seen + ngram_trie.PRIOR * p) / (whole + ngram_trie.PRIOR)
            score += math.log10(p)
        # Counts are rounded to a twentieth of a power of ten.
        assert abs(row.score - score) <= 0.05 * len(alone)


def test_nothing_to_learn_from(documents):
    docs = documents(["a b", None])
    rows = ngram_trie.with_scores(docs, ngram_trie.fit(docs.limit(0))).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [3, 1]
    assert all(r.n_known == 0 and r.score == r.base_score for r in rows)
