import numpy as np

from skillcast.llm import simhash
from skillcast.llm.components import components


def test_linked_fingerprints_share_a_key():
    pick = np.random.default_rng(3)
    prints = pick.integers(-(2**63), 2**63 - 1, 500)
    flips = np.array([np.bitwise_xor.reduce(1 << pick.choice(64, 3, replace=False).astype(np.uint64)) for _ in prints])
    near = (prints.view(np.uint64) ^ flips).view(np.int64)
    keys = [set(zip(*map(np.ndarray.tolist, simhash.fuzzy_keys(p)), strict=True)) for p in (prints, near)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(500))


def groups_by_brute_force(texts):
    prints = np.array([simhash.simhash(t or "") for t in texts], dtype=np.uint64)
    root = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            root[i] = min(root[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 3))
    return root


def test_groups_match_brute_force(documents):
    pick = np.random.default_rng(4)
    base = pick.integers(0, 10**6, 400).astype(str)
    texts = ["", None, "   ", "Ab c", "aB  c", "one two three four", "Ünö"]
    for i in range(60):  # a chain of edits, each near the one before
        base = base.copy()
        base[i * 6] = "edited"
        texts.append(" ".join(base))
    rows = simhash.near_duplicates(documents(texts)).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == groups_by_brute_force(texts)
    assert rows[0].fingerprint == "0" * 16
    kept = simhash.one_of_each_group(documents(texts))
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows}
    assert simhash.near_duplicates(documents([]).limit(0)).count() == 0


def test_one_row_of_each_group_stays(documents):
    rows = [(5, "a b c d", "s"), (5, "a b c d", "s"), (9, "A b c d", "s"), (7, "other words here", "s")]
    rows += [(None, "no id at all", "s"), (None, "no id at all", "s"), (None, "a b c d", "s")]
    kept = simhash.one_of_each_group(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "no id at all"), (5, "a b c d"), (7, "other words here")]


def test_large_runs_are_joined_whole():
    prints = np.array([(1 << (i % 60)) | (1 << (i // 60)) for i in range(300)], dtype=np.int64)
    key, nodes = np.zeros(300, np.int64), np.arange(300)
    links = simhash._links_of_runs(key, prints, nodes).to_pydict()
    assert len(links["a"]) == 299 and set(links["a"]) | set(links["b"]) == set(range(300))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(90, 70), (70, 70)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | {90: 70, 70: 70}
