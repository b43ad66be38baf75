import numpy as np
import pytest

from skillcast.llm import mixing


def targets_by_hand(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, total = dict.fromkeys(order, 0.0), sum(sizes.values())
    open_ = set(order)
    while total > 1e-9 and open_:
        unit = total / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += unit * weight[s]
        total = sum(max(0, target[s] - 3 * sizes[s]) for s in open_)
        target = {s: min(t, 3 * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < 3 * sizes[s]}
    return target


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 7, "c": 50, None: 3, "Z": 900}, {"a": 5}, {None: 0, "a": 0}, {"a": 0, "b": 10, "é": 1}]
)
def test_targets(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == targets_by_hand(sizes)


def test_slots_meet_quotas_and_permutations_are_whole():
    quotas = np.array([500, 3, 0, 1234])
    parts = [mixing.shard_slots(quotas, k, 64, 5) for k in range(28)]
    assert [len(p[0]) for p in parts] == [64] * 27 + [9]
    slots = sorted(pair for p in parts for pair in zip(*map(np.ndarray.tolist, p), strict=True))
    assert slots == [(s, i) for s, n in enumerate(quotas) for i in range(n)]
    first = np.bincount(np.concatenate([p[0] for p in parts[:14]]), minlength=4)
    assert abs(first[0] - 258) < 60  # about as many in one half as in the other
    for size in (1, 2, 3, 100, 1025):
        assert sorted(mixing.permuted(np.arange(size), size, 9)) == list(range(size))


def test_slots_beyond_all_one_draw_could_hold():
    quotas = np.array([6 * 10**11, 3 * 10**11, 10**11])
    source, slot = mixing.shard_slots(quotas, 123_456_789, 2048, 5)
    assert len(source) == 2048 and (slot < quotas[source]).all() and (slot >= 0).all()
    assert abs((source == 0).mean() - 0.6) < 0.05


@pytest.mark.parametrize(("size", "due"), [(10, 25), (10, 30), (3, 2), (8, 8), (9, 4), (8, 23), (1, 3)])
def test_slots_of_a_source_take_the_words_due(size, due):
    passes, rest = divmod(due, size)
    slots = np.arange(passes * -(-size // 4) + -(-rest // 4))
    taken = {}
    for p, block, words in zip(*mixing.source_blocks(slots, size, due, 4, 1), strict=True):
        for word in range(block * 4, min(block * 4 + words, size)):
            assert (p, word) not in taken
            taken[p, word] = True
    assert len(taken) == due


def test_words_taken_follow_targets(documents):
    texts = [(i, " ".join(["w"] * (i % 90)), "abc"[i % 3] if i % 7 else None) for i in range(600)]
    texts += [(None, None, "a"), (5, "w w", "b"), (5, "w w", "b"), (6, "", None)]
    docs = documents(texts)
    rows = mixing.words_taken(docs, block=4).collect()
    assert len(rows) == len(texts)
    assert sum(r.size for r in rows) == sum(len((t or "").split()) for _, t, _ in texts)
    assert all(r.taken <= 3 * r.size for r in rows)
    for target, size in {(r.target, r.source_size) for r in rows}:
        taken = sum(r.taken for r in rows if r.source_size == size)
        assert abs(taken - target) <= 0.5
    assert sorted(map(str, rows)) == sorted(map(str, mixing.words_taken(docs, block=4).collect()))
    mixed = mixing.mixed(docs, block=4).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in rows)
    assert mixing.words_taken(documents([]).limit(0)).count() == 0


def test_parts_are_cut_from_the_text_as_it_stands(documents):
    texts = {i: "\n ".join(["", *(f"{i}.{k}" for k in range(i % 40)), "\t"]) for i in range(300)}
    docs = documents([(i, t, "abc"[i % 3]) for i, t in texts.items()])
    rows = mixing.mixed(docs, block=4).collect()
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in rows)
    assert any(r.text != texts[r.doc_id] for r in rows) and any(r.text == texts[r.doc_id] for r in rows)
    taken = {r.doc_id: r.taken for r in mixing.words_taken(docs, block=4).collect()}
    for i, n in taken.items():
        assert sum(len(r.text.split()) for r in rows if r.doc_id == i) == n
