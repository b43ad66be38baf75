import re
from collections import Counter

from skillcast.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    w = WORD.findall(text)
    runs = list(zip(w, w[1:], w[2:], strict=False))
    seen = Counter(runs)
    covered = {i + j for i, run in enumerate(runs) if seen[run] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered)


PROSE = ". ".join(f"the word{i} of place{i * 7 % 90}, by{i} now" for i in range(60))


def test_counts_match_brute_force(documents):
    texts = [None, "", " \n\n ", "a b", "a b c a b c", "a a a a", "x y\nx y\n\n x y\n#$", PROSE]
    texts += ["é ü é ü\x0bé " * 50, " ".join(f"{i % 7} {i % 11}" for i in range(4000)), PROSE]
    rows = quality.judged(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        assert tuple(row[1:6]) == counts(text), text
        failed = row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        assert row.base_failed == failed
        assert not (row.kept and failed)


def test_keeps_prose_and_drops_junk(documents):
    # Made-up junk: words hung with symbols, and shouted words.
    junk = [" ".join(f"w{i}a{k}%%%" for i in range(90)) for k in range(10)]
    shouted = [" ".join(f"SHOUT{i}X{k}!!" for i in range(90)) for k in range(10)]
    lines = PROSE + "".join("\nsame line here" for _ in range(20))
    rows = quality.judged(documents([PROSE] * 80 + junk + shouted + [lines])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 80 + [False] * 20 + [True]
    assert quality.judged(documents([]).limit(0)).count() == 0
