"""Byte-pair encoding by a tokenization automaton.

The automaton reads tokens: its states are the tokens last read, and an arc
leads on by every token that may follow in a correct tokenization.  It starts
with one arc for each pair of bytes.  Each merge ``a b -> c``, in order of rank,
adds a gadget: ``b`` may no longer follow ``a``; ``c`` may follow wherever ``a``
may, and goes on like ``b``.  Exactly one path then spells any word, and its
labels are the word's encoding; decoding emits the labels.

A vocabulary of 50,000 tokens makes billions of arcs, so the gadgets are kept
as flat tables and an arc is read off them when first needed, then remembered.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.llm.text import read_documents
from skillcast.llm.vocabularies import default_path, share

RARE = re.compile("[\U00010000-\U0010ffff]")


def _ranges(pattern: str, last: int) -> str:
    """The characters up to ``last`` that match, as the inside of a character class for ``re``, which splits texts faster."""
    characters = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)
    return "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in regex.finditer(pattern, characters))


@cache
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """How byte-level vocabularies split text into words before merging, for texts without characters beyond ``last``."""
    letters, numbers, blank = (_ranges(p, last) for p in (r"\p{L}+", r"\p{N}+", r"\p{White_Space}+"))
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+"
        f"| ?[^{blank}{letters}{numbers}]+|[{blank}]+(?![^{blank}])|[{blank}]+"
    )


def split_words(text: str) -> list[str]:
    """A text's words; classes without rare characters are matched several times faster."""
    if text.isascii():
        return word_pattern(0x7F).findall(text)
    return word_pattern(sys.maxunicode if RARE.search(text) else 0xFFFF).findall(text)


WORDS_KEPT = 150_000  # of those already encoded; forgetting them costs time only
WORD_BYTES_KEPT = 1 << 24  # of those words and their ids together
ARCS_KEPT = 300_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """A tokenization automaton compiled from ranked merges."""

    def __init__(self, vocabulary: dict[str, int], merges: list, special: dict[str, int]):
        symbols = byte_symbols()
        spelled = {token: bytes(symbols[c] for c in token) for token in vocabulary}
        size = max([*vocabulary.values(), *special.values()]) + 1
        self.labels = [b""] * size
        for token, i in vocabulary.items():
            self.labels[i] = spelled[token]
        for token, i in special.items():
            self.labels[i] = token.encode()
        self.special = special
        self._split = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._rank: dict[tuple[int, int], int] = {}
        self._first, self._second, self._made = [0] * size, [0] * size, [-1] * size
        self._arcs: dict[int, bool] = {}
        self._ids = {spelled[c]: vocabulary[c] for c in symbols if c in vocabulary}
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._add_gadget(rank, vocabulary[a], vocabulary[b], vocabulary[a + b])
        self._reach: dict[bytes, int] = {}  # length of the longest token by its first four bytes
        for label in self._ids:
            self._reach[label[:4]] = max(len(label), self._reach.get(label[:4], 0))
        self._words: dict[str, bytes] = {}
        self._held = 0

    def _add_gadget(self, rank: int, a: int, b: int, c: int) -> None:
        reachable = self._follows(a, b, rank)
        self._rank[a, b] = rank
        self._first[c], self._second[c], self._made[c] = a, b, rank
        if reachable:  # else no word is ever encoded with c
            self._ids[self.labels[c]] = c

    def _follows(self, left: int, right: int, before: int) -> bool:
        """Whether ``right`` may follow ``left`` once the merges ranked under ``before`` are in."""
        made = self._made
        while self._rank.get((left, right), before) >= before:
            if made[left] < 0 and made[right] < 0:
                return True
            if left == right:  # both at once: the pair is as old as its halves' border
                before = made[left]
                left, right = self._second[left], self._first[right]
            elif made[right] > made[left]:  # it follows wherever its first half did
                before = made[right] + 1
                right = self._first[right]
            else:  # it goes on like its second half
                before = made[left]
                left = self._second[left]
        return False

    def _learn_arc(self, left: int, right: int) -> bool:
        if len(self._arcs) >= ARCS_KEPT:
            self._arcs.clear()
        known = self._arcs[left << 32 | right] = self._follows(left, right, len(self._rank))
        return known

    def path(self, word: bytes) -> list[int]:
        """The labels of the one path that spells a word: longest arcs first, stepping back at dead ends."""
        ids, reach, arcs, end = self._ids.get, self._reach.get, self._arcs.get, len(word)
        tokens: list[int] = []
        dead: set[int] = set()
        at = 0
        stop = min(end, reach(word[:4], 3))
        while at < end:
            while stop > at:
                token = ids(word[at:stop])
                if token is not None and not (dead and stop in dead):
                    if not tokens:
                        break
                    known = arcs(tokens[-1] << 32 | token)
                    if known or known is None and self._learn_arc(tokens[-1], token):
                        break
                stop -= 1
            if stop > at:
                tokens.append(token)
                at, stop = stop, min(end, stop + reach(word[stop : stop + 4], 3))
            elif tokens:
                dead.add(at)
                stop = at - 1
                at -= len(self.labels[tokens.pop()])
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return tokens

    def encode_word(self, word: str) -> bytes:
        """A word's token ids as little-endian unsigned 32-bit integers."""
        packed = array("I", self.path(word.encode())).tobytes()
        self._held += len(word) + len(packed)
        if len(self._words) >= WORDS_KEPT or self._held > WORD_BYTES_KEPT:
            self._words.clear()
            self._held = len(word) + len(packed)
        self._words[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """A text's token ids, packed; special tokens in the text are encoded as such."""
        if self._split is not None and self._split.search(text):
            out, at = [], 0
            for m in self._split.finditer(text):
                out += [self._encode_plain(text[at : m.start()]), self.special[m[0]].to_bytes(4, "little")]
                at = m.end()
            return b"".join([*out, self._encode_plain(text[at:])])
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        known, encode = self._words.get, self.encode_word
        return b"".join([known(word) or encode(word) for word in split_words(text)])

    def decode(self, packed: bytes) -> str:
        """The text that packed token ids spell."""
        ids = memoryview(packed).cast("I")
        return b"".join(map(self.labels.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def compile_automaton(file: bytes) -> Automaton:
    """The automaton for a byte-level vocabulary file (its bytes)."""
    spec = json.loads(file)
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return Automaton(spec["model"]["vocab"], spec["model"]["merges"], special)


def coded(spark: SparkSession, text: Column, path: str) -> Column:
    """A text's token ids, as a binary of little-endian unsigned 32-bit integers, and the text they spell.

    Both come from one call, so a task holds one automaton.  NULL counts as the empty text.
    """
    file = share(spark, path)

    @F.pandas_udf("ids binary, text string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = compile_automaton(file.value)
        for texts in batches:
            ids = [automaton.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "text": [automaton.decode(packed) for packed in ids]})

    return code(F.coalesce(text, F.lit("")))


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every document with its token ids, ready to train on.

    ``ids`` holds them as little-endian unsigned 32-bit integers, ``n_tokens``
    says how many there are, and ``text`` is what they decode to.  A missing or
    empty text has no tokens and decodes to the empty text.
    """
    spark, path = docs.sparkSession, tokenizer or default_path()
    rows = docs.select("doc_id", "lang", "source", coded(spark, F.col("text"), path).alias("coded"))
    n_tokens = (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens")
    return rows.select("doc_id", "lang", "source", n_tokens, "coded.ids", "coded.text")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all texts, with digests of the ids and of the text they decode to."""
    return tokenized(docs, tokenizer).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_documents(spark, tables_dir))
