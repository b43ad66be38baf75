"""Language identification by a linear-chain conditional random field.

Every word of a text gets a probability for each language.  What speaks for a
language are a word's affixes and inner n-grams (hashed runs of two to four
bytes, with the word's borders as spaces) and the word itself; learned
transitions say how rarely a text switches.  Forward-backward combines both, so
a text that mixes languages is labelled word by word, and the text's language
is the one that most of its words are expected to have.

A chain is a product of small matrices.  The words of a whole batch are laid
out in rows; all rows advance together, first to find what each does to any
state it may start in, then with the right state.  So one text of a million
words takes no more steps than a million short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.llm.text import read_documents

TEXTS_PER_LANGUAGE = 500  # expected number that are learned from, at most
FEATURE_BITS = 17
PASSES = 3
STEP = 0.1
PENALTY = 0.01
CALL_BYTES = 1 << 21
PIECE_BYTES = 1 << 17  # fits into a core's cache with its features
LEAST = 30.0  # no label is less likely than this, as a logarithm, at any step
RESCALED = 8  # steps after which numbers are brought back into range
UNKNOWN = "und"

_SPACE = 32
# Whatever is ASCII but no letter separates words.
_SEPARATE = bytes(b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)).lower()


def _hashed(keys: np.ndarray, kind: int) -> np.ndarray:
    """Feature numbers of 64-bit keys; 0 is kept for no feature."""
    mixed = (keys.astype(np.uint64) + np.uint64(kind << 40)) * np.uint64(0x9E3779B97F4A7C15)
    return np.maximum(mixed >> np.uint64(64 - FEATURE_BITS), np.uint64(1)).astype(np.int64)


def word_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of separated words: where each starts, the features at each byte, and each word's own feature.

    ``text`` begins and ends with a space.  The features at a byte belong to
    the word that the byte, or the next one after a space, lies in.
    """
    at = np.frombuffer(text, np.uint8)
    blank = at == _SPACE
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    grams = np.zeros((3, len(at)), dtype=np.int64)
    wide = at.astype(np.uint64)
    key, inside = wide.copy(), np.ones(len(at), dtype=bool)
    for n in (2, 3, 4):
        key = key[:-1] << np.uint64(8) | wide[n - 1 :]
        if n > 2:  # nothing but the ends may be a space
            inside = inside[:-1] & ~blank[n - 2 : len(at) - 1]
            valid = inside
        else:
            inside = inside[:-1]
            valid = ~(blank[:-1] & blank[1:])
        grams[n - 2, : len(key)] = np.where(valid, _hashed(key, n), 0)
    if not len(starts):
        return starts, grams, starts
    offset = np.arange(len(at)) - np.repeat(np.append(0, starts), np.diff(np.append(0, starts), append=len(at)))
    powers = np.multiply.accumulate(np.full(int(offset.max()) + 1, 0x100000001B3, np.uint64))
    spelled = np.add.reduceat(np.where(blank, np.uint64(0), wide * powers[offset]), starts)
    return starts, grams, _hashed(spelled ^ (spelled >> np.uint64(23)), 5)


def _chain(emitted: np.ndarray, fresh: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The state after every step, up to a factor: ``state @ moves * emitted``, begun anew where ``fresh``."""
    n, k = emitted.shape
    width = max(1, int(n**0.5))
    rows = -(-n // width)
    padded, begins = np.ones((rows * width, k)), np.zeros(rows * width, dtype=bool)
    padded[:n], begins[:n] = emitted, fresh
    padded = np.ascontiguousarray(padded.reshape(rows, width, k).transpose(1, 0, 2))
    begins = [np.flatnonzero(step) for step in begins.reshape(rows, width).T]

    effect = np.broadcast_to(np.eye(k), (rows, k, k)).copy()
    for step in range(width):
        onward = (effect.reshape(-1, k) @ moves).reshape(rows, k, k)
        if len(new := begins[step]):
            onward[new] = effect[new].sum(axis=2, keepdims=True)
        effect = np.multiply(onward, padded[step][:, None, :], out=onward)
        if step % RESCALED == 0:
            effect /= effect.max(axis=(1, 2), keepdims=True)
    state, entering = np.ones(k), np.empty((rows, k))
    for row in range(rows):
        entering[row] = state
        state = state @ effect[row]
        state /= state.max()

    states = np.empty_like(padded)
    for step in range(width):
        onward = entering @ moves
        onward[begins[step]] = 1.0
        entering = np.multiply(onward, padded[step], out=states[step])
        if step % RESCALED == 0:
            entering /= entering.max(axis=1, keepdims=True)
    return states.transpose(1, 0, 2).reshape(-1, k)[:n]


def forward_backward(
    scores: np.ndarray, fresh: np.ndarray, transitions: np.ndarray, count_moves: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and on demand the expected number of moves between labels.

    ``fresh`` marks the first word of each text; ``scores`` and ``transitions`` are logarithms.
    """
    emitted = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -LEAST))
    moves = np.exp(np.clip(transitions - transitions.max(), -LEAST, 0.0))
    last = np.append(fresh[1:], True)
    ahead = _chain(emitted, fresh, moves)
    behind = _chain(emitted[::-1], last[::-1], moves.T)[::-1]  # includes the word's own score
    labels = ahead * behind / emitted
    labels /= labels.sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    if count_moves:
        inner = np.flatnonzero(~fresh[1:])
        pairs = ahead[inner][:, :, None] * moves * behind[inner + 1][:, None, :]
        expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return labels, expected


@dataclass
class Model:
    """Learned weights: a row for each feature, a column for each language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, text: bytes) -> np.ndarray:
        """What the features of each word say for each language."""
        starts, grams, own = word_features(text)
        if not len(starts):
            return np.zeros((0, len(self.languages)))
        scores = sum(self.weights.take(g, axis=0) for g in grams)
        return np.add.reduceat(scores, starts - 1, axis=0) + self.weights.take(own, axis=0)


def _pieces(text: bytes) -> Iterator[bytes]:
    """Separated words in pieces of bounded size, cut between words."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield b" " + text[at:end] + b" "
        at = end


def _train(texts: Iterator[tuple[bytes, int]], languages: list[str]) -> Model:
    """Fit by stochastic gradient steps with per-weight rates (AdaGrad).

    Texts follow each other in one chain, so that switches between languages
    are seen as well.
    """
    k = len(languages)
    size = 1 << FEATURE_BITS
    model = Model(languages, np.zeros((size, k), np.float32), np.zeros((k, k)))
    seen, seen_moves = np.ones((size, k), np.float32), np.ones((k, k))
    batches, waiting, held = [], [], 0
    for text, label in texts:
        for piece in _pieces(text.translate(_SEPARATE)):
            waiting.append((piece, label))
            held += len(piece)
            if held >= PIECE_BYTES:
                batches.append(waiting)
                waiting, held = [], 0
    if waiting:
        batches.append(waiting)
    for _ in range(PASSES):
        for batch in batches:
            text = b"".join(piece for piece, _ in batch)
            starts, grams, own = word_features(text)
            if not len(starts):
                continue
            ends = np.cumsum([len(piece) for piece, _ in batch])
            truth = np.array([label for _, label in batch])[np.searchsorted(ends, starts, side="right")]
            fresh = np.zeros(len(starts), dtype=bool)
            fresh[0] = True
            labels, expected = forward_backward(model.word_scores(text), fresh, model.transitions, True)
            wrong = -labels
            wrong[np.arange(len(truth)), truth] += 1.0
            word = np.repeat(np.arange(len(starts)), np.diff(starts - 1, append=len(text)))
            at = np.concatenate([*(g[starts[0] - 1 :] for g in grams), own])
            owner = np.concatenate([word, word, word, np.arange(len(starts))])
            slope = np.stack([np.bincount(at, wrong[owner, i], size) for i in range(k)], axis=1)
            slope = slope.astype(np.float32) - PENALTY * model.weights
            slope[0] = 0.0
            seen += slope * slope
            model.weights += STEP * slope / np.sqrt(seen)
            moved = np.zeros((k, k))
            np.add.at(moved, (truth[:-1], truth[1:]), 1.0)
            slope = moved - expected - PENALTY * model.transitions
            seen_moves += slope * slope
            model.transitions += STEP * slope / np.sqrt(seen_moves)
    return model


def fit(docs: DataFrame, most: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from documents with ``text`` and ``lang``.

    About ``most`` texts of each language are used, chosen by a hash of their
    id, so one task can hold and train on them; a rarer language gives all its
    texts.  Texts without text or language teach nothing.
    """
    known = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = dict(known.groupBy("lang").count().collect())  # one row a language
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((1, 0)), np.zeros((0, 0)))
    share = F.element_at(
        F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, most / sizes[lang]))]), F.col("lang")
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit("learn")), F.lit(1 << 30)) / float(1 << 30)
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    chosen = known.filter(draw < share).select(
        F.lower("text").cast("binary").alias("text"), number.alias("label"), F.xxhash64("doc_id", F.lit("order")).alias("place"), F.lit(0).alias("sample")
    )

    def train(sample: pd.DataFrame) -> pd.DataFrame:
        rows = sample.sort_values(["place", "text"])
        model = _train(zip(rows["text"], rows["label"], strict=True), languages)
        return pd.DataFrame({"weights": [model.weights.tobytes()], "transitions": [model.transitions.tobytes()]})

    # One group, of bounded size: every task picks its part of the sample, and one trains.
    fitted = chosen.groupBy("sample").applyInPandas(train, "weights binary, transitions binary").first()
    if fitted is None:
        return Model([], np.zeros((1, 0)), np.zeros((0, 0)))
    weights, transitions = fitted
    k = len(languages)
    return Model(
        languages, np.frombuffer(weights, np.float32).reshape(-1, k), np.frombuffer(transitions, np.float64).reshape(k, k)
    )


def label_shares(texts: list[bytes], model: Model) -> np.ndarray:
    """For each text, the expected share of its words in each language; zeros without words."""
    scores = [model.word_scores(piece) for piece in _pieces(b" ".join(texts))]
    counts = np.array([len(text.split()) for text in texts], dtype=np.int64)
    shares = np.zeros((len(texts), len(model.languages)))
    if counts.sum():
        used = np.flatnonzero(counts)
        starts = np.cumsum(counts[used]) - counts[used]
        fresh = np.zeros(counts.sum(), dtype=bool)
        fresh[starts] = True
        labels, _ = forward_backward(np.concatenate(scores), fresh, model.transitions)
        shares[used] = np.add.reduceat(labels, starts, axis=0) / counts[used, None]
    return shares


def with_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``lang_share``, the expected share of words in that language.

    Texts that are missing or have no letter are ``und`` with a share of 0, and
    so are all texts if nothing was learned.  Columns of these names are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_share": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights a language

    @F.pandas_udf("lang string, share double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for texts in batches:
            shares, waiting, held = [], [], 0
            for text in texts:
                waiting.append(text.translate(_SEPARATE))
                held += len(text)
                if held >= CALL_BYTES:
                    shares.append(label_shares(waiting, model))
                    waiting, held = [], 0
            shares = np.concatenate([*shares, label_shares(waiting, model)])
            yield pd.DataFrame({"lang": names[shares.argmax(axis=1)], "share": np.clip(shares.max(axis=1), 0.0, 1.0)})

    found = predict(F.lower(F.coalesce("text", F.lit(""))).cast("binary"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumns(
        {
            "lang_pred": F.when(lettered, found["lang"]).otherwise(UNKNOWN),
            "lang_share": F.when(lettered, found["share"]).otherwise(0.0),
        }
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from those outside the held-out quarter."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit(docs.filter(~held_out))
    rows = with_language(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_share").alias("score"))
