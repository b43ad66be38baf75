"""Document quality by weak supervision.

Each rule looks at traits of a text and votes for good or for poor, or abstains.
Expectation-maximisation over the counts of vote patterns estimates how often
each rule is right, and a document stays unless the votes make it more likely
poor than good.  One broken rule of thumb so doesn't condemn a text that others
vouch for, and no labels are needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillcast.llm.text import SPACE_CHARACTERS, let, read_documents, whole_text, words
from skillcast.session import cut_lineage

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 0.5
GOOD, POOR, ABSTAIN = 1, 0, -1


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(w: Column, window: int = 3) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more."""
    runs = F.slice(
        F.transform(w, lambda first, i: F.xxhash64(first, *(F.get(w, i + j) for j in range(1, window)))),
        1,
        F.greatest(F.size(w) - (window - 1), F.lit(0)),
    )

    def covered(at: Column) -> Column:
        own = F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def positions(in_order: Column) -> Column:
        def repeated(run: Column, i: Column) -> Column:
            near = [F.get(in_order, i + step)["run"] == run["run"] for step in (-1, 1)]
            return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

        return F.sort_array(F.transform(F.filter(in_order, repeated), lambda run: run["at"]))

    def count(r: Column) -> Column:
        in_order = F.sort_array(F.transform(r, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
            let(let(in_order, positions), covered)
        )

    return let(runs, count).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: _without(line, SPACE_CHARACTERS) != "")
    return let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long")


def traits(docs: DataFrame) -> DataFrame:
    """The measured traits of each text, by ``doc_id``; a missing text has no words."""
    text = F.col("text")
    return docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id",
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("r"))).alias("w"),
        F.length(_without(text, SPACE_CHARACTERS)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        (F.length(text) - F.length(_without(text, "\n"))).alias("_breaks"),
        (F.length(text) - F.length(_without(text, "!?"))).alias("_shouts"),
        (F.length(text) - F.length(_without(text, ".,;"))).alias("_stops"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("_capitals"),
    ).select("*", F.col("w.n").alias("n_words"), F.col("w.r").alias("n_repeat_words")).drop("w")


def rules() -> dict[str, tuple[Column, float]]:
    """Each rule's vote, from the traits of a text, and how often it is believed right at first."""
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, repeated = F.col("n_symbols") / chars, F.col("n_repeat_words") / n
    prose = (
        (F.col("_stops") / n).between(0.03, 0.5)
        & (F.col("word_chars") / n).between(2.5, 14)
        & (symbols < 0.03)
        & (repeated < 0.3)
    )
    lines = F.col("n_dup_lines") / (F.col("_breaks") + 1)
    poor = lambda found: F.when(found, POOR).otherwise(ABSTAIN)
    return {
        "reads like prose": (F.when(prose, GOOD).otherwise(ABSTAIN), 0.85),
        "many symbols": (poor(symbols >= 0.05), 0.95),
        "many repeated words": (poor(repeated >= 0.3), 0.9),
        "many repeated lines": (poor(lines >= 0.5), 0.7),
        "mostly capitals": (poor(F.col("_capitals") / chars >= 0.4), 0.8),
        "many exclamations": (poor(F.col("_shouts") / n >= 0.5), 0.85),
    }


def learn(
    patterns: list[tuple[tuple[int, ...], int]], believed: list[float], rounds: int = 50
) -> list[float]:
    """How often each rule is right, by expectation-maximisation over vote patterns and their counts.

    Both classes count as equally likely before any vote, so a rule's weight
    comes from where it agrees with others and where it stands against them.
    The first belief keeps a tenth of the say.
    """
    right = list(believed)
    for _ in range(rounds):
        agreed, cast = [0.0] * len(right), [0] * len(right)
        for votes, n in patterns:
            odds = sum((1 if v == GOOD else -1) * _weight(a) for v, a in zip(votes, right, strict=True) if v != ABSTAIN)
            good = 1 / (1 + math.exp(-odds))
            for r, v in enumerate(votes):
                if v != ABSTAIN:
                    cast[r] += n
                    agreed[r] += n * (good if v == GOOD else 1 - good)
        right = [
            min(0.99, max(0.55, 0.9 * a / c + 0.1 * b)) if c else b
            for a, c, b in zip(agreed, cast, believed, strict=True)
        ]
    return right


def _weight(right: float) -> float:
    return math.log(right / (1 - right))


def judged(docs: DataFrame) -> DataFrame:
    """Traits, the probability of good quality and the verdict for each document.

    ``kept`` is false for texts with fewer than 50 words or with over half of
    their words in repeated runs, whatever the votes.  The estimate reads one
    row for each pattern of votes, of which there are at most three to the power
    of the number of rules.
    """
    votes, believed = zip(*rules().values(), strict=True)
    measured = cut_lineage(traits(docs))
    counts = measured.groupBy(F.array(*votes).alias("v")).count().orderBy("v").collect()
    right = learn([(tuple(r["v"]), r["count"]) for r in counts], list(believed))
    odds = F.lit(0.0)
    for vote, share in zip(votes, right, strict=True):
        odds += F.when(vote == GOOD, _weight(share)).when(vote == POOR, -_weight(share)).otherwise(0.0)
    failed = (F.col("n_words") < FEWEST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("good", 1 / (1 + F.exp(-odds))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("good") >= 0.5)).alias("kept"),
        "good",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return judged(read_documents(spark, tables_dir))
