"""Matching names that are nearly alike, one to one.

Two names that share half their length in edits also share at least half their
characters.  So only names that share one of their rarer characters are
compared, found through an index from characters to names.  The pairs are then
assigned from the likest down; a pair that is the best left for both its names
stands, so all such pairs are settled together and few rounds are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillcast.session import cut_lineage

LEAST_LIKENESS = 0.5


def likeness(a: Column | str, b: Column | str) -> Column:
    """1 for equal names, 0 for names without a character in place: edits over the longer one's length."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))


def _characters(names: DataFrame, column: str) -> DataFrame:
    """One row for each character of each name; a character's second occurrence counts as another one."""
    letters = F.explode(F.split(column, "")).alias("letter")
    rows = names.select(column, letters).filter("letter <> ''").groupBy(column, "letter").agg(F.count("*").alias("n"))
    return rows.select(column, F.explode(F.sequence(F.lit(1), "n")).alias("nth"), "letter")


def _rarest(characters: DataFrame, frequency: DataFrame, column: str, least: float) -> DataFrame:
    """The rarer characters of each name, enough that two like names share one of them."""
    order = Window.partitionBy(column).orderBy("names", "letter", "nth")
    ranked = characters.join(frequency, ["letter", "nth"]).withColumn("place", F.row_number().over(order))
    # At least this share of the characters is common, so one of the others and the next one is among them.
    needed = F.ceil(F.length(column) * F.lit(least) - F.lit(1e-9))
    return ranked.filter(F.col("place") <= F.length(column) - needed + 1).select(column, "letter", "nth")


def like_pairs(left: DataFrame, right: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """All pairs of a ``left`` and a ``right`` name with a ``likeness`` of at least ``least``."""
    a, b = _characters(left, "left"), _characters(right, "right")
    frequency = a.select("letter", "nth").union(b.select("letter", "nth")).groupBy("letter", "nth").agg(F.count("*").alias("names"))
    a, b = _rarest(a, frequency, "left", least), _rarest(b, frequency, "right", least)
    within = F.least(F.length("left"), F.length("right")) >= least * F.greatest(F.length("left"), F.length("right"))
    pairs = a.join(b, ["letter", "nth"]).filter(within).select("left", "right").distinct()
    return pairs.withColumn("likeness", likeness("left", "right")).filter(F.col("likeness") >= least)


def assign(pairs: DataFrame) -> DataFrame:
    """Pairs taken from the likest down, then by left and right name, each name once."""
    pairs = cut_lineage(pairs.select("left", "right", "likeness"))
    standing = pairs.limit(0)
    order = F.struct((-F.col("likeness")).alias("unlike"), "left", "right")
    while not pairs.isEmpty():
        bests = [pairs.groupBy(side).agg(F.min(order).alias(f"best_{side}")) for side in ("left", "right")]
        marked = pairs.join(bests[0], "left").join(bests[1], "right")
        chosen = marked.filter((F.col("best_left") == order) & (F.col("best_right") == order)).select(*pairs.columns)
        chosen = cut_lineage(chosen)
        standing = cut_lineage(standing.unionByName(chosen))
        pairs = cut_lineage(pairs.join(chosen.select("left"), "left", "left_anti").join(chosen.select("right"), "right", "left_anti"))
    return standing


def name_suggestions(unknown: DataFrame, registered: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """For each unknown ``locality``, the registered one it probably means, and their likeness.

    Both tables have a ``locality``; missing and empty names take no part.  No
    registered name is suggested twice.
    """
    named = [
        t.select(F.lower("locality").alias(side)).filter(F.col(side) != "").distinct()
        for t, side in ((unknown, "left"), (registered, "right"))
    ]
    found = assign(like_pairs(*named, least))
    return named[0].join(found, "left", "left").select(
        F.col("left").alias("locality"), F.col("right").alias("suggestion"), "likeness"
    )
