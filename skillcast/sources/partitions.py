"""Day partitions: the unit that incremental jobs rewrite."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillcast.session import cut_lineage


@dataclass(frozen=True)
class Days:
    """The calendar days that some rows touch, with their bounds; false when there are none."""

    rows: DataFrame
    first: date | None
    last: date | None
    undated: bool

    def __bool__(self) -> bool:
        return self.first is not None or self.undated


def batch_days(rows: DataFrame) -> Days:
    """The days that ``rows`` touch; a missing day counts as one of them."""
    days = cut_lineage(rows.select(F.col("day").alias("touched")).distinct())
    undated = F.coalesce(F.bool_or(F.col("touched").isNull()), F.lit(False))
    return Days(days, *days.agg(F.min("touched"), F.max("touched"), undated).first())


def on_days(stored: DataFrame, days: Days) -> DataFrame:
    """Rows of the given days only.

    The bounds are literals, so day partitions outside them are pruned at
    planning time; the days themselves are matched by a join.  There are few of
    them however many rows are stored, so every task gets them and the stored
    rows stay where they are read.
    """
    within = F.col("day").between(F.lit(days.first), F.lit(days.last)) if days.first else F.lit(False)
    if days.undated:
        within = F.coalesce(within, F.lit(True))
    return stored.where(within).join(F.broadcast(days.rows), F.col("day").eqNullSafe(F.col("touched")), "left_semi")
