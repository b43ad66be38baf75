"""Accuracy reports over scored pairs.

Every distribution starts from one hash aggregate that counts grades 1, 2, 3
and NULL of all five measures side by side per group key.  The counts are
additive, so coarser reports are re-aggregations of a fine one and both NULL
modes come from the same counts; rows are unfolded only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillcast.operators.scoring import MEASURES

GRADES = (1, 2, 3)
NULL_MODES = ("excluded", "kept")
MEASURE_NAMES = tuple(m[0] for m in MEASURES)

# Measure groups of an accuracy lookup: 0 all, 1 rain, 2 wind, anything else temperature.
LOOKUP_GROUPS = {
    0: MEASURE_NAMES,
    1: ("rain",),
    2: ("wind_speed", "wind_dir"),
}
LOOKUP_OTHER_GROUP = ("temp_max", "temp_min")


def _count_col(measure: str, grade: int | None) -> str:
    return f"{measure}__{'null' if grade is None else grade}"


def grade_counts(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per group key: count of each grade (1, 2, 3, NULL) for each measure."""
    aggs = []
    for measure, grade_col, _, _ in MEASURES:
        g = F.col(grade_col)
        for v in GRADES:
            aggs.append(F.count_if(g == v).alias(_count_col(measure, v)))
        aggs.append(F.count_if(g.isNull()).alias(_count_col(measure, None)))
    return scored.groupBy(*keys).agg(*aggs)


def rollup_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate grade counts to coarser keys."""
    cols = [c for c in counts.columns if "__" in c]
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])


def distribution_rows(counts: DataFrame, keys: list[str], null_modes=NULL_MODES) -> DataFrame:
    """Unfold grade counts into (null_mode, measure, grade, count, total, fraction) rows.

    'excluded' drops NULL grades before totalling; 'kept' makes NULL a grade.
    Grades that never occur give no row.
    """
    entries = []
    for measure in MEASURE_NAMES:
        graded = sum((F.col(_count_col(measure, v)) for v in GRADES), F.lit(0))
        nulls = F.col(_count_col(measure, None))
        for mode in null_modes:
            total = graded if mode == "excluded" else graded + nulls
            grades = GRADES if mode == "excluded" else (*GRADES, None)
            for v in grades:
                entries.append(
                    F.struct(
                        F.lit(mode).alias("null_mode"),
                        F.lit(measure).alias("measure"),
                        F.lit(v).cast("int").alias("grade"),
                        F.col(_count_col(measure, v)).cast("bigint").alias("count"),
                        total.cast("bigint").alias("total"),
                    )
                )
    rows = counts.select(*keys, F.inline(F.array(*entries))).where(F.col("count") > 0)
    return rows.withColumn("fraction", F.col("count") / F.col("total"))


def grade_distribution(scored: DataFrame) -> DataFrame:
    """Grade shares per horizon and measure, NULL grades excluded or kept."""
    rows = distribution_rows(grade_counts(scored, ["horizon"]), ["horizon"])
    return rows.select("horizon", "null_mode", "measure", "grade", "count", "total", "fraction")


def grade_distribution_by_lead(scored: DataFrame) -> DataFrame:
    """Grade shares per lead day and measure, in both NULL modes."""
    rows = distribution_rows(grade_counts(scored, ["lead_day"]), ["lead_day"])
    return rows.select("lead_day", "null_mode", "measure", "grade", "count", "total", "fraction")


def grade_distribution_by_locality(scored: DataFrame, lead_day: int = 1) -> DataFrame:
    """Grade shares per locality and measure for one lead day, NULL grades excluded."""
    sel = scored.where(F.col("lead_day") == lead_day)
    rows = distribution_rows(grade_counts(sel, ["locality", "lead_day"]), ["locality", "lead_day"], ("excluded",))
    return rows.select("locality", "lead_day", "measure", "grade", "count", "total", "fraction")


def grade_distribution_by_band(scored: DataFrame) -> DataFrame:
    """Grade shares per horizon, band and measure, in both NULL modes."""
    keys = ["horizon", "band"]
    rows = distribution_rows(grade_counts(scored, keys), keys)
    return rows.select(*keys, "null_mode", "measure", "grade", "count", "total", "fraction")


def grade_distribution_multi(scored: DataFrame) -> DataFrame:
    """Grade shares per horizon, locality and measure, NULL kept, totals per measure."""
    keys = ["horizon", "locality"]
    rows = distribution_rows(grade_counts(scored, keys), keys, ("kept",))
    return rows.select(*keys, "measure", "grade", "count", "total", "fraction")


def locality_report(scored: DataFrame, lead_day: int = 1) -> DataFrame:
    """The stored per-locality report for next-day forecasts: named keys, no index."""
    return grade_distribution_by_locality(scored, lead_day).drop("lead_day")


def _lookup_match(group: Column, measure: Column) -> Column:
    cond = None
    for g, names in LOOKUP_GROUPS.items():
        c = (group == g) & measure.isin(*names)
        cond = c if cond is None else cond | c
    other = ~group.isin(*LOOKUP_GROUPS.keys()) & measure.isin(*LOOKUP_OTHER_GROUP)
    return cond | other


def accuracy_lookup(requests: DataFrame, report: DataFrame) -> DataFrame:
    """Answer lookups: report rows of the request's lower-cased locality and measure group.

    An equi-join on the locality; the measure group is a residual condition.
    """
    req = requests.select("request_id", F.lower("locality").alias("key"), "measure_group")
    rep = report.alias("r")
    joined = req.join(rep, (req["key"] == F.col("r.locality")) & _lookup_match(req["measure_group"], F.col("r.measure")))
    return joined.select(
        "request_id",
        F.col("r.locality").alias("locality"),
        F.col("r.measure").alias("measure"),
        F.col("r.grade").alias("grade"),
        F.col("r.count").alias("count"),
        F.col("r.total").alias("total"),
        F.col("r.fraction").alias("fraction"),
    ).orderBy("request_id", "measure", "grade")


def daily_mean_grade(scored: DataFrame) -> DataFrame:
    """Mean grade per horizon, measure and day over all localities, bands and leads."""
    aggs = []
    entries = []
    for measure, grade_col, _, _ in MEASURES:
        aggs.append(F.avg(grade_col).alias(f"{measure}__mean"))
        aggs.append(F.count(grade_col).alias(f"{measure}__graded"))
        entries.append(
            F.struct(
                F.lit(measure).alias("measure"),
                F.col(f"{measure}__mean").alias("mean_grade"),
                F.col(f"{measure}__graded").alias("graded"),
            )
        )
    daily = scored.groupBy("horizon", "day").agg(*aggs)
    return daily.select("horizon", "day", F.inline(F.array(*entries))).select(
        "horizon", "measure", "day", "mean_grade", "graded"
    )


def daily_grade_imputed(daily: DataFrame) -> DataFrame:
    """Fill missing daily means with the group's mean of means; round halves to even."""
    w = Window.partitionBy("horizon", "measure")
    filled = F.coalesce(F.col("mean_grade"), F.avg("mean_grade").over(w))
    return daily.select("horizon", "measure", "day", F.bround(filled, 0).cast("int").alias("grade"))
