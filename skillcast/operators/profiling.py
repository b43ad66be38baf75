"""Profiles of scored pairs: missing values, grade tallies, column summaries, levels.

All profiles are single aggregations over the scored table.  Exact quartiles
count equal values and sort the different ones (ranks from partition offsets),
so no group of values is ever gathered into one task; the approximate variant
uses mergeable ``percentile_approx`` sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillcast.operators.reports import GRADES, MEASURE_NAMES, grade_counts
from skillcast.operators.scoring import GRADE_COLUMNS
from skillcast.session import cut_lineage

HORIZONS = ("short", "extended")
OBSERVED_METRICS = ("temp_c", "rain_mm", "wind_ms", "wind_deg", "day_temp_min", "day_temp_max")
NULL_PROFILE_COLUMNS = (*GRADE_COLUMNS, *OBSERVED_METRICS)
NUMERIC_COLUMNS = (*OBSERVED_METRICS, "fc_temp_min", "fc_temp_max")
CATEGORICAL_COLUMNS = ("band", "lead_day", "fc_rain_prob", "fc_rain_class", "fc_wind_class", "fc_wind_sector")
QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))
SUMMARY_COLUMNS = ("horizon", "column", "min", "q1", "median", "mean", "q3", "max", "nulls")


def _missing(c: str, dtype: str) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if dtype in ("double", "float") else col.isNull()


def _with_all_horizons(per_horizon: DataFrame) -> DataFrame:
    """Left-join aggregated rows onto both horizons, so a horizon without rows still shows."""
    spark = per_horizon.sparkSession
    domain = spark.createDataFrame([(h,) for h in HORIZONS], "horizon string")
    return domain.join(per_horizon, "horizon", "left")


def null_profile(scored: DataFrame) -> DataFrame:
    """Per horizon and column: rows with a missing value (NaN counts) and all rows."""
    types = dict(scored.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(_missing(c, types[c])).alias(c) for c in NULL_PROFILE_COLUMNS]
    per = _with_all_horizons(scored.groupBy("horizon").agg(*aggs))
    entries = [
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("nulls"))
        for c in NULL_PROFILE_COLUMNS
    ]
    return per.select(
        "horizon", F.inline(F.array(*entries)), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    ).select("horizon", "column", "nulls", "rows")


def grade_tally(scored: DataFrame) -> DataFrame:
    """Grades 1, 2, 3 and missing side by side per horizon and measure."""
    per = _with_all_horizons(grade_counts(scored, ["horizon"]))
    entries = []
    for m in MEASURE_NAMES:
        fields = [F.lit(m).alias("measure")]
        for g in (*GRADES, None):
            name = f"grade_{'null' if g is None else g}"
            src = f"{m}__{'null' if g is None else g}"
            fields.append(F.coalesce(F.col(src), F.lit(0)).cast("bigint").alias(name))
        entries.append(F.struct(*fields))
    return per.select("horizon", F.inline(F.array(*entries)))


def _long_values(scored: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    return scored.select("horizon", F.inline(F.array(*entries)))


def _value_counts(scored: DataFrame) -> DataFrame:
    """How often each value occurs per (horizon, column), in order, with the number of the part it lies in.

    Rows are counted before the exchange, so a value that most rows hold (a dry
    day's rain of 0, say) is one row from there on.
    """
    counts = _long_values(scored).groupBy("horizon", "column", "value").agg(F.count("*").alias("n"))
    return cut_lineage(counts.orderBy("horizon", "column", "value").withColumn("part", F.spark_partition_id()))


def _moments(counts: DataFrame) -> DataFrame:
    valid = _valid_value()
    value, n = F.when(valid, F.col("value")), F.sum(F.when(valid, F.col("n")))
    return counts.groupBy("horizon", "column").agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        (F.sum(value * F.col("n")) / n).alias("mean"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("nulls"),
    )


def _valid_value() -> Column:
    return F.col("value").isNotNull() & ~F.isnan("value")


def _exact_quartiles(counts: DataFrame) -> DataFrame:
    """Exact quartiles per (horizon, column) by linear interpolation at h = 1 + (n-1)p.

    A value's ranks follow from the counts before it in its part and the totals
    of earlier parts; only the values at the needed ranks are kept.
    """
    keys = ["horizon", "column"]
    counts = counts.filter(_valid_value())
    parts = counts.groupBy("part", *keys).agg(F.sum("n").alias("size"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", *keys, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    so_far = Window.partitionBy("part", *keys).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # At most (parts x groups) rows: a bounded, small side for the join.
    ranked = (
        counts.withColumn("_so_far", F.sum("n").over(so_far))
        .join(F.broadcast(offsets), ["part", *keys])
        .select(*keys, "value", "n", (F.col("offset") + F.col("_so_far")).alias("last"))
    )
    targets = []
    for name, p in QUARTILES:
        h = F.lit(1.0) + (F.col("size") - 1) * F.lit(p)
        for rank, share in ((F.floor(h), 1 - (h - F.floor(h))), (F.floor(h) + 1, h - F.floor(h))):
            targets.append(F.struct(F.lit(name).alias("q"), rank.alias("rank"), share.alias("share")))
    wanted = parts.groupBy(*keys).agg(F.sum("size").alias("size")).select(*keys, F.inline(F.array(*targets)))
    at_rank = F.col("rank").between(F.col("last") - F.col("n") + 1, F.col("last"))
    found = ranked.join(F.broadcast(wanted.filter("share > 0")), keys).filter(at_rank)
    ends = {name: F.when(F.col("q") == name, F.struct("rank", "value", "share")) for name, _ in QUARTILES}
    pairs = found.groupBy(*keys).agg(*(F.struct(F.min(e).alias("a"), F.max(e).alias("b")).alias(q) for q, e in ends.items()))
    between = lambda q: F.col(q)["a"]["value"] + (1 - F.col(q)["a"]["share"]) * (
        F.col(q)["b"]["value"] - F.col(q)["a"]["value"]
    )
    return pairs.select(*keys, *(between(name).alias(name) for name, _ in QUARTILES))


def column_summary(scored: DataFrame) -> DataFrame:
    """Exact min, quartiles, mean, max and missing count of the numeric scored columns."""
    counts = _value_counts(scored)
    return _moments(counts).join(_exact_quartiles(counts), ["horizon", "column"], "left").select(*SUMMARY_COLUMNS)


def column_summary_approx(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact extremes, means and missing counts; quartiles from mergeable sketches.

    With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    long = _long_values(scored)
    v = F.col("value")
    valid = v.isNotNull() & ~F.isnan(v)
    probs = F.array(*[F.lit(p) for _, p in QUARTILES])
    out = long.groupBy("horizon", "column").agg(
        F.min(F.when(valid, v)).alias("min"),
        F.max(F.when(valid, v)).alias("max"),
        F.avg(F.when(valid, v)).alias("mean"),
        F.count_if(~valid).alias("nulls"),
        F.percentile_approx(F.when(valid, v), probs, accuracy).alias("qs"),
    )
    return out.select(
        "horizon",
        "column",
        "min",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        "mean",
        F.col("qs")[2].alias("q3"),
        "max",
        F.col("nulls").cast("bigint").alias("nulls"),
    )


SKETCH_SIZE = 400  # ranks are then off by under 1 % of the rows, however many sketches are merged


def daily_column_sketches(scored: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per horizon, column and day what a summary of any range of days needs: a few numbers and a quantile sketch."""
    value = F.when(_valid_value(), F.col("value"))
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in NUMERIC_COLUMNS]
    return scored.select("horizon", "day", F.inline(F.array(*entries))).groupBy("horizon", "column", "day").agg(
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.sum(value).alias("sum"),
        F.count(value).alias("values"),
        F.count_if(~_valid_value()).alias("nulls"),
        F.kll_sketch_agg_double(value, size).alias("sketch"),
    )


def merged_summary(daily: DataFrame, *keys: str) -> DataFrame:
    """Summaries of the numeric columns over all days of each key, from their daily sketches alone."""
    merged = daily.groupBy(*keys, "horizon", "column").agg(
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.try_divide(F.sum("sum"), F.sum("values")).alias("mean"),
        F.sum("nulls").alias("nulls"),
        F.sum("values").alias("values"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    at = lambda share: F.when(F.col("values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(share)))
    return merged.withColumns({name: at(share) for name, share in QUARTILES}).select(*keys, *SUMMARY_COLUMNS)


def category_levels(scored: DataFrame) -> DataFrame:
    """Levels of the categorical scored columns with their row counts; NULL is a level."""
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in CATEGORICAL_COLUMNS]
    long = scored.select("horizon", F.inline(F.array(*entries)))
    return long.groupBy("horizon", "column", "level").agg(F.count(F.lit(1)).alias("rows"))
