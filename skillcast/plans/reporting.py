"""Report jobs: profiles, the report suite, exports and the incremental refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillcast.operators import profiling as pf
from skillcast.operators import reports as rp
from skillcast.operators import scoring as sc
from skillcast.operators.ordering import FORECAST_ORDER, SUMMARY_ORDER
from skillcast.operators.summaries import SUMMARY_COLUMNS, band_summaries
from skillcast.plans.verification import (
    forecasts_by_horizon,
    read_back,
    scored_pairs,
    write_table,
)
from skillcast.session import cut_lineage, dataset_path
from skillcast.sources.partitions import batch_days, on_days
from skillcast.sources.tables import read_table

SUITE_COLUMNS = ("report", "horizon", "lead_day", "locality", "null_mode", "measure", "grade", "count", "total", "fraction")
BY_LEAD_COLUMNS = ("lead_day", "null_mode", "measure", "grade", "count", "total", "fraction")


# ---- profiles ----------------------------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values of grades and observed metrics per horizon."""
    return pf.null_profile(scored_pairs(spark, tables_dir))


def grade_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades 1, 2, 3 and missing side by side per horizon and measure."""
    return pf.grade_tally(scored_pairs(spark, tables_dir))


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact min, quartiles, mean and max of numeric scored columns per horizon."""
    return pf.column_summary(scored_pairs(spark, tables_dir))


def column_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles with exact extremes and means per horizon."""
    return pf.column_summary_approx(scored_pairs(spark, tables_dir))


def column_summary_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summaries of numeric scored columns, merged from stored daily sketches.

    Any other range of days can be summarised from the same table without reading scored pairs.
    """
    path = dataset_path(spark, tables_dir, "tables", "column_sketches")
    write_table(pf.daily_column_sketches(scored_pairs(spark, tables_dir)), path)
    return pf.merged_summary(spark.read.parquet(path).withColumn("month", F.trunc("day", "month")), "month")


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levels of the categorical scored columns with their row counts."""
    return pf.category_levels(scored_pairs(spark, tables_dir))


# ---- report suite ----------------------------------------------------------------------

def report_suite(scored: DataFrame) -> DataFrame:
    """Overall, by-lead and by-locality shares as one long table.

    One aggregate at the finest grain (horizon, lead day, locality) feeds all
    three reports; they are re-aggregations of its small output.
    """
    fine = cut_lineage(rp.grade_counts(scored, ["horizon", "lead_day", "locality"]))
    overall = rp.distribution_rows(rp.rollup_counts(fine, ["horizon"]), ["horizon"]).select(
        F.lit("overall").alias("report"),
        "horizon",
        F.lit(None).cast("int").alias("lead_day"),
        F.lit(None).cast("string").alias("locality"),
        "null_mode", "measure", "grade", "count", "total", "fraction",
    )
    by_lead = rp.distribution_rows(rp.rollup_counts(fine, ["horizon", "lead_day"]), ["horizon", "lead_day"]).select(
        F.lit("by_lead").alias("report"),
        "horizon",
        "lead_day",
        F.lit(None).cast("string").alias("locality"),
        "null_mode", "measure", "grade", "count", "total", "fraction",
    )
    next_day = fine.where((F.col("lead_day") == 1) & (F.col("horizon") == "short"))
    by_locality = rp.distribution_rows(
        rp.rollup_counts(next_day, ["locality"]), ["locality"], ("excluded",)
    ).select(
        F.lit("by_locality").alias("report"),
        F.lit("short").alias("horizon"),
        F.lit(1).alias("lead_day"),
        "locality",
        "null_mode", "measure", "grade", "count", "total", "fraction",
    )
    return overall.unionByName(by_lead).unionByName(by_locality)


def accuracy_report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score once, store the scored table, then write the report and daily-mean tables."""
    scored_path = dataset_path(spark, tables_dir, "tables", "scored_for_reports")
    return store_reports(spark, scored_pairs(spark, tables_dir), scored_path, dataset_path(spark, tables_dir, "reports"))


def store_reports(spark: SparkSession, pairs: DataFrame, scored_path: str, reports_path: str) -> DataFrame:
    """Store scored pairs, then the reports on them; returns the report suite."""
    write_table(pairs, scored_path, ["horizon", "day"], cluster=True)
    scored = read_back(spark, scored_path, list(sc.SCORED_COLUMNS))
    report_path = f"{reports_path}/accuracy"
    write_table(report_suite(scored), report_path)
    write_table(rp.daily_mean_grade(scored), f"{reports_path}/daily_mean_grade")
    return read_back(spark, report_path, list(SUITE_COLUMNS))


# ---- ordered tables ----------------------------------------------------------------------

def write_in_order(rows: DataFrame, keys: tuple[str, ...], path: str) -> DataFrame:
    """Write ``rows`` sorted by ``keys`` across files; returns the keys with each row's ``position``, from 1.

    Tasks sort ranges of about equal size.  A row's position is its place within
    its range plus the sizes of the ranges before.
    """
    place = F.monotonically_increasing_id()  # range number in the upper bits, place in the lower 33
    ordered = cut_lineage(rows.orderBy(*keys).withColumn("_place", place))
    ordered.drop("_place").write.mode("overwrite").parquet(path)
    in_range = F.shiftright("_place", 33)
    sizes = ordered.groupBy(in_range.alias("_range")).agg(F.count("*").alias("_size"))  # one row a range
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    starts = sizes.select("_range", before.alias("_before"))
    numbered = ordered.withColumn("_range", in_range).join(F.broadcast(starts), "_range")
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.select((F.col("_before") + within + 1).alias("position"), *keys)


def matching_inputs_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both sides of the matching, summaries and forecasts per horizon, in reading order."""
    path = dataset_path(spark, tables_dir, "reports", "matching_inputs")
    # Sorting reads its input more than once, so each side is worked out and stored first.
    inputs = dataset_path(spark, tables_dir, "tables", "matching_inputs")
    sides = {"summaries": band_summaries(read_table(spark, tables_dir, "observations")), "forecasts": forecasts_by_horizon(spark, tables_dir)}
    for name, rows in sides.items():
        write_table(rows, f"{inputs}/{name}")
    summaries, forecasts = (read_back(spark, f"{inputs}/{name}", rows.columns) for name, rows in sides.items())
    tables = {
        "summary_6h": (summaries.where("horizon = 'short'").select(*SUMMARY_COLUMNS), SUMMARY_ORDER),
        "summary_12h": (summaries.where("horizon = 'extended'").select(*SUMMARY_COLUMNS), SUMMARY_ORDER),
        "forecasts_short": (forecasts.where("horizon = 'short'"), FORECAST_ORDER),
        "forecasts_extended": (forecasts.where("horizon = 'extended'"), FORECAST_ORDER),
    }
    written = []
    for name, (rows, keys) in tables.items():
        found = write_in_order(rows, keys, f"{path}/{name}")
        lead = F.col("lead_day") if "lead_day" in keys else F.lit(None).cast("int")
        written.append(found.select(F.lit(name).alias("dataset"), "position", "locality", "day", lead.alias("lead_day"), "band"))
    return reduce(DataFrame.unionByName, written)


# ---- exports ------------------------------------------------------------------------------

def export_by_lead(rows: DataFrame, path: str) -> None:
    """Write by-lead shares as folders keyed by lead day, null mode and measure."""
    rows.write.mode("overwrite").partitionBy("lead_day", "null_mode", "measure").parquet(path)


def report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the by-lead report by key folders and return it as read back."""
    path = dataset_path(spark, tables_dir, "reports", "by_lead")
    export_by_lead(rp.grade_distribution_by_lead(scored_pairs(spark, tables_dir)), path)
    back = spark.read.parquet(path)
    return back.select(F.col("lead_day").cast("int").alias("lead_day"), *BY_LEAD_COLUMNS[1:])


def scored_schema_ddl() -> str:
    """DDL schema of the scored table, for typed CSV reads."""
    types = {
        "horizon": "STRING", "locality": "STRING", "day": "DATE", "band": "STRING",
        "temp_c": "DOUBLE", "rain_mm": "DOUBLE", "wind_ms": "DOUBLE", "wind_deg": "DOUBLE",
        "day_temp_min": "DOUBLE", "day_temp_max": "DOUBLE",
    }
    return ", ".join(f"{c} {types.get(c, 'INT')}" for c in sc.SCORED_COLUMNS)


def export_csv(scored: DataFrame, path: str) -> None:
    """Write scored pairs as CSV with a header; NULL is an empty field."""
    scored.select(*sc.SCORED_COLUMNS).write.mode("overwrite").option("header", True).csv(path)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported scored CSV files with their types."""
    return spark.read.schema(scored_schema_ddl()).option("header", True).csv(path)


def scored_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export scored pairs as CSV with a header and return them as read back."""
    path = dataset_path(spark, tables_dir, "exports", "scored_csv")
    export_csv(scored_pairs(spark, tables_dir), path)
    return read_scored_csv(spark, path)


def publish_scored(scored: DataFrame, report: DataFrame, url: str, properties: dict, tables: dict | None = None) -> None:
    """Replace the short, extended and locality-report tables in a relational database.

    ``url`` and ``properties`` (user, password, driver...) come from the
    caller.  Each table is overwritten with named columns and no index.
    """
    tables = tables or {"short": "scored_short", "extended": "scored_extended", "report": "locality_report"}
    cols = [c for c in sc.SCORED_COLUMNS if c != "horizon"]
    for horizon in ("short", "extended"):
        part = scored.where(F.col("horizon") == horizon).select(*cols)
        part.write.mode("overwrite").option("truncate", False).jdbc(url, tables[horizon], properties=properties)
    report.write.mode("overwrite").jdbc(url, tables["report"], properties=properties)


# ---- incremental refresh ------------------------------------------------------------------

def touched_days(observations: DataFrame, forecasts: DataFrame, cutoff) -> DataFrame:
    """Days that rows loaded at or after ``cutoff`` belong to."""
    o = observations.where(F.col("loaded_at") >= cutoff).select("day")
    f = forecasts.where(F.col("loaded_at") >= cutoff).select("day")
    return o.unionByName(f).distinct()


def refresh_scored(spark: SparkSession, observations: DataFrame, forecasts: DataFrame, table: str, state: str) -> None:
    """Rescore the days touched since the recorded cut-off and replace only those.

    ``state`` holds the cut-off as a one-row table; after the refresh it holds
    one microsecond past the greatest load instant seen, so the next run picks
    up exactly the rows loaded later.  The touched days are few (bounded by
    the calendar), so they become literal day filters that prune partitioned
    inputs at planning time.
    """
    cutoff = _ntz(spark.read.parquet(state).first()["cutoff"])
    days = batch_days(touched_days(observations, forecasts, cutoff))
    obs = on_days(observations, days)
    fc = on_days(forecasts, days)
    rescored = sc.verification_scoring(obs, fc).hint("rebalance", "horizon", "day")
    (
        rescored.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("horizon", "day")
        .parquet(table)
    )
    latest = observations.select(F.max("loaded_at").alias("m")).unionByName(forecasts.select(F.max("loaded_at").alias("m")))
    new_cut = latest.select((F.max("m") + F.expr("INTERVAL 1 MICROSECOND")).alias("cutoff"))
    new_cut = new_cut.select(F.greatest("cutoff", cutoff).alias("cutoff"))
    new_cut.write.mode("overwrite").parquet(state)


def _ntz(instant):
    """A wall-clock instant as a TIMESTAMP_NTZ literal, independent of the session zone."""
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def record_cutoff(spark: SparkSession, state: str, cutoff) -> None:
    """Store ``cutoff`` (a naive datetime) as the refresh state."""
    spark.range(1).select(_ntz(cutoff).alias("cutoff")).write.mode("overwrite").parquet(state)


def read_scored_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the stored scored table in its column order."""
    return read_back(spark, table, list(sc.SCORED_COLUMNS))
