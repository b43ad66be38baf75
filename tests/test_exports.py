"""Stored outputs: CSV and partitioned exports, upserts and refreshes."""

import datetime as dt
import os

from pyspark.sql import functions as F

from skillcast.operators import reports as rp
from skillcast.operators.ordering import FORECAST_ORDER, SUMMARY_ORDER
from skillcast.operators.observations import OBSERVATION_COLUMNS, current_observations, nest_readings, flatten_readings, stored_current
from skillcast.operators.scoring import SCORED_COLUMNS, verification_scoring
from skillcast.plans import reporting
from skillcast.session import dataset_path
from skillcast.sources.tables import OBSERVATIONS, read_table


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_csv_round_trip(spark, sf001, scratch):
    scored = verification_scoring(read_table(spark, sf001, "observations"), read_table(spark, sf001, "forecasts"))
    path = os.path.join(scratch, "csv")
    reporting.export_csv(scored, path)
    back = reporting.read_scored_csv(spark, path)
    assert back.columns == list(SCORED_COLUMNS)
    assert _rows(back) == _rows(scored)
    with open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(SCORED_COLUMNS)


def test_partitioned_export_round_trip_and_rerun(spark, sf001, scratch):
    scored = verification_scoring(read_table(spark, sf001, "observations"), read_table(spark, sf001, "forecasts"))
    rows = rp.grade_distribution_by_lead(scored)
    path = os.path.join(scratch, "by_lead")
    reporting.export_by_lead(rows, path)
    reporting.export_by_lead(rows, path)
    assert os.path.isdir(os.path.join(path, "lead_day=1", "null_mode=kept", "measure=rain"))
    back = spark.read.parquet(path).select(*rows.columns)
    assert _rows(back) == _rows(rows)


def test_current_observations_idempotent(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    once = current_observations(obs)
    assert _rows(current_observations(once)) == _rows(once)
    assert once.groupBy("station_code", "ts").count().where("count > 1").count() == 0


def test_current_rule_prefers_latest_then_smallest(spark):
    # Made-up rows for one slot: two loads, and a tie at the later load.
    t = dt.datetime(2021, 5, 8, 0, 0)
    early, late = dt.datetime(2021, 5, 9), dt.datetime(2021, 5, 10)
    rows = [
        ("A", "a", t.date(), t, 1.0, 0.0, 1.0, 1.0, early),
        ("A", "a", t.date(), t, 5.0, 0.0, 1.0, 1.0, late),
        ("A", "a", t.date(), t, None, 0.0, 1.0, 1.0, late),
        ("A", "a", t.date(), t, float("nan"), 0.0, 1.0, 1.0, late),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {ty}" for c, ty in zip(OBSERVATION_COLUMNS, [
        "string", "string", "date", "timestamp_ntz", "double", "double", "double", "double", "timestamp_ntz"])))
    kept = current_observations(df).collect()
    assert len(kept) == 1 and kept[0].temp_c is None and kept[0].loaded_at == late


def test_nested_round_trip(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    flat = obs.select("station_code", "locality", "day", "ts", "temp_c", "rain_mm", "wind_ms", "wind_deg")
    back = flatten_readings(nest_readings(obs))
    assert _rows(back) == _rows(flat)


def test_written_order_is_reading_order(spark, sf001):
    rows = reporting.matching_inputs_export(spark, sf001).collect()
    reporting.matching_inputs_export(spark, sf001)
    folder = dataset_path(spark, sf001, "reports", "matching_inputs")
    for name, keys in (("summary_12h", SUMMARY_ORDER), ("forecasts_short", FORECAST_ORDER)):
        written = sorted((r for r in rows if r.dataset == name), key=lambda r: r.position)
        assert [r.position for r in written] == list(range(1, len(written) + 1))
        in_order = [tuple(r[k] for k in keys) for r in written]
        assert in_order == sorted(in_order)
        files = sorted(f for f in os.listdir(f"{folder.removeprefix('file:')}/{name}") if f.endswith(".parquet"))
        back = [tuple(r[k] for k in keys) for f in files for r in spark.read.parquet(f"{folder}/{name}/{f}").coalesce(1).collect()]
        assert back == in_order


def test_refresh_replaces_touched_days(spark, sf001, scratch):
    obs = read_table(spark, sf001, "observations")
    fc = read_table(spark, sf001, "forecasts")
    cut = obs.agg(F.max("loaded_at")).first()[0] - dt.timedelta(days=5)
    before = F.col("loaded_at") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    table, state = os.path.join(scratch, "scored"), os.path.join(scratch, "state")
    verification_scoring(obs.where(before), fc.where(before)).write.partitionBy("horizon", "day").parquet(table)
    reporting.record_cutoff(spark, state, cut)
    reporting.refresh_scored(spark, obs, fc, table, state)
    want = verification_scoring(obs, fc)
    assert _rows(reporting.read_scored_table(spark, table)) == _rows(want)
    reporting.refresh_scored(spark, obs, fc, table, state)
    assert _rows(reporting.read_scored_table(spark, table)) == _rows(want)


def test_a_stations_day_stays_together(spark):
    # Readings made up for the test.
    slots = spark.range(4 * 96).selectExpr(
        "concat('s', id % 4) AS station_code", "'alpha' AS locality", "DATE'2021-05-08' AS day",
        "TIMESTAMP_NTZ'2021-05-08 00:00:00' + make_dt_interval(0, 0, 15 * int(id div 4)) AS ts",
        "1.0D AS temp_c", "0.0D AS rain_mm", "1.0D AS wind_ms", "9.0D AS wind_deg", "TIMESTAMP_NTZ'2021-05-09 00:00:00' AS loaded_at",
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        kept = current_observations(slots).select("station_code", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(kept) == 4 * 96
    assert len({tuple(r) for r in kept}) == 4


def test_only_days_with_repeats_are_exchanged(spark):
    # Readings made up for the test.
    def row(station, minute, temp, loaded, locality="alpha", day=8):
        ts = None if minute is None else dt.datetime(2021, 5, day) + dt.timedelta(minutes=minute)
        return (station, locality, dt.date(2021, 5, day), ts, temp, 0.0, 1.0, None, dt.datetime(2021, 5, loaded))

    single = [row("a", 15 * slot, float(slot), 9) for slot in range(96)] + [row("a", 0, float("nan"), 9, day=7)]
    repeated = [
        *[row("b", 0, t, loaded, place) for t, loaded, place in ((4.0, 9, "alpha"), (5.0, 10, "beta"), (5.0, 10, "beta"))],
        *[row("c", minute, 1.0, 9) for minute in (1430, 1430, 1435)],  # two slots of one quarter hour, one of them copied
        *[row(None, 30, t, 9) for t in (None, 2.0)], *[row("d", None, t, 9) for t in (3.0, 2.0)],
    ]
    once = spark.createDataFrame(single, OBSERVATIONS)
    assert "Exchange" not in stored_current(once)._jdf.queryExecution().toString()
    assert _rows(stored_current(once)) == _rows(once)
    rows = spark.createDataFrame(single + repeated, OBSERVATIONS)
    for few in (0, 100):
        assert _rows(stored_current(rows, True, few)) == _rows(current_observations(rows, True))
