"""Incremental jobs end equal to the batch jobs, across several batches and restarts."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from skillcast.operators.observations import current_observations
from skillcast.operators.reports import grade_distribution_by_lead
from skillcast.operators.scoring import verification_scoring
from skillcast.operators.summaries import band_summary_6h
from skillcast.sources import bulletins as bl
from skillcast.sources import registry as rg
from skillcast.sources.stores import append_bulletins
from skillcast.sources.tables import OBSERVATIONS, read_table
from skillcast.streaming import ingest as si
from skillcast.streaming import summaries as ss


def _land(df, folder, parts, column):
    """Split a table into ``parts`` files by a column's rank, as successive landings."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _landing(scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    return landing


def _move_in(paths, landing):
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, os.path.basename(p) + "-" + f))


def test_replayed_batch_adds_nothing(spark, sf001, scratch):
    docs = read_table(spark, sf001, "bulletin_docs")
    stations = rg.station_dimension(read_table(spark, sf001, "registry_docs"))
    parts = _land(docs, os.path.join(scratch, "staged"), 3, "fetched_at")
    landing = _landing(scratch)
    _move_in(parts, landing)
    table = os.path.join(scratch, "fc")
    si.ingest_forecasts_incrementally(spark, landing, stations, table, os.path.join(scratch, "cp1"), 1)
    # A second query with a fresh checkpoint replays every file into the same table.
    si.ingest_forecasts_incrementally(spark, landing, stations, table, os.path.join(scratch, "cp2"), 1)
    want = bl.forecast_rows(docs, stations)
    got = spark.read.parquet(table).select(*want.columns)
    assert _rows(got) == _rows(want)


def test_rows_left_out_by_an_interrupted_append_are_added(spark, sf001, scratch):
    docs = read_table(spark, sf001, "bulletin_docs")
    localities = rg.station_dimension(read_table(spark, sf001, "registry_docs")).select("locality").distinct()
    whole = bl.forecast_rows(docs, localities, with_doc_id=True)
    table = os.path.join(scratch, "fc")
    # Some rows of every document are there, as if only part of the files had been moved in.
    whole.where("band in ('00-06', '12-24')").write.partitionBy("day").parquet(table)
    append_bulletins(spark, docs, localities, table)
    append_bulletins(spark, docs, localities, table)
    assert _rows(spark.read.parquet(table).select(*whole.columns)) == _rows(whole)


def test_band_summaries_with_late_rows(spark, sf001, scratch):
    obs = read_table(spark, sf001, "observations")
    # Stored order: late rows arrive in later files.
    parts = _land(obs, os.path.join(scratch, "staged"), 5, "loaded_at")
    landing = _landing(scratch)
    _move_in(parts[:3], landing)
    state = os.path.join(scratch, "state")
    ss.update_band_summaries(spark, landing, state + "/cur", state + "/sum", os.path.join(scratch, "cp"), 1)
    _move_in(parts[3:], landing)
    ss.update_band_summaries(spark, landing, state + "/cur", state + "/sum", os.path.join(scratch, "cp"), 1)
    got = ss.read_band_summaries(spark, state + "/sum")
    assert _rows(got) == _rows(band_summary_6h(obs))


def test_grade_shares_from_two_streams(spark, sf001, scratch):
    obs = read_table(spark, sf001, "observations")
    fc = read_table(spark, sf001, "forecasts")
    o_land, f_land = os.path.join(scratch, "o"), os.path.join(scratch, "f")
    os.makedirs(o_land)
    os.makedirs(f_land)
    _move_in(_land(obs, os.path.join(scratch, "so"), 3, "loaded_at"), o_land)
    _move_in(_land(fc, os.path.join(scratch, "sf"), 3, "loaded_at"), f_land)
    state = os.path.join(scratch, "state")
    ss.update_grade_shares(spark, o_land, f_land, state, os.path.join(scratch, "cp"), 1)
    got = ss.read_grade_shares(spark, state)
    want = grade_distribution_by_lead(verification_scoring(obs, fc))

    def norm(df):
        return sorted(repr((r.lead_day, r.null_mode, r.measure, r.grade, r["count"], r.total)) for r in df.collect())

    assert norm(got) == norm(want)


def test_tie_at_the_same_instant_keeps_the_greatest_body(spark, scratch):
    # Made-up payloads: two different bodies fetched at the same instant, landed in separate batches.
    from skillcast.sources.tables import LANDED_DOCS

    def body(temp):
        return (
            '<datiOggi xmlns="urn:x-meteo:obs"><data>2021/05/09</data>'
            f"<t><temperatura_aria><data>2021-05-08T00:00:00</data><temperatura>{temp}</temperatura></temperatura_aria></t>"
            "</datiOggi>"
        )

    at = dt.datetime(2021, 5, 9, 1, 0)
    landing = _landing(scratch)
    stations = spark.createDataFrame([("S1", "alpha")], "station_code string, locality string")
    table, rejects, cp = (os.path.join(scratch, n) for n in ("obs", "rej", "cp"))
    assert body("9.5") > body("1.5")
    # The smaller body lands first, the greater one replaces it, the smaller one again changes nothing.
    for i, temp in enumerate(["1.5", "9.5", "1.5"]):
        spark.createDataFrame([("S1", at, body(temp))], LANDED_DOCS).coalesce(1).write.parquet(os.path.join(scratch, f"p{i}"))
        _move_in([os.path.join(scratch, f"p{i}")], landing)
        si.ingest_observations_incrementally(spark, landing, stations, table, rejects, cp, max_files_per_trigger=1)
        got = spark.read.parquet(table).where("ts = '2021-05-08 00:00:00'").select("temp_c").collect()
        assert [r.temp_c for r in got] == ([1.5] if i == 0 else [9.5])
        assert spark.read.parquet(table).count() == 96


def test_merging_readings_uses_a_batch_no_more_than_needed(spark, scratch):
    day, late = dt.date(2026, 5, 1), dt.datetime(2026, 5, 3)
    at = lambda hour: dt.datetime(2026, 5, 1, hour)
    reading = lambda station, day, ts, temp, loaded=at(23): (station, "alpha", day, ts, temp, None, None, None, loaded)
    first = [reading("S1", day, at(1), 1.0), reading("S1", day, at(2), 2.0), reading("S2", day, at(1), None)]
    # Copies, reloads, and rows without a station, day or time.
    second = [
        reading("S1", day, at(1), 9.0, late), reading("S1", day, at(2), 2.0), reading("S3", None, at(3), 3.0),
        reading(None, day, at(4), 4.0), reading(None, day, at(4), 4.0), reading("S4", day, None, 5.0), reading("S4", day, None, 6.0),
    ]
    table = os.path.join(scratch, "current")
    used = spark.sparkContext.accumulator(0)

    def counted(row):
        used.add(1)
        return row

    for rows in (first, second):
        merged, days = ss.merge_observation_days(spark, spark.createDataFrame(spark.sparkContext.parallelize(rows).map(counted), OBSERVATIONS), table)
        if rows is first:
            assert used.value == 2 * len(first)  # to find days and repeated slots, and to write
            assert days and not days.undated
    assert days.undated
    whole = current_observations(spark.createDataFrame(first + second, OBSERVATIONS))
    assert _rows(merged.select(*whole.columns)) == _rows(whole)
    assert _rows(spark.read.parquet(table).select(*whole.columns)) == _rows(whole)
