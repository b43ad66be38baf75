"""Bands updated one by one by late readings end equal to the batch summaries."""

import os

import pytest
from pyspark.sql import functions as F

from skillcast.operators.summaries import SUMMARY_COLUMNS, band_summaries
from skillcast.sources.tables import OBSERVATIONS, read_table
from skillcast.streaming import late_readings as lr


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.select("horizon", *SUMMARY_COLUMNS).collect())


def _land(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, f"load={name}"))


@pytest.mark.parametrize("quiet_days", [30, 0])  # 0: every day has settled by the next batch
def test_equal_to_batch_after_restarts(spark, sf001, scratch, quiet_days):
    obs = read_table(spark, sf001, "observations").where("day < '2026-05-12'")
    landing, revisions, checkpoint = (os.path.join(scratch, n) for n in ("landing", "revisions", "checkpoint"))
    late = F.pmod(F.xxhash64("station_code", "ts", "loaded_at"), F.lit(50)) == 0
    parts = [obs.where(~late), obs.where(late & (F.hour("ts") < 12)), obs.where(late & (F.hour("ts") >= 12))]
    for i, part in enumerate(parts):
        _land(part, landing, i)
        lr.update_late_readings(spark, f"{landing}/*", revisions, checkpoint, quiet_days)
    stored = spark.read.parquet(revisions)
    assert _rows(lr.summaries_of_revisions(stored)) == _rows(band_summaries(obs))


def test_a_long_history_is_summed_up_without_keeping_its_readings(spark, sf001, scratch):
    landing, revisions, checkpoint = (os.path.join(scratch, n) for n in ("landing", "revisions", "checkpoint"))
    obs = read_table(spark, sf001, "observations").where("day < '2026-05-04'")
    _land(obs, landing, 0)
    lr.update_late_readings(spark, f"{landing}/*", revisions, checkpoint)
    assert not os.path.exists(os.path.join(checkpoint, "state"))
    assert _rows(lr.summaries_of_revisions(spark.read.parquet(revisions))) == _rows(band_summaries(obs))


def test_a_late_reading_updates_its_own_band(spark, scratch):
    landing, revisions, checkpoint = (os.path.join(scratch, n) for n in ("landing", "revisions", "checkpoint"))

    def rows(*readings):
        cast = [f"cast('{t}' as timestamp_ntz)" for t, _, _ in readings]
        selects = [
            f"select 'S1' station_code, 'alpha' locality, date'2026-05-01' day, {ts} ts, {temp} temp_c, 0d rain_mm, "
            f"null wind_ms, double('nan') wind_deg, cast('{loaded}' as timestamp) loaded_at"
            for ts, (_, temp, loaded) in zip(cast, readings, strict=True)
        ]
        df = spark.sql(" union all ".join(selects))
        return df.select(*(F.col(f.name).cast(f.dataType) for f in OBSERVATIONS.fields))

    loads = [
        rows(("2026-05-01 00:00", "4d", "2026-05-02"), ("2026-05-01 07:00", "8d", "2026-05-02")),
        rows(("2026-05-01 07:15", "10d", "2026-05-04"), ("2026-05-01 00:00", "9d", "2026-05-01")),  # the second is outdated
    ]
    for i, load in enumerate(loads):
        _land(load, landing, i)
        lr.update_late_readings(spark, f"{landing}/*", revisions, checkpoint)
    stored = spark.read.parquet(revisions)
    assert [r.band for r in stored.where("revision = 1").collect()] == ["06-12"]
    short = lr.summaries_of_revisions(stored).where("horizon = 'short'").orderBy("band").collect()
    assert [(r.band, r.temp_c, r.day_temp_max) for r in short] == [("00-06", 4.0, 10.0), ("06-12", 9.0, 10.0)]
