"""Graded forecasts: exact repeats go, versions stay, and descriptions aren't exchanged."""

import pytest
from pyspark.sql import functions as F

from skillcast.operators.forecasts import forecasts_by_horizon
from skillcast.plans import models
from skillcast.sources.tables import FORECASTS


@pytest.fixture()
def versions(spark):
    """A slot stored five times, in three versions that differ only in columns that aren't graded."""
    base = {f.name: None for f in FORECASTS.fields} | {"locality": "alpha", "lead_day": 1, "band": "00-06", "fc_rain_prob": 2}
    rows = [
        base | {"fc_rain_prob_desc": "likely"},
        base | {"fc_rain_class_desc": "likely"},
        base | {"fc_aloft_class": 3},
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in FORECASTS.fields) for r in [*rows, *rows[:2]]], FORECASTS)


def test_versions_stay_and_repeats_go(versions):
    assert forecasts_by_horizon(versions).count() == 3


def test_descriptions_are_not_exchanged(versions):
    plan = forecasts_by_horizon(versions)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert exchanges and not any("_desc" in line for line in exchanges)


def test_pairs_for_models_are_written_where_they_are_matched(spark, sf001, monkeypatch):
    frame = type(spark.range(1))
    hints = []
    plain = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, name, *args: hints.append(name) or plain(df, name, *args))
    scored = models.stored_scored(spark, sf001, "test")
    assert "rebalance" not in hints
    assert {r.horizon for r in scored.select(F.col("horizon")).distinct().collect()} == {"short", "extended"}
