"""Physical plans: no Python evaluation, filters and pruning reach the scans."""

from skillcast.operators import forecasts as fc
from skillcast.operators import reports as rp
from skillcast.plans import verification
from skillcast.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_verification_plan_stays_in_the_jvm(spark, sf001):
    plan = _plan(rp.grade_distribution_by_lead(verification.scored_pairs(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan
    assert "HashAggregate" in plan


def test_lead_filter_reaches_the_scan(spark, sf001):
    plan = _plan(fc.forecasts_by_horizon(read_table(spark, sf001, "forecasts")))
    assert "PushedFilters: [In(lead_day" in plan or "PushedFilters: [IsNotNull(lead_day), In(lead_day" in plan


def test_summary_scan_reads_only_needed_columns(spark, sf001):
    from skillcast.operators.observations import distinct_localities

    plan = _plan(distinct_localities(read_table(spark, sf001, "observations")))
    assert "ReadSchema: struct<station_code:string,locality:string>" in plan


def test_lookup_rows_are_ordered(spark, sf001):
    rows = verification.accuracy_lookup(spark, sf001).collect()
    keys = [(r.request_id, r.measure, r.grade) for r in rows]
    assert keys == sorted(keys)


def test_output_orders(spark, sf001):
    from skillcast.operators import ordering
    from skillcast.operators.summaries import band_summary_6h

    rows = ordering.summaries_ordered(band_summary_6h(read_table(spark, sf001, "observations"))).collect()
    keys = [(r.day, r.locality, r.band) for r in rows]
    assert keys == sorted(keys)
    fcs = ordering.forecasts_ordered(read_table(spark, sf001, "forecasts")).collect()
    keys = [(r.locality, r.day, r.lead_day, r.band) for r in fcs]
    assert keys == sorted(keys)


def test_rain_model_job_checks_reload(spark, sf001):
    from skillcast.plans import models

    terms = {r.term for r in models.rain_model_fit(spark, sf001).collect()}
    assert "intercept" in terms and "fc_temp_max" in terms


def test_band_summaries_use_two_exchanges(spark, sf001):
    from skillcast.operators.summaries import band_summaries

    plan = _plan(band_summaries(read_table(spark, sf001, "observations")))
    # One exchange on the slot key (current rows), one on (locality, day); no joins.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Join" not in plan and "Window" not in plan


def test_scoring_has_no_cross_join(spark, sf001):
    plan = _plan(verification.scored_pairs(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_large_sides_are_exchanged_once_to_be_matched(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = _plan(verification.scored_pairs(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # Readings of days with repeated slots, daily sums, forecasts.
    assert plan.count("Exchange hashpartitioning") == 3


def test_stored_rows_stay_in_place_when_days_are_looked_up(spark, sf001):
    from skillcast.sources.partitions import batch_days, on_days

    stored = read_table(spark, sf001, "observations")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as where the number of days isn't known beforehand
    try:
        plan = _plan(on_days(stored, batch_days(stored)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange hashpartitioning" not in plan
