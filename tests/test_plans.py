"""Plan shape: pruning reaches the scan, aggregates combine map-side, no Python in tasks."""

import re

import pytest

from cohortforge import queries
from cohortforge.operators.sessions import flatten_sessions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(queries.scan_events_date_range(spark, sf001))
    assert "PushedFilters" in plan and "event_date" in plan.split("PushedFilters")[1][:200]
    assert "ReadSchema: struct<event_date:string,event_timestamp:bigint,event_name:string,user_pseudo_id:string>" in plan


def test_flatten_prunes_nested_fields_and_aggregates_partially(spark, sf001):
    df = queries.flatten_sessions(spark, sf001)
    df.explain()
    plan = _plan(df)
    assert "partial_count" in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "operating_system" not in read and "continent" not in read and "transaction_id" not in read


def test_events_are_not_sorted_to_carry_a_field(spark, sf001):
    plan = _plan(flatten_sessions(queries.scan_events(spark, sf001), carried={"system": "device.operating_system"}))
    assert re.findall(r"(\w+Aggregate)\(", plan)[-1] == "HashAggregate"


@pytest.mark.parametrize(
    "name", ["experiment_scorecard", "assign_stratified", "first_device_per_user", "session_overview"]
)
def test_no_python_in_the_hot_path(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scorecard_is_one_aggregate_over_small_tables(spark, sf001):
    df = queries.experiment_scorecard(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert plan.count("BroadcastNestedLoopJoin") <= 1


def test_history_is_computed_only_where_settings_name_it(spark, sf001, monkeypatch):
    def refuse(df):
        raise AssertionError("history is not needed")

    monkeypatch.setattr("cohortforge.operators.cleaning.add_user_history", refuse)
    assert queries.conversion_rate(spark, sf001).count() > 0
    with pytest.raises(AssertionError):
        queries.compare_metric(spark, sf001, "prior_revenue")
