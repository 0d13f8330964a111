"""Definitions in code, detectable effects, columns carried from events, and the scorecard by tier."""

from datetime import date

import pytest

from cohortforge.definitions import Effect, Experiment, effect_table, experiment_table
from cohortforge.operators.cleaning import session_features
from cohortforge.operators.metrics import scorecard_by_tier, stratum_lifts
from cohortforge.operators.planning import detectable_effects
from cohortforge.operators.sessions import flatten_sessions
from cohortforge.runtime import scratch_path
from cohortforge.sources.events import EVENTS_SCHEMA
from cohortforge.sources.sinks import replace_json


def test_invalid_definitions_are_rejected_with_a_reason(spark):
    with pytest.raises(ValueError, match="split_out_of_range"):
        experiment_table(spark, Experiment(treatment_split=1.5))
    with pytest.raises(ValueError, match="empty_window"):
        experiment_table(spark, Experiment(start_date=date(2026, 1, 1)))
    with pytest.raises(ValueError, match=r"2 \(half_segment\)"):
        effect_table(spark, Experiment(), [Effect("revenue", 2), Effect("revenue", 2, segment_col="country")])


def test_least_detectable_lift(spark):
    users = {"a": [1.0, 4.0], "b": [2.0], "c": [9.0, 0.0, 3.0], "d": [5.0]}
    day = date(2025, 11, 2)
    rows = [(u, day, v, "mobile") for u, values in users.items() for v in values]
    rows += [(None, day, 100.0, "mobile"), ("a", date(2025, 1, 1), 100.0, "mobile")]
    sessions = spark.createDataFrame(rows, "user_pseudo_id string, event_date date, revenue double, device_type string")
    experiment = Experiment(treatment_split=0.25)
    effects = [Effect("revenue", 3.0), Effect("revenue", -1.0, "additive"), Effect("revenue", 2.0, segment_col="device_type", segment_value="tv")]
    configs, plan = experiment_table(spark, experiment), effect_table(spark, experiment, effects)
    first, second, third = detectable_effects(sessions, configs, plan).orderBy("effect_order").collect()
    base = 24 / 7
    spread = sum((sum(v) - base * len(v)) ** 2 for v in users.values()) / 4 / (7 / 4) ** 2
    least = 2.801585 * (spread / (4 * 0.25 * 0.75)) ** 0.5
    assert (first.users, first.segment) == (4, "global")
    assert (first.baseline_mean, first.planned_lift, first.minimum_detectable_lift) == pytest.approx((base, 2 * base, least))
    assert first.detectable == (2 * base >= least) and second.planned_lift == -1.0
    assert tuple(third) == (3, "revenue", "device_type = tv", 0, None, None, None, None)
    with pytest.raises(ValueError, match="no_such_column"):
        detectable_effects(sessions, configs, effect_table(spark, experiment, [Effect("no_such_column", 2)]))


def _event(user, time, system, name="page_view"):
    params = [("ga_session_id", (None, 7, None, None))]
    return ("20251102", time, name, params, user, ("desktop", system, None), ("US", None), (None, "cpc", "ads"), None, "WEB")


def test_a_field_of_the_first_event_is_carried_through_cleaning(spark):
    events = [
        _event("a", 5, "Linux"), _event("a", 2, None), _event("a", 2, "iOS "), _event("a", 2, "macOS"),
        _event("b", 1, None), _event("b", 2, "Linux", "purchase"),
    ]
    table = spark.createDataFrame(events, EVENTS_SCHEMA)
    raw = flatten_sessions(table, carried={"system": "device.operating_system"})
    assert raw.drop("system").exceptAll(flatten_sessions(table)).isEmpty()
    sessions = session_features(raw, ["system"])
    assert {r.user_pseudo_id: r.system for r in sessions.collect()} == {"a": "iOS ", "b": None}
    lifts = stratum_lifts(sessions, experiment_table(spark, Experiment()), "system").collect()
    assert {(r.stratum, r.users, r.treated_users, r.sessions, r.control_rate) for r in lifts} == {("iOS ", 1, 0, 1, 0.0), ("unknown", 1, 0, 1, 1.0)}
    with pytest.raises(ValueError, match="device.colour"):
        flatten_sessions(table, carried={"colour": "device.colour"})
    with pytest.raises(ValueError, match="country"):
        session_features(raw, ["country"])


def test_scorecard_by_tier_survives_json(spark):
    names = [("guardrail", "session_depth"), ("primary", "revenue_per_session"), ("guardrail", "bounce_rate"), ("primary", "conversion_rate")]
    rows = [("e", tier, name, 0.1, None, None, 1e-6, 3, 0) for tier, name in names]
    schema = "experiment_id string, tier string, metric_name string, control_mean double, treatment_mean double, absolute_lift double, relative_lift double, control_n bigint, treatment_n bigint"
    path = scratch_path(spark, "tiers")
    for _ in range(2):
        (row,) = replace_json(scorecard_by_tier(spark.createDataFrame(rows, schema)), path).collect()
    assert [m.metric_name for m in row.primary] == ["conversion_rate", "revenue_per_session"]
    assert [m.metric_name for m in row.guardrail] == ["bounce_rate", "session_depth"] and row.secondary == []
    assert tuple(row.primary[0]) == ("conversion_rate", 0.1, None, None, 1e-6, 3, 0)
