"""Exact quotas, dominant strata, windows and independence from partitioning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortforge.operators import assignment as asg
from cohortforge.sources.tables import EXPERIMENT_CONFIG_SCHEMA

DAY = dt.date(2025, 11, 10)


def _configs(spark, split=0.5, strata=("device_type",), start=dt.date(2025, 11, 1), end=dt.date(2025, 11, 30), seed=42):
    return spark.createDataFrame(
        [("e1", "Test", "h", "conversion_rate", [], float(split), list(strata), start, end, seed)],
        EXPERIMENT_CONFIG_SCHEMA,
    )


def _sessions(spark, rows):
    """rows: (user, session, day, device_type)"""
    return spark.createDataFrame(rows, "user_pseudo_id string, session_id string, event_date date, device_type string")


def _users(n, device, prefix):
    return [(f"{prefix}{i}", "1", DAY, device) for i in range(n)]


def _treated(df):
    return {r.stratum: r.t for r in df.groupBy("stratum").agg(F.count_if(F.col("variant") == "treatment").alias("t")).collect()}


def test_strata_quotas_truncate(spark):
    sessions = _sessions(spark, _users(5, "desktop", "d") + _users(4, "mobile", "m") + _users(1, "tablet", "t"))
    got = _treated(asg.enrol(sessions, _configs(spark)))
    assert got == {"desktop": 2, "mobile": 2, "tablet": 0}


def test_simple_quota(spark):
    sessions = _sessions(spark, _users(5, "desktop", "d") + _users(4, "mobile", "m") + _users(1, "tablet", "t"))
    got = _treated(asg.enrol(sessions, _configs(spark), stratified=False))
    assert got == {"": 5}


def test_split_in_double_arithmetic(spark):
    sessions = _sessions(spark, _users(100, "desktop", "u"))
    got = _treated(asg.enrol(sessions, _configs(spark, split=0.29, strata=())))
    assert got == {"": 28}


def test_dominant_stratum_ties_and_nulls(spark):
    rows = [("a", "1", DAY, "mobile"), ("a", "2", DAY, "mobile"), ("a", "3", DAY, "desktop"), ("a", "4", DAY, "desktop"),
            ("b", "1", DAY, None), ("b", "2", DAY, None), ("c", "1", DAY, "tablet"), ("c", "2", DAY, None)]
    users = asg.user_strata(asg.sessions_in_window(_sessions(spark, rows), _configs(spark)))
    got = {r.user_pseudo_id: (r.stratum, r.sessions) for r in users.collect()}
    assert got == {"a": ("desktop", 4), "b": ("unknown", 2), "c": ("tablet", 2)}


def test_window_bounds(spark):
    rows = [("a", "1", dt.date(2025, 11, 1), "x"), ("a", "2", dt.date(2025, 11, 30), "x"),
            ("a", "3", None, "x"), ("a", "4", dt.date(2025, 12, 1), "x"), ("a", "5", dt.date(2025, 10, 31), "x")]
    sessions = _sessions(spark, rows)
    kept = sorted(r.session_id for r in asg.sessions_in_window(sessions, _configs(spark)).collect())
    assert kept == ["1", "2"]
    open_both = sorted(r.session_id for r in asg.sessions_in_window(sessions, _configs(spark, start=None, end=None)).collect())
    assert open_both == ["1", "2", "3", "4", "5"]
    open_start = sorted(r.session_id for r in asg.sessions_in_window(sessions, _configs(spark, start=None)).collect())
    assert open_start == ["1", "2", "5"]


def test_validation_reasons(spark):
    bad = _configs(spark, split=1.2).unionByName(
        _configs(spark, start=dt.date(2025, 12, 1)).withColumn("experiment_id", F.lit("e2"))
    )
    got = {r.experiment_id: (r.valid, r.reason) for r in asg.validate_experiment_configs(bad).collect()}
    assert got == {"e1": (False, "split_out_of_range"), "e2": (False, "empty_window")}
    with pytest.raises(ValueError, match="split_out_of_range"):
        asg.require_experiment(bad, "e1")


def test_arms_do_not_depend_on_partitioning(spark):
    sessions = _sessions(spark, _users(300, "desktop", "d") + _users(200, "mobile", "m"))
    first = {(r.user_pseudo_id, r.variant) for r in asg.enrol(sessions, _configs(spark)).collect()}
    reshuffled = sessions.repartition(3, "session_id").sortWithinPartitions(F.rand(7))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {(r.user_pseudo_id, r.variant) for r in asg.enrol(reshuffled, _configs(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_one_arm_per_user_across_sessions(spark):
    rows = [(f"u{i % 40}", str(i), DAY, "desktop") for i in range(200)]
    labelled = asg.assigned_sessions(_sessions(spark, rows), _configs(spark))
    arms = labelled.groupBy("user_pseudo_id").agg(F.count_distinct("variant").alias("k"))
    assert arms.where("k > 1").count() == 0
    assert labelled.count() == 200


def test_calendar_has_only_dates_that_occur(spark):
    rows = [("a", "1", DAY, "x"), ("b", "2", dt.date(9999, 12, 31), "x"), ("c", "3", None, "x")]
    days = asg.window_calendar(_sessions(spark, rows), _configs(spark, start=None, end=None))
    assert days.count() == 3


def test_summary_adds_up_and_sums_users_before_the_join(spark):
    rows = [("heavy", str(i), DAY, "x") for i in range(500)] + _users(9, "x", "u") + [(None, "1", DAY, "x")]
    summary = asg.assignment_summary(_sessions(spark, rows), _configs(spark, strata=()))
    got = {r.arm: (r.users, r.sessions, r.first_date) for r in summary.collect()}
    assert got["total"] == (10, 509, "2025-11-10") and got["treatment"][0] == 5
    assert got["control"][1] + got["treatment"][1] == 509
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    join = plan[plan.index("Join Inner, ((experiment_id") :]
    assert "count(1) AS _s" in join


def test_shares_of_each_device_add_up(spark):
    rows = _users(6, "desktop", "d") + _users(4, "mobile", "m")
    balance = asg.assignment_balance(asg.assigned_sessions(_sessions(spark, rows), _configs(spark))).collect()
    assert {(r.device_type, r.arm): r.share for r in balance} == {(d, a): 0.5 for d in ("desktop", "mobile") for a in ("control", "treatment")}


def test_unknown_strata_are_errors_and_own_columns_work(spark):
    sessions = _sessions(spark, _users(8, "desktop", "d")).withColumn("plan", F.when(F.col("user_pseudo_id") < "d4", "free").otherwise("paid"))
    with pytest.raises(ValueError, match="town"):
        asg.enrol(sessions, _configs(spark, strata=("town",)))
    assert _treated(asg.enrol(sessions, _configs(spark, strata=("plan", "device_type")))) == {"free|desktop": 2, "paid|desktop": 2}


def test_a_column_listed_twice_hides_no_other(spark):
    rows = [("a", "1", DAY, "mobile", "DE"), ("b", "1", DAY, "mobile", "FR"), ("b", "2", DAY, None, "FR")]
    sessions = spark.createDataFrame(rows, "user_pseudo_id string, session_id string, event_date date, device_type string, country string")
    configs = _configs(spark, strata=("device_type", "device_type", "country"))
    strata = {r.user_pseudo_id: r.stratum for r in asg.enrol(sessions, configs).collect()}
    assert strata == {"a": "mobile|mobile|DE", "b": "mobile|mobile|FR"}
