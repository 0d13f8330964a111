"""Hand-worked arm comparisons, including empty and single-purchaser arms."""

from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from cohortforge.operators.metrics import MEAN_METRICS, compare_metric, experiment_scorecard, metric_intervals, metric_table, single_metric
from cohortforge.operators.profiling import variant_means

COLUMNS = ("experiment_id", "variant", "converted", "revenue", "add_to_cart_events", "pageviews",
           "session_duration_sec", "engagement_score", "is_bounce_proxy")


def _sessions(spark, control, treatment):
    rows = [("e", "control", int(r > 0), float(r), 0, 1, 1.0, 1.0, 0) for r in control]
    rows += [("e", "treatment", int(r > 0), float(r), 0, 1, 1.0, 1.0, 0) for r in treatment]
    rows += [("e", "holdout", 1, 999.0, 9, 9, 9.0, 9.0, 1)]  # other labels are ignored
    return spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(COLUMNS, (
        "string", "string", "int", "double", "bigint", "bigint", "double", "double", "int"))))


def _by_name(df):
    return {r.metric_name: r for r in df.collect()}


def test_worked_example(spark):
    card = _by_name(experiment_scorecard(_sessions(spark, [0, 0, 10, 30], [0, 10, 20, 60])))
    assert len(card) == 9
    cr, rps, vol = card["conversion_rate"], card["revenue_per_session"], card["revenue_volatility"]
    assert (cr.control_mean, cr.treatment_mean, cr.absolute_lift, cr.relative_lift) == (0.5, 0.75, 0.25, 0.5)
    assert (cr.control_n, cr.treatment_n) == (4, 4)
    assert (rps.control_mean, rps.treatment_mean, rps.absolute_lift, rps.relative_lift) == (10.0, 22.5, 12.5, 1.25)
    assert (vol.control_mean, vol.treatment_mean, vol.absolute_lift, vol.relative_lift) == pytest.approx(
        (14.142136, 26.457513, 12.315377, 0.870829), abs=1e-9)
    assert (vol.control_n, vol.treatment_n) == (2, 3)
    assert [r.tier for r in experiment_scorecard(_sessions(spark, [0, 10], [5])).collect()][:2] == ["primary"] * 2


def test_no_control_purchaser(spark):
    card = _by_name(experiment_scorecard(_sessions(spark, [0, 0], [0, 10, 20])))
    assert card["conversion_rate"].relative_lift == 0.0
    assert card["revenue_per_session"].relative_lift == 0.0
    assert "revenue_volatility" not in card


def test_one_control_purchaser(spark):
    vol = _by_name(experiment_scorecard(_sessions(spark, [0, 10], [10, 20])))["revenue_volatility"]
    assert vol.control_mean is None and vol.absolute_lift is None
    assert vol.relative_lift == 0.0 and (vol.control_n, vol.treatment_n) == (1, 2)


def test_no_control_rows(spark):
    card = _by_name(experiment_scorecard(_sessions(spark, [], [10, 20])))
    cr = card["conversion_rate"]
    assert cr.control_mean is None and cr.absolute_lift is None and cr.relative_lift is None
    assert cr.control_n == 0 and "revenue_volatility" not in card


def test_session_depth_equals_avg_pageviews(spark):
    card = _by_name(metric_table(_sessions(spark, [0, 1], [2, 3]), MEAN_METRICS, volatility=False))
    assert card["session_depth"].treatment_mean == card["avg_pageviews"].treatment_mean


def _interval_reference(control, treatment, z):
    """Interval from plain lists of each user's values: the mean is a ratio of user totals."""
    arms = []
    for users in (control, treatment):
        totals = [(sum(v), len(v)) for v in users if v]
        n = sum(c for _, c in totals)
        mean, k = sum(s for s, _ in totals) / n, len(totals)
        error = k / (k - 1) * sum((s - mean * c) ** 2 for s, c in totals) / n**2 if k > 1 else None
        arms.append((mean, error))
    lift = arms[1][0] - arms[0][0]
    if None in (arms[0][1], arms[1][1]):
        return lift, None, None, None, None
    se = (arms[0][1] + arms[1][1]) ** 0.5
    return lift, se, lift - z * se, lift + z * se, (lift / se if se > 0 else None)


def _revenue_rows(spark, groups):
    rows = [
        (exp, arm, f"{arm}{u}", v)
        for exp, arms in groups.items()
        for arm, users in arms.items()
        for u, values in enumerate(users)
        for v in [*values, None]
    ]
    return spark.createDataFrame(rows, "experiment_id string, variant string, user_pseudo_id string, revenue double")


def test_metric_intervals_are_taken_over_users(spark):
    groups = {
        "a": {"control": [[0.0, 3.5], [7.25], [], [1.0]], "treatment": [[2.0, 9.0, 4.5], [11.0]], "holdout": [[50.0]]},
        "b": {"control": [[5.0, 6.0]], "treatment": [[1.0], [2.0]]},  # one control user: no error
        "c": {"control": [[4.0], [4.0]], "treatment": [[4.0, 4.0], [4.0]]},  # no spread: no z statistic
    }
    metric = [("primary", "revenue_per_session", "revenue")]
    got = {r.experiment_id: r for r in metric_intervals(_revenue_rows(spark, groups), metric, 0.9).collect()}
    z = NormalDist().inv_cdf(0.95)
    for exp, arms in groups.items():
        want = _interval_reference(arms["control"], arms["treatment"], z)
        row = got[exp]
        assert (row.absolute_lift, row.std_error, row.ci_lower, row.ci_upper, row.z_stat) == pytest.approx(want, abs=1e-6)
        assert row.control_n == sum(map(len, arms["control"]))
    with pytest.raises(ValueError):
        metric_intervals(_revenue_rows(spark, groups), metric, 1.0)


def test_alike_sessions_of_a_user_widen_the_interval(spark):
    alike = {arm: [[float(u % 3)] * 10 for u in range(30)] for arm in ("control", "treatment")}
    alone = {arm: [[v] for values in users for v in values] for arm, users in alike.items()}
    metric = [("primary", "revenue_per_session", "revenue")]
    wide, narrow = (metric_intervals(_revenue_rows(spark, {"a": g}), metric).first().std_error for g in (alike, alone))
    assert wide > 3 * narrow


def test_lifts_are_null_when_an_arm_is_empty(spark):
    rows = spark.createDataFrame([("a", "control", 0.0)], "experiment_id string, variant string, revenue double")
    row = compare_metric(rows, "revenue").first()
    assert (row.absolute_lift, row.relative_lift, row.treatment_n) == (None, None, 0)


def test_metric_intervals_cover_every_mean_metric(spark):
    names = [r.metric_name for r in metric_intervals(_sessions(spark, [0, 0, 10, 30], [0, 10, 20, 60]).withColumn("user_pseudo_id", F.uuid())).collect()]
    assert names == [m[1] for m in MEAN_METRICS]


def test_each_metric_reads_its_own_column(spark):
    kinds = ("string", "string", "int", "double", "bigint", "bigint", "double", "double", "int")
    rows = [("e", "control", 0, 10.0, 2, 4, 50.0, 1.5, 1), ("e", "control", 1, 30.0, 4, 8, 70.0, 2.5, 0), ("e", "treatment", 1, 50.0, 9, 30, 90.0, 8.0, 1)]
    sessions = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(COLUMNS, kinds)))
    expected = {
        "conversion_rate": (0.5, 1.0), "revenue_per_session": (20.0, 50.0), "add_to_cart_rate": (3.0, 9.0), "avg_pageviews": (6.0, 30.0),
        "avg_session_duration": (60.0, 90.0), "avg_engagement_score": (2.0, 8.0), "bounce_rate": (0.5, 1.0), "session_depth": (6.0, 30.0),
    }
    card = _by_name(experiment_scorecard(sessions))
    for name, (c, t) in expected.items():
        for row in (card[name], single_metric(sessions, name).first()):
            assert (row.control_mean, row.treatment_mean, row.absolute_lift, row.control_n, row.treatment_n) == (c, t, t - c, 2, 1)
    means = {(r.stage, r.variant): tuple(r)[3:] for r in variant_means({"before": sessions, "after": sessions.limit(2)}).collect()}
    assert means == {("before", "control"): (0.5, 20.0, 6.0, 3.0, 60.0), ("before", "treatment"): (1.0, 50.0, 30.0, 9.0, 90.0), ("after", "control"): (0.5, 20.0, 6.0, 3.0, 60.0)}
