"""Conversion quotas, donor revenue, continuous effects and plan checks."""

import pytest
from pyspark.sql import functions as F

from cohortforge.operators import effects as fx
from cohortforge.plans.experiments import effect_recovery_report
from cohortforge.sources.tables import EFFECT_PLAN_SCHEMA

COLUMNS = ("experiment_id string, user_pseudo_id string, session_id string, variant string, converted int, "
           "transactions bigint, revenue double, pageviews bigint, session_duration_sec double, is_bounce_proxy int, "
           "device_type string")


def _sessions(spark, targets, converters, controls=0, control_revenue=50.0):
    rows = []
    for i in range(targets):
        conv = int(i < converters)
        rows.append(("e", f"u{i}", "1", "treatment", conv, conv, 10.0 * conv, 3, 12.5, 0, "mobile"))
    for i in range(controls):
        rows.append(("e", f"c{i}", "1", "control", 1, 1, control_revenue, 3, 12.5, 0, "desktop"))
    return spark.createDataFrame(rows, COLUMNS)


def _plan(spark, *effects):
    rows = [("e", i + 1, m, t, float(s), c, v) for i, (m, t, s, c, v) in enumerate(effects)]
    return spark.createDataFrame(rows, EFFECT_PLAN_SCHEMA)


@pytest.mark.parametrize(
    "targets, converters, size, flipped",
    [(1000, 100, 1.03, 3), (100, 10, 1.03, 0), (100, 10, 1.2, 1), (8, 6, 2.0, 2), (8, 4, 0.5, 0), (8, 0, 2.0, 0)],
)
def test_conversion_quota(spark, targets, converters, size, flipped):
    before = _sessions(spark, targets, converters)
    after = fx.inject_effects(before, _plan(spark, ("converted", "multiplicative", size, None, None)))
    assert after.count() == targets
    assert after.where("converted = 1").count() == converters + flipped


def test_flipped_rows_take_donor_revenue(spark):
    before = _sessions(spark, 200, 20, controls=5, control_revenue=77.0)
    after = fx.inject_effects(before, _plan(spark, ("converted", "multiplicative", 1.5, None, None)))
    joined = before.alias("b").join(after.alias("a"), ["user_pseudo_id"])
    flips = joined.where("b.converted = 0 AND a.converted = 1")
    assert flips.count() == 10
    donors = {10.0, 77.0}
    assert {r.revenue for r in flips.select("a.revenue").collect()} <= donors
    assert flips.where("a.transactions <> 1").count() == 0
    controls = joined.where("b.variant = 'control'")
    assert controls.where("a.revenue <> b.revenue OR a.converted <> b.converted").count() == 0


def test_continuous_effects_round_and_floor(spark):
    before = _sessions(spark, 50, 0, controls=10)
    plan = _plan(spark, ("pageviews", "multiplicative", 10.0, "device_type", "mobile"),
                 ("session_duration_sec", "additive", -100.0, None, None))
    after = {r.user_pseudo_id: r for r in fx.inject_effects(before, plan).collect()}
    treated = [r for k, r in after.items() if k.startswith("u")]
    assert all(27 <= r.pageviews <= 33 for r in treated)
    assert all(r.session_duration_sec == 0.0 for r in treated)
    assert all(r.pageviews == 3 and r.session_duration_sec == 12.5 for k, r in after.items() if k.startswith("c"))
    assert all(r.is_bounce_proxy == 0 for r in treated)


def test_draws_are_reproducible(spark):
    before = _sessions(spark, 300, 30)
    plan = _plan(spark, ("converted", "multiplicative", 1.3, None, None), ("revenue", "multiplicative", 1.1, None, None))
    one = {(r.user_pseudo_id, r.converted, r.revenue) for r in fx.inject_effects(before, plan).collect()}
    two = {(r.user_pseudo_id, r.converted, r.revenue) for r in fx.inject_effects(before.repartition(5), plan).collect()}
    assert one == two


def test_plan_validation_and_ground_truth(spark):
    plan = _plan(spark, ("converted", "multiplicative", 1.03, None, None),
                 ("converted", "multiplicative", 1.05, "device_type", "mobile"),
                 ("revenue", "percent", 2.0, None, None),
                 ("pageviews", "multiplicative", 1.1, "device_type", None),
                 ("converted", "additive", 0.1, None, None),
                 ("converted", "multiplicative", 1.07, None, None))
    reasons = {r.effect_order: r.reason for r in fx.validate_effect_plans(plan).collect()}
    assert reasons == {1: None, 2: None, 3: "unknown_type", 4: "half_segment", 5: "additive_conversion", 6: None}
    truth = {r.effect_key: (r.effect_size, r.segment) for r in fx.effect_ground_truth(plan).collect()}
    assert truth == {"converted": (1.07, "global"), "converted_device_type = mobile": (1.05, "device_type = mobile")}
    assert fx.inject_effects(_sessions(spark, 10, 1), plan).count() == 0


def test_any_numeric_column_can_change_and_unknown_names_are_errors(spark):
    before = _sessions(spark, 30, 0, controls=5).withColumn("prior_revenue", F.lit(100.0)).withColumn("visits", F.lit(7))
    plan = _plan(spark, ("prior_revenue", "multiplicative", 3.0, None, None), ("visits", "additive", 2.0, "visits", "7"))
    after = fx.inject_effects(before, plan)
    treated = after.where("variant = 'treatment'")
    assert treated.where("prior_revenue between 270 and 330 and visits = 9").count() == 30
    assert after.where("variant = 'control' and prior_revenue = 100 and visits = 7").count() == 5
    for metric, segment, name in (("nothing", None, "nothing"), ("device_type", None, "device_type"), ("revenue", "town", "town")):
        with pytest.raises(ValueError, match=name):
            fx.inject_effects(before, _plan(spark, (metric, "multiplicative", 2.0, segment, segment)))


def test_targets_are_treated_sessions_of_the_segment(spark):
    plan = _plan(spark, ("revenue", "multiplicative", 2.0, "device_type", "mobile"), ("revenue", "multiplicative", 2.0, "device_type", "desktop"), ("revenue", "additive", 1.0, None, None))
    rows = fx.segment_targeting(_sessions(spark, 3, 1, controls=2), plan)
    counts = {r.effect_order: r.n for r in rows.groupBy("effect_order").agg(F.count_if("targeted").alias("n")).collect()}
    assert counts == {1: 3, 2: 0, 3: 3} and rows.count() == 15


def test_recovery_compares_the_treatment_arm_with_itself(spark):
    before = _sessions(spark, 1000, 100, controls=50)
    plan = _plan(spark, ("converted", "multiplicative", 0.5, None, None), ("pageviews", "additive", 3.0, None, None),
                 ("pageviews", "multiplicative", 2.0, "device_type", "mobile"))
    rows = effect_recovery_report(before, fx.inject_effects(before, plan), plan).collect()
    assert [(r.metric, r.segment) for r in rows] == [("converted", "global"), ("pageviews", "global"), ("pageviews", "device_type = mobile")]
    assert [r.expected_relative_lift for r in rows] == pytest.approx([0, 1, 3])
    assert rows[0].measured_relative_lift == 0
    assert rows[2].measured_relative_lift == pytest.approx(3, abs=0.1)
