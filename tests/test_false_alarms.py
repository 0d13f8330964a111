"""False alarm rates against all possible draws of small made-up experiments."""

from datetime import date
from statistics import mean, variance

import pytest
from cohortforge.operators.false_alarms import false_alarm_rates
from cohortforge.sources.tables import EXPERIMENT_CONFIG_SCHEMA

SESSION = "user_pseudo_id string, event_date date, converted int, revenue double, pageviews bigint, device_type string"
DAY = date(2025, 11, 5)


def _config(name, split=0.5, strata=(), start=None):
    return (name, name, None, "conversion_rate", [], split, list(strata), start, None, 1)


@pytest.fixture(scope="module")
def users():
    """Results of two strata of users: any conversion, revenue and pageviews."""
    return {f"u{i}": ("mobile" if i < 7 else "desktop", int(i % 3 == 0), i % 3 * 0.1 + (60.0 if i == 4 else 0.0), i * i % 11) for i in range(12)}


@pytest.fixture(scope="module")
def sessions(spark, users):
    rows = [(None, DAY, 1, 500.0, 50, "mobile"), ("early", date(2025, 10, 1), 1, 500.0, 50, "mobile")]
    for user, (device, converted, revenue, pages) in users.items():
        rows += [(user, DAY, converted, revenue, pages, device), (user, DAY, 0, 0.0, 1, device)]
    return spark.createDataFrame(rows, SESSION).repartition(3)


def _alarm(treated, control):
    return abs(mean(treated) - mean(control)) > 1.96 * (variance(treated) / len(treated) + variance(control) / len(control)) ** 0.5


def test_sound_measurement_raises_few_alarms(spark):
    sessions = spark.range(20_000).selectExpr(
        "concat('u', id) AS user_pseudo_id", "date'2025-11-05' AS event_date", "cast(id % 7 = 0 AS int) AS converted",
        "19.99D AS revenue", "id % 23 AS pageviews", "concat('d', id % 5) AS device_type",
    )
    got = {r.metric_name: r.false_alarm_rate for r in false_alarm_rates(sessions, spark.createDataFrame([_config("e")], EXPERIMENT_CONFIG_SCHEMA)).collect()}
    assert got["revenue"] == 0.0
    assert all(0.02 < got[m] < 0.08 for m in ("converted", "pageviews"))


def test_no_users_give_no_rows(spark, sessions):
    configs = spark.createDataFrame([_config("e")], EXPERIMENT_CONFIG_SCHEMA)
    assert false_alarm_rates(sessions.where("user_pseudo_id is null"), configs).count() == 0
