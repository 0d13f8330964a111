"""Experiments and effects defined in code.

They become rows of the same tables that configuration files hold, so every
operator takes either.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortforge.operators.assignment import require_experiment
from cohortforge.operators.effects import ADDITIVE, MULTIPLICATIVE, validate_effect_plans
from cohortforge.sources.tables import EFFECT_PLAN_SCHEMA, EXPERIMENT_CONFIG_SCHEMA


@dataclass(frozen=True)
class Experiment:
    """An experiment; a date that is None leaves the window open on that side."""

    experiment_id: str = "planned"
    experiment_name: str = "Planned experiment"
    hypothesis: str | None = None
    primary_metric: str = "conversion_rate"
    guardrail_metrics: tuple[str, ...] = ()
    treatment_split: float = 0.5
    stratify_by: tuple[str, ...] = ()
    start_date: date | None = date(2025, 11, 1)
    end_date: date | None = date(2025, 12, 31)
    seed: int = 42


@dataclass(frozen=True)
class Effect:
    """A change of a session column, in all treated sessions or those with one value of a segment column."""

    metric: str
    size: float
    kind: str = MULTIPLICATIVE
    segment_col: str | None = None
    segment_value: str | None = None


EXAMPLE_EFFECTS = (
    Effect("converted", 1.03),
    Effect("converted", 1.05, segment_col="device_type", segment_value="mobile"),
    Effect("revenue", 1.02),
    Effect("pageviews", 0.97, segment_col="device_type", segment_value="desktop"),
    Effect("add_to_cart_events", 1.02),
    Effect("session_duration_sec", 5.0, ADDITIVE),
)


def experiment_table(spark: SparkSession, experiment: Experiment) -> DataFrame:
    """The experiment as a configuration row; an error says why it cannot run."""
    row = tuple(getattr(experiment, name) for name in EXPERIMENT_CONFIG_SCHEMA.fieldNames())
    return require_experiment(spark.createDataFrame([row], EXPERIMENT_CONFIG_SCHEMA), experiment.experiment_id)


def effect_table(spark: SparkSession, experiment: Experiment, effects: Sequence[Effect]) -> DataFrame:
    """The effects as plan rows, numbered from 1; an error lists the invalid ones with their reasons."""
    rows = [
        (experiment.experiment_id, i, e.metric, e.kind, float(e.size), e.segment_col, e.segment_value)
        for i, e in enumerate(effects, 1)
    ]
    table = spark.createDataFrame(rows, EFFECT_PLAN_SCHEMA)
    wrong = validate_effect_plans(table).where("not valid").orderBy("effect_order").collect()
    if wrong:
        raise ValueError("invalid effects: " + ", ".join(f"{r.effect_order} ({r.reason})" for r in wrong))
    return table
