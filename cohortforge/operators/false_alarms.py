"""How often a test of the lift raises an alarm although the treatment does nothing.

The arms are drawn again many times by the rules of enrolment, and each draw is
tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.arm_draws import GROUP, treated_moments
from cohortforge.operators.assignment import sessions_in_window, strata_columns, user_strata, valid_experiments
from cohortforge.runtime import checkpointed

#: A lift this many standard errors from zero raises an alarm.
ALARM = 1.96


def result_counts(sessions: DataFrame, configs: DataFrame) -> DataFrame:
    """GROUP, value and n: how many eligible users of a stratum have each result.

    A user's result is whether any session converted, and the sum of revenue and
    of pageviews.  Revenue is rounded to six digits, so that sums taken in another order are equal.
    """
    windowed = sessions_in_window(sessions, configs)
    keys = ["experiment_id", "user_pseudo_id"]
    strata = user_strata(windowed, strata_columns(configs, sessions)).select(*keys, "stratum")
    results = windowed.where("user_pseudo_id is not null").groupBy(*keys).agg(
        F.max("converted").alias("converted"), F.round(F.sum("revenue"), 6).alias("revenue"), F.sum("pageviews").alias("pageviews")
    )
    entries = [F.struct(F.lit(m).alias("metric_name"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value")) for m in ("converted", "revenue", "pageviews")]
    rows = strata.join(results, keys).select("experiment_id", "stratum", F.inline(F.array(*entries)))
    return rows.groupBy(*GROUP, "value").agg(F.count("*").alias("n"))


def _mean_and_error(n: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """An arm's mean and the square of its standard error."""
    return total / n, F.greatest(squares - total * total / n, F.lit(0.0)) / (n - 1) / n


def false_alarm_rates(sessions: DataFrame, configs: DataFrame, redraws: int = 1000, seed: int = 42) -> DataFrame:
    """Share of redraws in which the arms' means per user differ by more than 1.96 standard errors.

    Sound measurement gives about 0.05.  One row per valid experiment with
    eligible users and metric; each metric has draws of its own.  The rate is null
    if an arm has fewer than two users.
    """
    valid = valid_experiments(configs)
    counts = checkpointed(result_counts(sessions, valid), "result_counts")
    # Values count from the least one: users who are all alike then differ by exactly nothing.
    group = ["experiment_id", "metric_name"]
    value = F.col("value") - F.col("least")
    counts = counts.join(F.broadcast(counts.groupBy(*group).agg(F.min("value").alias("least"))), group).select(
        *GROUP, F.lit(1.0).alias("count"), value.alias("total"), (value * value).alias("squares"), "n"
    )
    strata = counts.where("metric_name = 'converted'").groupBy("experiment_id", "stratum").agg(F.sum("n").alias("n"))
    strata = strata.join(F.broadcast(valid.select("experiment_id", "treatment_split")), "experiment_id")
    quotas = strata.select("experiment_id", "stratum", "n", F.floor(F.col("n").cast("double") * F.col("treatment_split")).alias("quota"))
    arms = quotas.groupBy("experiment_id").agg(F.sum("n").alias("users"), F.sum("quota").alias("treated_users"))
    everyone = counts.groupBy(*group).agg(*[F.sum(F.col("n") * F.col(m)).alias(f"all_{m}") for m in ("total", "squares")])
    drawn = treated_moments(counts, quotas.drop("n"), redraws, seed).join(F.broadcast(everyone), group).join(F.broadcast(arms), "experiment_id")
    enough = (F.col("treated_users") > 1) & (F.col("users") - F.col("treated_users") > 1)
    sides = (
        (F.when(enough, F.col("treated_users")), F.col("total"), F.col("squares")),
        (F.when(enough, F.col("users") - F.col("treated_users")), F.col("all_total") - F.col("total"), F.col("all_squares") - F.col("squares")),
    )
    (treated, error), (control, other_error) = (_mean_and_error(*side) for side in sides)
    alarm = F.abs(treated - control) > ALARM * F.sqrt(error + other_error)
    return drawn.groupBy("experiment_id", "metric_name", "users", "treated_users").agg(F.avg(alarm.cast("double")).alias("false_alarm_rate"))
