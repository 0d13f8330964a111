"""Significance of lifts by drawing the arms again.

If the treatment did nothing, any other choice of as many treated users would
have been as good.  The p-value of a lift is the share of such choices whose
lift is at least as far from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.arm_draws import GROUP, MOMENTS, treated_moments
from cohortforge.operators.assignment import TREATMENT
from cohortforge.operators.metrics import MEAN_METRICS, RESULT_COLUMNS, VOLATILITY_METRIC, metric_table
from cohortforge.runtime import checkpointed

#: Metrics of which less is better.
LESS_IS_BETTER = ("bounce_rate", "revenue_volatility")
#: Lifts that differ by less are equal.
TIE = 1e-9
#: Users' sums are rounded to this many digits, so that sums taken in another order are equal.
_DIGITS = 10
_VOLATILITY = VOLATILITY_METRIC[1]


def user_results(sessions: DataFrame, metrics: DataFrame) -> DataFrame:
    """GROUP, MOMENTS, `n` and `treated`: how many users, and treated ones, have each result.

    `metrics` (experiment_id, metric_name) says which are wanted.  A result holds
    number and sum of a user's values, for volatility of positive revenues with their squares.
    """
    revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    columns = {c: F.col(c) for _, _, c in MEAN_METRICS}
    sums = [F.struct(F.count(v), F.sum(v), F.lit(0.0)).alias(f"_{c}") for c, v in columns.items()]
    sums.append(F.struct(F.count(revenue), F.sum(revenue), F.sum(revenue * revenue)).alias("_buyers"))
    users = sessions.groupBy("experiment_id", "user_pseudo_id", "variant").agg(*sums)
    sources = {name: f"_{column}" for _, name, column in MEAN_METRICS} | {_VOLATILITY: "_buyers"}

    def result(name: str, source: str) -> Column:
        numbers = [F.round(F.coalesce(F.col(f"{source}.col{i}").cast("double"), F.lit(0.0)), _DIGITS) for i in (1, 2, 3)]
        return F.struct(F.lit(name).alias("metric_name"), *[n.alias(m) for n, m in zip(numbers, MOMENTS)])

    rows = users.select("experiment_id", "variant", F.inline(F.array(*[result(*s) for s in sources.items()])))
    wanted = rows.join(F.broadcast(metrics.select("experiment_id", "metric_name").distinct()), ["experiment_id", "metric_name"])
    return wanted.withColumn("stratum", F.lit("")).groupBy(*GROUP, *MOMENTS).agg(
        F.count("*").alias("n"), F.count_if(F.col("variant") == TREATMENT).alias("treated")
    )


def _measure(count: Column, total: Column, squares: Column) -> Column:
    """An arm's mean, or for volatility its sample deviation; null without enough values."""
    spread = F.greatest(squares - F.try_divide(total * total, count), F.lit(0.0))
    deviation = F.when(count > 1, F.sqrt(F.try_divide(spread, count - 1)))
    return F.when(F.col("metric_name") == _VOLATILITY, deviation).otherwise(F.try_divide(total, count))


def lift_p_values(results: DataFrame, lifts: DataFrame, redraws: int = 1000, seed: int = 42) -> DataFrame:
    """(experiment_id, metric_name, p_value) for the real `lifts` (absolute_lift) of users with `results` (see `user_results`).

    Equal input gives equal p-values.  Redraws without a lift don't count.  `results` is read several times.
    """
    keys = ["experiment_id", "metric_name"]
    everyone = results.groupBy(*keys).agg(*[F.sum(F.col("n") * F.col(m)).alias(f"all_{m}") for m in MOMENTS], F.sum("treated").alias("quota"))
    quotas = everyone.groupBy("experiment_id").agg(F.max("quota").alias("quota")).withColumn("stratum", F.lit(""))
    drawn = treated_moments(results.drop("treated"), quotas, redraws, seed).join(F.broadcast(everyone), keys)
    lift = _measure(*[F.col(m) for m in MOMENTS]) - _measure(*[F.col(f"all_{m}") - F.col(m) for m in MOMENTS])
    real = lifts.select(*keys, "absolute_lift").distinct()
    far = F.abs(lift) >= F.abs("absolute_lift") - TIE
    return drawn.join(F.broadcast(real), keys).groupBy(*keys).agg(F.avg(far.cast("double")).alias("p_value"))


def configured_metrics(configs: DataFrame) -> DataFrame:
    """Each experiment's primary and guardrail metrics; `known` tells whether the scorecard has one of that name."""

    def named(role: str, names: Column) -> Column:
        return F.transform(names, lambda m: F.struct(F.lit(role).alias("role"), m.alias("metric_name")))

    guardrails = F.coalesce("guardrail_metrics", F.array().cast("array<string>"))
    both = F.concat(named("primary", F.array("primary_metric")), named("guardrail", guardrails))
    rows = configs.select("experiment_id", F.inline(both)).where("metric_name is not null").distinct()
    return rows.withColumn("known", F.col("metric_name").isin(*[name for _, name, _ in MEAN_METRICS], _VOLATILITY))


def experiment_readout(sessions: DataFrame, configs: DataFrame, redraws: int = 1000, seed: int = 42) -> DataFrame:
    """Configured metrics of each experiment by arm, with lift, p-value and whether treatment did worse.

    `sessions` have the arm that their user saw.
    """
    table = checkpointed(metric_table(sessions, digits=None, undefined=True), "metrics")
    metrics = configured_metrics(configs).where("known")
    chances = lift_p_values(checkpointed(user_results(sessions, metrics), "user_results"), table, redraws, seed)
    lift = F.col("absolute_lift")
    worse = F.when(F.col("metric_name").isin(*LESS_IS_BETTER), lift > 0).otherwise(lift < 0)
    keys = ["experiment_id", "metric_name"]
    rows = metrics.join(table, keys).join(chances, keys, "left")
    return rows.select("experiment_id", "role", *RESULT_COLUMNS, worse.alias("worse"), "p_value")
