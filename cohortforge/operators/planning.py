"""Which effects an experiment could detect, judged before launch from past sessions."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.assignment import _column_lookup, sessions_in_window
from cohortforge.operators.effects import MULTIPLICATIVE, require_effect_columns


def detectable_effects(
    sessions: DataFrame, configs: DataFrame, plan: DataFrame, significance: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Each planned effect beside the least lift that its experiment would detect.

    The sessions are those of known users in the experiment's window and the
    effect's segment.  Users are randomised, so the spread is taken over users:
    the metric's total less what their number of sessions leads one to expect.
    An effect without sessions has 0 users and no other result.
    """
    require_effect_columns(plan, sessions)
    names = plan.select("metric", "segment_col").distinct().collect()
    metrics = sorted({r.metric for r in names})
    segments = sorted({r.segment_col for r in names} - {None})
    rows = sessions_in_window(sessions.where("user_pseudo_id is not null"), configs).join(F.broadcast(plan), "experiment_id")
    value = F.coalesce(*[F.when(F.col("metric") == m, F.col(m).cast("double")) for m in metrics], F.lit(None).cast("double"))
    inside = F.col("segment_col").isNull() | (_column_lookup(F.col("segment_col"), segments) == F.col("segment_value"))
    keys = ["experiment_id", "effect_order"]
    users = rows.where(inside).groupBy(*keys, "user_pseudo_id").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("s"), F.count(value).alias("k"), F.count(F.lit(1)).cast("double").alias("c")
    )
    s, c = F.col("s"), F.col("c")
    sums = users.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"),
        F.try_divide(F.sum(s), F.sum("k")).alias("baseline_mean"),
        F.avg(s * s).alias("ss"),
        F.avg(s * c).alias("sc"),
        F.avg(c * c).alias("cc"),
        F.avg(c).alias("sessions"),
    )
    mean, split = F.col("baseline_mean"), F.col("treatment_split")
    spread = F.greatest(F.col("ss") - 2 * mean * F.col("sc") + mean * mean * F.col("cc"), F.lit(0.0))
    variance = spread / (F.col("sessions") * F.col("sessions"))
    factor = round(NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(power), 6)
    least = F.lit(factor) * F.sqrt(F.try_divide(variance, F.col("users") * split * (1 - split)))
    size = F.col("effect_size")
    planned = F.when(mean.isNotNull(), F.when(F.col("effect_type") == MULTIPLICATIVE, mean * (size - 1)).otherwise(size))
    segment = F.when(F.col("segment_col").isNull(), "global").otherwise(F.concat("segment_col", F.lit(" = "), "segment_value"))
    judged = (
        plan.join(F.broadcast(configs.select("experiment_id", "treatment_split")), "experiment_id")
        .join(sums, keys, "left")
        .withColumn("planned_lift", planned)
        .withColumn("minimum_detectable_lift", least)
    )
    return judged.select(
        "effect_order",
        "metric",
        segment.alias("segment"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        "baseline_mean",
        "planned_lift",
        "minimum_detectable_lift",
        (F.abs("planned_lift") >= F.col("minimum_detectable_lift")).alias("detectable"),
    )
