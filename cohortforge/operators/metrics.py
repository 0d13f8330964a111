"""Arm comparison: per-session means, lifts and the three-tier scorecard.

All metrics of an experiment come from one aggregate over its sessions
(conditional means per arm), then are unpivoted into rows.  Only the
per-experiment partial sums cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.operators.assignment import CONTROL, TREATMENT, assign_variants, sessions_in_window, user_strata, valid_experiments

# (tier, metric name, session column averaged), in scorecard order.
MEAN_METRICS = (
    ("primary", "conversion_rate", "converted"),
    ("primary", "revenue_per_session", "revenue"),
    ("secondary", "add_to_cart_rate", "add_to_cart_events"),
    ("secondary", "avg_pageviews", "pageviews"),
    ("secondary", "avg_session_duration", "session_duration_sec"),
    ("secondary", "avg_engagement_score", "engagement_score"),
    ("guardrail", "bounce_rate", "is_bounce_proxy"),
    ("guardrail", "session_depth", "pageviews"),
)
VOLATILITY_METRIC = ("guardrail", "revenue_volatility")
ROUND_DIGITS = 6

RESULT_COLUMNS = (
    "metric_name",
    "control_mean",
    "treatment_mean",
    "absolute_lift",
    "relative_lift",
    "control_n",
    "treatment_n",
)


def _arm(name: str) -> Column:
    return F.col("variant") == name


def _entry(order: int, tier: str, name: str, c_mean, t_mean, c_n, t_n, volatility: bool) -> Column:
    return F.struct(
        F.lit(order).alias("_order"),
        F.lit(tier).alias("tier"),
        F.lit(name).alias("metric_name"),
        c_mean.cast("double").alias("control_mean"),
        t_mean.cast("double").alias("treatment_mean"),
        c_n.alias("control_n"),
        t_n.alias("treatment_n"),
        F.lit(volatility).alias("_volatility"),
    )


def metric_table(
    sessions: DataFrame,
    metrics: Sequence[tuple[str, str, str]] = MEAN_METRICS,
    volatility: bool = True,
    group_cols: Sequence[str] = ("experiment_id",),
    digits: int | None = ROUND_DIGITS,
    undefined: bool = False,
) -> DataFrame:
    """Rows of (group..., tier, metric_name, means, lifts, arm sizes).

    Means are per session and skip nulls while arm sizes count every
    session of the arm; other variant labels are ignored.  Both lifts are null
    when an arm is empty; else relative lift is 0 when the control mean is 0.  Revenue volatility holds the sample
    deviation of revenue over sessions with revenue > 0 and their counts;
    its row is dropped when an arm has no such session, unless `undefined` asks
    for it.  Values are rounded half to even to `digits` decimals, if given,
    after the lifts are computed.
    """
    group_cols = list(group_cols)
    ctrl, treat = _arm(CONTROL), _arm(TREATMENT)
    aggs = [F.count_if(ctrl).alias("_cn"), F.count_if(treat).alias("_tn")]
    entries = []
    for i, (tier, name, column) in enumerate(metrics):
        aggs += [F.avg(F.when(ctrl, F.col(column))).alias(f"_c{i}"), F.avg(F.when(treat, F.col(column))).alias(f"_t{i}")]
        entries.append(_entry(i, tier, name, F.col(f"_c{i}"), F.col(f"_t{i}"), F.col("_cn"), F.col("_tn"), False))
    if volatility:
        buyer = F.col("revenue") > 0
        aggs += [
            F.stddev_samp(F.when(ctrl & buyer, F.col("revenue"))).alias("_cv"),
            F.stddev_samp(F.when(treat & buyer, F.col("revenue"))).alias("_tv"),
            F.count_if(ctrl & buyer).alias("_cvn"),
            F.count_if(treat & buyer).alias("_tvn"),
        ]
        tier, name = VOLATILITY_METRIC
        entries.append(
            _entry(len(metrics), tier, name, F.col("_cv"), F.col("_tv"), F.col("_cvn"), F.col("_tvn"), True)
        )
    stats = sessions.groupBy(*group_cols).agg(*aggs)
    rows = stats.select(*group_cols, F.inline(F.array(*entries)))
    if not undefined:
        rows = rows.where(~F.col("_volatility") | ((F.col("control_n") > 0) & (F.col("treatment_n") > 0)))
    c, t = F.col("control_mean"), F.col("treatment_mean")
    absolute = t - c
    relative = F.when(
        F.col("_volatility"), F.when(c > 0, F.try_divide(absolute, c)).otherwise(F.lit(0.0))
    ).otherwise(F.when(absolute.isNull(), None).when(c == 0, F.lit(0.0)).otherwise(F.try_divide(absolute, c)))

    def shown(value: Column) -> Column:
        return value if digits is None else F.bround(value, digits)

    rounded = rows.select(
        *group_cols,
        "_order",
        "tier",
        "metric_name",
        shown(c).alias("control_mean"),
        shown(t).alias("treatment_mean"),
        shown(absolute).alias("absolute_lift"),
        shown(relative).alias("relative_lift"),
        F.col("control_n").cast("bigint").alias("control_n"),
        F.col("treatment_n").cast("bigint").alias("treatment_n"),
    )
    return rounded.orderBy(*group_cols, "_order").drop("_order")


def experiment_scorecard(assigned: DataFrame) -> DataFrame:
    """Nine metrics in three tiers per experiment (eight if volatility is undefined)."""
    return metric_table(assigned).select("experiment_id", "tier", *RESULT_COLUMNS)


def scorecard_by_tier(scorecard: DataFrame) -> DataFrame:
    """One row per experiment with a list of metrics per tier, in scorecard order."""
    names = F.array(*[F.lit(name) for _, name, _ in MEAN_METRICS], F.lit(VOLATILITY_METRIC[1]))
    entry = F.struct(F.array_position(names, F.col("metric_name")).alias("place"), F.struct(*RESULT_COLUMNS).alias("entry"))

    def listed(tier: str) -> Column:
        # At most nine rows an experiment.
        rows = F.array_sort(F.collect_list(F.when(F.col("tier") == tier, entry)))
        return F.transform(rows, lambda r: r["entry"]).alias(tier)

    return scorecard.groupBy("experiment_id").agg(*[listed(t) for t in ("primary", "secondary", "guardrail")])


def stratum_lifts(sessions: DataFrame, configs: DataFrame, column: str) -> DataFrame:
    """Enrol each valid experiment stratified by `column` alone and compare conversion within its values.

    Sessions are summed per user before the arms are joined.
    """
    valid = valid_experiments(configs).withColumn("stratify_by", F.array(F.lit(column)))
    windowed = sessions_in_window(sessions, valid)
    arms = assign_variants(user_strata(windowed, [column]), valid)
    converted = windowed.groupBy("experiment_id", "user_pseudo_id").agg(F.sum("converted").alias("converted"))
    aggregates = []
    for arm in (CONTROL, TREATMENT):
        own = _arm(arm)
        rate = F.try_divide(F.sum(F.when(own, F.col("converted"))), F.sum(F.when(own, F.col("sessions"))))
        aggregates.append(rate.alias(f"{arm}_rate"))
    c, t = F.col("control_rate"), F.col("treatment_rate")
    return (
        arms.join(converted, ["experiment_id", "user_pseudo_id"])
        .groupBy("experiment_id", "stratum")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(_arm(TREATMENT)).alias("treated_users"),
            F.sum("sessions").alias("sessions"),
            *aggregates,
        )
        .withColumn("relative_lift", F.when((t - c).isNull(), None).when(c == 0, 0.0).otherwise(F.try_divide(t - c, c)))
    )


def compare_metric(assigned: DataFrame, column: str = "pageviews", metric_name: str | None = None) -> DataFrame:
    """Compare any numeric session column between the arms of each experiment."""
    name = metric_name or column
    table = metric_table(assigned, [("", name, column)], volatility=False)
    return table.select("experiment_id", *RESULT_COLUMNS)


def single_metric(assigned: DataFrame, metric_name: str) -> DataFrame:
    """One named scorecard metric per experiment."""
    if metric_name == VOLATILITY_METRIC[1]:
        table = metric_table(assigned, [], volatility=True)
    else:
        chosen = [m for m in MEAN_METRICS if m[1] == metric_name]
        if not chosen:
            raise ValueError(f"unknown metric: {metric_name}")
        table = metric_table(assigned, chosen, volatility=False)
    return table.select("experiment_id", *RESULT_COLUMNS)


INTERVAL_COLUMNS = (
    "metric_name",
    "control_mean",
    "treatment_mean",
    "absolute_lift",
    "std_error",
    "ci_lower",
    "ci_upper",
    "z_stat",
    "control_n",
    "treatment_n",
)


def interval_totals(sessions: DataFrame, by: Sequence[str], metrics: Sequence[tuple[str, str, str]] = MEAN_METRICS) -> DataFrame:
    """Sum and number of the values behind each metric, per combination of the `by` columns."""
    totals = []
    for i, (_, _, column) in enumerate(metrics):
        totals += [F.sum(F.col(column).cast("double")).alias(f"_s{i}"), F.count(column).alias(f"_c{i}")]
    return sessions.groupBy(*by).agg(*totals)


def metric_intervals(
    assigned: DataFrame,
    metrics: Sequence[tuple[str, str, str]] = MEAN_METRICS,
    confidence: float = 0.95,
    group_cols: Sequence[str] = ("experiment_id",),
) -> DataFrame:
    """`user_intervals` of sessions that have their user's arm."""
    users = interval_totals(assigned, [*group_cols, "variant", "user_pseudo_id"], metrics)
    return user_intervals(users, metrics, confidence, group_cols)


def user_intervals(
    users: DataFrame,
    metrics: Sequence[tuple[str, str, str]] = MEAN_METRICS,
    confidence: float = 0.95,
    group_cols: Sequence[str] = ("experiment_id",),
) -> DataFrame:
    """Normal-approximation confidence interval of each metric's absolute lift.

    Per group and metric: the arm means (nulls skipped), the lift, its
    standard error, the two-sided interval lift -/+ z * se at `confidence`, and
    the z statistic lift / se.  Users are randomised, not sessions, and one
    user's sessions resemble each other.  An arm's mean is therefore taken as a
    ratio of user totals, sum s_u / sum c_u, whose variance is
    k / (k - 1) * sum (s_u - mean * c_u)^2 / (sum c_u)^2 over its k users.
    `control_n` and `treatment_n` count the non-null values behind each mean.
    The error, interval and statistic are null when an arm has fewer than two
    users; the statistic is also null when the error is 0.  `users` has a row of
    `interval_totals` and the variant for each user, who so is one row in any
    join that adds the arm.  Values are rounded half to even to 6 decimals after computing.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must be between 0 and 1, got {confidence}")
    z = NormalDist().inv_cdf(0.5 + confidence / 2)
    group_cols = list(group_cols)
    ctrl, treat = _arm(CONTROL), _arm(TREATMENT)
    aggs, entries = [], []
    for i, (_, name, _) in enumerate(metrics):
        s, c = F.col(f"_s{i}"), F.col(f"_c{i}").cast("double")
        fields = []
        for arm, side in ((ctrl, "c"), (treat, "t")):
            # The products of user totals that the variance of their ratio needs.
            sums = {"s": s, "n": c, "ss": s * s, "sc": s * c, "cc": c * c}
            aggs += [F.sum(F.when(arm & (c > 0), x)).alias(f"_{side}_{k}{i}") for k, x in sums.items()]
            aggs.append(F.count_if(arm & (c > 0)).alias(f"_{side}_k{i}"))
            total, n, ss, sc, cc, k = (F.col(f"_{side}_{x}{i}") for x in ("s", "n", "ss", "sc", "cc", "k"))
            mean = F.try_divide(total, n)
            spread = F.greatest(ss - 2 * mean * sc + mean * mean * cc, F.lit(0.0))
            fields += [
                mean.alias(f"_{side}_mean"),
                F.when(k > 1, spread * k / (k - 1) / (n * n)).alias(f"_{side}_var"),
                F.coalesce(n, F.lit(0.0)).alias(f"_{side}_n"),
            ]
        entries.append(F.struct(F.lit(i).alias("_order"), F.lit(name).alias("metric_name"), *fields))
    rows = users.groupBy(*group_cols).agg(*aggs).select(*group_cols, F.inline(F.array(*entries)))
    named = {"_c_mean": "control_mean", "_t_mean": "treatment_mean", "_c_n": "control_n", "_t_n": "treatment_n"}
    rows = rows.withColumnsRenamed(named)
    lift = F.col("treatment_mean") - F.col("control_mean")
    se = F.sqrt(F.col("_c_var") + F.col("_t_var"))
    with_se = rows.select("*", lift.alias("_lift"), se.alias("_se"))
    l, e = F.col("_lift"), F.col("_se")
    return with_se.select(
        *group_cols,
        "metric_name",
        F.bround("control_mean", ROUND_DIGITS).alias("control_mean"),
        F.bround("treatment_mean", ROUND_DIGITS).alias("treatment_mean"),
        F.bround(l, ROUND_DIGITS).alias("absolute_lift"),
        F.bround(e, ROUND_DIGITS).alias("std_error"),
        F.bround(l - F.lit(z) * e, ROUND_DIGITS).alias("ci_lower"),
        F.bround(l + F.lit(z) * e, ROUND_DIGITS).alias("ci_upper"),
        F.bround(F.when(e > 0, l / e), ROUND_DIGITS).alias("z_stat"),
        F.col("control_n").cast("bigint").alias("control_n"),
        F.col("treatment_n").cast("bigint").alias("treatment_n"),
        "_order",
    ).orderBy(*group_cols, "_order").drop("_order")
