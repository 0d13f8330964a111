"""What users did in the arm that they were shown, told per user.

Arms are drawn for users, not sessions, so all errors here are taken over users.
Sessions are summed per user first, which also leaves a busy user few rows in
the joins.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.operators.assignment import CONTROL, TREATMENT, sessions_in_window
from cohortforge.operators.exposures import USER_KEYS, chi_square_tail
from cohortforge.operators.metrics import RESULT_COLUMNS, metric_table
from cohortforge.operators.slices import join_in_slices
from cohortforge.runtime import checkpointed

#: Smaller chances are reported as zero.
LEAST_CHANCE = 1e-9
SEGMENTS = ("device_type", "country", "traffic_source", "traffic_medium")
_SEGMENT_KEYS = ("experiment_id", "segment_col", "segment_value")
#: Rows of users and their kinds of session that one task splits by segment and sums up.
ROWS_IN_TASK = 100_000
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000
_SIDES = (("control", CONTROL), ("treatment", TREATMENT))


def two_sided_chance(z: Column) -> Column:
    """Chance that a standard normal variable is at least as far from zero; tiny chances are zero."""
    chance = chi_square_tail(z * z)
    return F.when(chance < LEAST_CHANCE, 0.0).otherwise(chance)


def _variance(n: Column, total: Column, squares: Column) -> Column:
    """Sample variance from sums; what rounding leaves of none is none."""
    spread = squares - total * total / n
    return F.when(n > 1, F.when(spread > squares * 1e-12, spread / (n - 1)).otherwise(0.0))


# From the first exposure on


def lifts_since_exposure(windowed: DataFrame, arms: DataFrame) -> DataFrame:
    """The scorecard over sessions that ended no earlier than their user first saw the arm.

    `windowed` has the sessions of each experiment's window, `arms` the variant
    and first_exposed_at (microseconds).  earlier_sessions counts the users'
    other sessions.
    """
    known = arms.where("first_exposed_at is not null").select(*USER_KEYS, "variant", "first_exposed_at")
    # One row a user on the side of the arms, whatever the number of experiments.
    seen = known.groupBy("user_pseudo_id").agg(F.map_from_entries(F.collect_list(F.struct(
        "experiment_id", F.struct("variant", "first_exposed_at")))).alias("seen"))
    joined = join_in_slices(windowed.where("user_pseudo_id is not null"), seen).withColumn("arm", F.try_element_at("seen", F.col("experiment_id")))
    counts = F.coalesce(F.col("session_end") >= F.col("arm.first_exposed_at"), F.lit(False))
    sessions = joined.where("arm is not null").select(*windowed.columns, F.col("arm.variant").alias("variant"), counts.alias("since"))
    sessions = checkpointed(sessions, "exposed_sessions")
    earlier = sessions.groupBy("experiment_id").agg(F.count_if(~F.col("since")).alias("earlier_sessions"))
    table = metric_table(sessions.where("since"), digits=None)
    return table.join(F.broadcast(earlier), "experiment_id").select("experiment_id", "tier", *RESULT_COLUMNS, "earlier_sessions")


# Day by day


def confidence_sequences(windowed: DataFrame, arms: DataFrame, alpha: float = 0.0025, prior_users: float = 1000.0) -> DataFrame:
    """Lift per user up to each day, with bounds that hold on all days at once.

    A fixed interval that is looked at every day will leave out zero sooner or
    later.  These are wider, by a factor that grows slowly with the users seen
    (a normal mixture whose weight is that of `prior_users`), so an experiment may
    be stopped on the first day that `stop` is true.

    A user's result is whether any session converted, or the sum of revenue, so
    far.  Each day changes the arms' sums by what it adds to its users' results.
    """
    days = windowed.where("event_date is not null").groupBy(*USER_KEYS, "event_date").agg(
        F.max("converted").cast("double").alias("converted"), F.sum("revenue").cast("double").alias("revenue")
    )
    days = days.join(arms.select(*USER_KEYS, "variant"), list(USER_KEYS))
    so_far = Window.partitionBy(*USER_KEYS).orderBy("event_date")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    rows = days.select(
        "experiment_id", "event_date", "variant", F.row_number().over(so_far).alias("_day"),
        F.coalesce(F.max("converted").over(before), F.lit(0.0)).alias("converted_old"),
        F.greatest(F.coalesce(F.max("converted").over(before), F.lit(0.0)), F.col("converted")).alias("converted_new"),
        F.coalesce(F.sum("revenue").over(before), F.lit(0.0)).alias("revenue_old"),
        (F.coalesce(F.sum("revenue").over(before), F.lit(0.0)) + F.col("revenue")).alias("revenue_new"),
    )
    metrics, added = ("converted", "revenue"), []
    for side, arm in _SIDES:
        own = F.col("variant") == arm
        added.append(F.count_if(own & (F.col("_day") == 1)).cast("double").alias(f"{side}_n"))
        for m in metrics:
            old, new = F.col(f"{m}_old"), F.col(f"{m}_new")
            added += [F.sum(F.when(own, new - old).otherwise(0.0)).alias(f"{side}_{m}"), F.sum(F.when(own, new * new - old * old).otherwise(0.0)).alias(f"{side}_{m}_squares")]
    daily = rows.groupBy("experiment_id", "event_date").agg(*added)
    # A row a day from here on.
    until = Window.partitionBy("experiment_id").orderBy("event_date")
    totals = daily.select("experiment_id", "event_date", *[F.sum(c).over(until).alias(c) for c in daily.columns[2:]])
    entries = [
        F.struct(F.lit(m).alias("metric_name"), *[
            f.alias(f"{side}{name}") for side, _ in _SIDES
            for name, f in (("_total", F.col(f"{side}_{m}")), ("_squares", F.col(f"{side}_{m}_squares")))
        ])
        for m in metrics
    ]
    long = totals.select("experiment_id", "event_date", "control_n", "treatment_n", F.inline(F.array(*entries)))
    mean = {side: F.when(F.col(f"{side}_n") > 0, F.try_divide(f"{side}_total", f"{side}_n")) for side, _ in _SIDES}
    error = F.sqrt(sum(F.try_divide(_variance(*(F.col(f"{side}_{c}") for c in ("n", "total", "squares"))), F.col(f"{side}_n")) for side, _ in _SIDES))
    g = 1 + (F.col("control_n") + F.col("treatment_n")) / prior_users
    lifts = long.select(
        "experiment_id", "event_date", "metric_name", "control_n", "treatment_n",
        mean["control"].alias("control_mean"), mean["treatment"].alias("treatment_mean"),
        (mean["treatment"] - mean["control"]).alias("absolute_lift"), (error * F.sqrt(g / (g - 1) * F.log(g / alpha))).alias("_reach"),
    )
    lower, upper = F.col("absolute_lift") - F.col("_reach"), F.col("absolute_lift") + F.col("_reach")
    out = F.coalesce((lower > 0) | (upper < 0), F.lit(False))
    ever = F.max(out).over(Window.partitionBy("experiment_id", "metric_name").orderBy("event_date"))
    return lifts.select(
        "experiment_id", "event_date", "metric_name", *[F.col(f"{s}_n").cast("bigint").alias(f"{s}_n") for s, _ in _SIDES],
        "control_mean", "treatment_mean", "absolute_lift", lower.alias("lower"), upper.alias("upper"), ever.alias("stop"),
    )


# Steps in order


def steps_reached(events: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """user_pseudo_id, session_id and how many of the steps the session took in order.

    `events` has those columns, event_name and event_timestamp.  Each step must
    come later than the one before.  The earliest way through is followed one
    step at a time, by a minimum that Spark combines before it shuffles, so a
    long session is never gathered.
    """
    keys, time = ["user_pseudo_id", "session_id"], F.col("event_timestamp")
    known = checkpointed(events.where(F.col("event_name").isin(*steps)).dropna(subset=keys), "funnel_events")
    reached = known.where(F.col("event_name") == steps[0]).groupBy(*keys).agg(F.min(time).alias("at"))
    levels = [reached.select(*keys, F.lit(1).alias("steps"))]
    for k, (_, name) in enumerate(pairwise(steps), start=2):
        later = known.where(F.col("event_name") == name).join(reached, keys).where(time > F.col("at"))
        reached = later.groupBy(*keys).agg(F.min(time).alias("at"))
        levels.append(reached.select(*keys, F.lit(k).alias("steps")))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.groupBy(*keys).agg(F.max("steps").alias("steps"))


def funnel_by_arm(sessions: DataFrame, reached: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """Sessions of each arm that reach each step; `sessions` have experiment_id and variant."""
    rows = sessions.join(reached, ["user_pseudo_id", "session_id"], "left")
    counts = [F.count_if(F.col("variant") == arm).alias(f"{side}_all") for side, arm in _SIDES]
    for k in range(1, len(steps) + 1):
        counts += [F.count_if((F.col("variant") == arm) & (F.col("steps") >= k)).alias(f"{side}_{k}") for side, arm in _SIDES]
    entries = [
        F.struct(F.lit(k).alias("step"), F.lit(name).alias("event_name"), *[F.col(f"{side}_{k}").alias(f"{side}_sessions") for side, _ in _SIDES])
        for k, name in enumerate(steps, start=1)
    ]
    long = rows.groupBy("experiment_id").agg(*counts).select("experiment_id", "control_all", "treatment_all", F.inline(F.array(*entries)))
    rate = {side: F.try_divide(f"{side}_sessions", f"{side}_all") for side, _ in _SIDES}
    return long.select(
        "experiment_id", "step", "event_name", (F.col("control_sessions") + F.col("treatment_sessions")).alias("sessions"),
        "control_sessions", "treatment_sessions", rate["control"].alias("control_rate"), rate["treatment"].alias("treatment_rate"),
        (rate["treatment"] - rate["control"]).alias("absolute_lift"),
    )


# Within segments


def user_segments(windowed: DataFrame, arms: DataFrame) -> DataFrame:
    """What each exposed user did in sessions with each value of each segment column."""
    per_kind = windowed.groupBy(*USER_KEYS, *SEGMENTS).agg(
        F.max("converted").cast("double").alias("converted"), *[F.sum(c).cast("double").alias(c) for c in ("revenue", "pageviews")]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("segment_col"), F.col(c).alias("segment_value")) for c in SEGMENTS])
    kinds = checkpointed(per_kind.join(arms.select(*USER_KEYS, "variant"), list(USER_KEYS)), "user_segments")
    # A task holds a sum for each user and segment, much more than it reads, so tasks grow in number and not in size.
    dealt = kinds.repartition(kinds.count() // ROWS_IN_TASK + 1, *USER_KEYS)
    return dealt.select("*", F.inline(pairs)).groupBy(*_SEGMENT_KEYS, "user_pseudo_id", "variant").agg(
        F.max("converted").alias("converted"), F.sum("revenue").alias("revenue"), F.sum("pageviews").alias("pageviews")
    )


def segment_effects(windowed: DataFrame, arms: DataFrame, least_users: int = 30, level: float = 0.05) -> DataFrame:
    """Lifts per user within each value of the segment columns, and which of them are real.

    With many segments and metrics some lifts look large by chance.  Adjusted
    p-values (Benjamini and Hochberg's step-up) keep the expected share of false
    findings among those called real at `level` in each experiment.
    """
    keys, users = list(_SEGMENT_KEYS), user_segments(windowed, arms)
    metrics = ("converted", "revenue", "pageviews")
    aggregates = []
    for side, arm in _SIDES:
        own = F.col("variant") == arm
        aggregates.append(F.count_if(own).alias(f"{side}_n"))
        for m in metrics:
            aggregates += [F.avg(F.when(own, F.col(m))).alias(f"{side}_{m}"), F.var_samp(F.when(own, F.col(m))).alias(f"{side}_{m}_var")]
    entries = []
    for m in metrics:
        error = F.sqrt(F.try_divide(f"control_{m}_var", "control_n") + F.try_divide(f"treatment_{m}_var", "treatment_n"))
        entries.append(F.struct(F.lit(m).alias("metric_name"), (F.col(f"treatment_{m}") - F.col(f"control_{m}")).alias("absolute_lift"), error.alias("error")))
    rows = users.groupBy(*keys).agg(*aggregates).select(*keys, "control_n", "treatment_n", F.inline(F.array(*entries)))
    enough = (F.col("control_n") >= max(2, least_users)) & (F.col("treatment_n") >= max(2, least_users)) & (F.col("error") > 0)
    chance = two_sided_chance(F.when(enough, F.col("absolute_lift") / F.col("error")))
    rows = checkpointed(rows.withColumn("p_value", chance), "segment_lifts")
    # A row a segment and metric from here on.
    tested = Window.partitionBy("experiment_id", F.col("p_value").isNull()).orderBy("p_value")
    share = F.col("p_value") * F.count("p_value").over(Window.partitionBy("experiment_id")) / F.count("p_value").over(tested)
    adjusted = F.least(F.min("_share").over(tested.rangeBetween(Window.currentRow, Window.unboundedFollowing)), F.lit(1.0))
    found = rows.withColumn("_share", share).withColumn("adjusted_p_value", F.when(F.col("p_value").isNotNull(), adjusted))
    return found.select(
        *keys, "metric_name", "control_n", "treatment_n", "absolute_lift", "p_value", "adjusted_p_value",
        F.coalesce(F.col("adjusted_p_value") <= level, F.lit(False)).alias("real"),
    )


# Pairs of experiments


def experiment_interactions(windowed: DataFrame, arms: DataFrame) -> DataFrame:
    """Whether one experiment's lift depends on the other's arm, for each two that shared users and days."""
    days = windowed.groupBy(*USER_KEYS, "event_date").agg(F.max("converted").cast("double").alias("converted"), F.sum("revenue").cast("double").alias("revenue"))
    own = F.struct("experiment_id", "variant")
    # A user's day has one entry for each experiment that runs on it.
    shared = days.join(arms.select(*USER_KEYS, "variant"), list(USER_KEYS)).groupBy("user_pseudo_id", "event_date").agg(
        F.array_sort(F.collect_list(own)).alias("a"), F.max("converted").alias("converted"), F.max("revenue").alias("revenue")
    )
    both = shared.withColumn("b", F.col("a")).select("user_pseudo_id", "converted", "revenue", "b", F.explode("a").alias("a"))
    both = both.select("user_pseudo_id", "converted", "revenue", "a", F.explode("b").alias("b")).where("a.experiment_id < b.experiment_id")
    keys = ["experiment_a", "experiment_b"]
    users = both.groupBy(
        F.col("a.experiment_id").alias(keys[0]), F.col("b.experiment_id").alias(keys[1]), "user_pseudo_id",
        F.col("a.variant").alias("arm_a"), F.col("b.variant").alias("arm_b"),
    ).agg(F.max("converted").alias("converted"), F.sum("revenue").alias("revenue"))
    metrics, groups = ("converted", "revenue"), [(a, b) for _, a in _SIDES for _, b in _SIDES]
    aggregates = [F.count("*").alias("users")]
    for a, b in groups:
        inside = (F.col("arm_a") == a) & (F.col("arm_b") == b)
        aggregates.append(F.count_if(inside).alias(f"{a}_{b}_n"))
        for m in metrics:
            aggregates += [F.avg(F.when(inside, F.col(m))).alias(f"{a}_{b}_{m}"), F.var_samp(F.when(inside, F.col(m))).alias(f"{a}_{b}_{m}_var")]
    entries = []
    for m in metrics:
        in_control, in_treatment = (F.col(f"{TREATMENT}_{b}_{m}") - F.col(f"{CONTROL}_{b}_{m}") for _, b in _SIDES)
        error = F.sqrt(sum(F.try_divide(f"{a}_{b}_{m}_var", f"{a}_{b}_n") for a, b in groups))
        entries.append(F.struct(
            F.lit(m).alias("metric_name"), in_control.alias("lift_in_control"), in_treatment.alias("lift_in_treatment"),
            (in_treatment - in_control).alias("interaction"), error.alias("standard_error"),
        ))
    rows = users.groupBy(*keys).agg(*aggregates).select(*keys, "users", F.inline(F.array(*entries)))
    z = F.when(F.col("standard_error") > 0, F.col("interaction") / F.col("standard_error"))
    return rows.select(*keys, "metric_name", "users", "lift_in_control", "lift_in_treatment", "interaction", "standard_error", two_sided_chance(z).alias("p_value"))


# Weeks after the first exposure


def retention_by_arm(sessions: DataFrame, arms: DataFrame) -> DataFrame:
    """Share of each arm's users that came back in each week after they first saw it.

    Only users whose week had ended when the last session began count.
    """
    known = checkpointed(arms.where("first_exposed_at is not null").select(*USER_KEYS, "variant", "first_exposed_at"), "first_exposures")
    starts = checkpointed(sessions.where("session_start is not null").select("user_pseudo_id", "session_start"), "session_starts")
    last = starts.agg(F.max("session_start").alias("_last"))
    since = F.col("_last") - F.col("first_exposed_at")
    users = known.join(F.broadcast(last)).withColumn("weeks", F.floor(since / WEEK_MICROS) - 1)
    week = F.floor((F.col("session_start") - F.col("first_exposed_at")) / WEEK_MICROS)
    visits = join_in_slices(starts.where("user_pseudo_id is not null"), users).withColumn("week", week)
    back = visits.where((F.col("week") >= 1) & (F.col("week") <= F.col("weeks"))).select(*USER_KEYS, "variant", "week").distinct()
    returned = back.groupBy("experiment_id", "week").agg(*[F.count_if(F.col("variant") == arm).alias(f"{side}_back") for side, arm in _SIDES])
    # Users observed for at least a number of weeks: a running sum over a row a week.
    spans = users.where("weeks >= 1").groupBy("experiment_id", F.col("weeks").alias("span")).agg(
        *[F.count_if(F.col("variant") == arm).alias(side) for side, arm in _SIDES]
    )
    long_enough = returned.join(spans, "experiment_id").where("span >= week")
    rows = long_enough.groupBy("experiment_id", "week").agg(
        *[F.sum(side).alias(f"{side}_n") for side, _ in _SIDES], *[F.max(f"{side}_back").alias(f"{side}_back") for side, _ in _SIDES]
    )
    rate = {side: F.try_divide(f"{side}_back", f"{side}_n") for side, _ in _SIDES}
    return rows.select(
        "experiment_id", F.col("week").cast("bigint").alias("week"), "control_n", "treatment_n", rate["control"].alias("control_rate"),
        rate["treatment"].alias("treatment_rate"), (rate["treatment"] - rate["control"]).alias("absolute_lift"),
    )
