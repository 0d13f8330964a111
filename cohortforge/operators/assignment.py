"""Experiment enrolment: windows, eligible users, strata and arm assignment.

Experiments are rows of a configuration table, not a driver-side loop: every
operator carries `experiment_id` and runs all experiments in the same jobs.
Assignment is per user, so a user sees one arm in all of their sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.draws import uniform
from cohortforge.operators.cleaning import CLEAN_COLUMNS
from cohortforge.operators.ranking import exact_rank

CONTROL = "control"
TREATMENT = "treatment"
TOTAL = "total"
UNKNOWN_STRATUM = "unknown"
STRATUM_SEPARATOR = "|"

# Configuration fields carried next to each in-window session.
_CONFIG_FIELDS = ("experiment_name", "treatment_split", "stratify_by", "seed")


def validate_experiment_configs(configs: DataFrame) -> DataFrame:
    """One row per definition: can it run, and if not, the first reason why."""
    split = F.col("treatment_split")
    reason = (
        F.when(split.isNull() | (split < 0) | (split > 1) | F.isnan(split), F.lit("split_out_of_range"))
        .when(F.col("start_date") > F.col("end_date"), F.lit("empty_window"))
    )
    return configs.select("experiment_id", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_experiments(configs: DataFrame) -> DataFrame:
    checks = validate_experiment_configs(configs).where("valid").select("experiment_id")
    return configs.join(checks, "experiment_id", "left_semi")


def require_experiment(configs: DataFrame, experiment_id: str) -> DataFrame:
    """The single configuration row of `experiment_id`; errors when it cannot run.

    Reads one row of the small configuration table on the driver.
    """
    row = validate_experiment_configs(configs.where(F.col("experiment_id") == experiment_id)).first()
    if row is None:
        raise ValueError(f"unknown experiment: {experiment_id}")
    if not row["valid"]:
        raise ValueError(f"experiment {experiment_id} cannot run: {row['reason']}")
    return configs.where(F.col("experiment_id") == experiment_id)


def window_calendar(sessions: DataFrame, configs: DataFrame) -> DataFrame:
    """(day, experiment) pairs: the session dates that occur in each window.

    Bounds are inclusive and apply only when given.  A given bound excludes
    sessions without a date, so those only belong to experiments with no
    bounds at all (a null day).  There is a row per date that occurs and
    experiment, however far apart the dates are, so it can be broadcast.
    """
    fields = configs.select("experiment_id", "start_date", "end_date", *_CONFIG_FIELDS)
    days = sessions.select(F.col("event_date").alias("_day")).distinct()
    start, end, day = F.col("start_date"), F.col("end_date"), F.col("_day")
    inside = (start.isNull() | (day >= start)) & (end.isNull() | (day <= end))
    return days.join(F.broadcast(fields), inside).drop("start_date", "end_date")


def sessions_in_window(sessions: DataFrame, configs: DataFrame) -> DataFrame:
    """Each session once per experiment whose window contains its date,
    with the experiment's configuration fields attached."""
    calendar = window_calendar(sessions, configs)
    joined = sessions.join(F.broadcast(calendar), sessions["event_date"].eqNullSafe(calendar["_day"]))
    return joined.drop("_day")


def _column_lookup(name: Column, candidates) -> Column:
    """The row's value, as text, of the column whose name is in `name`
    (null for a name that is not a candidate)."""
    expr = F.lit(None).cast("string")
    for c in candidates:
        branch = F.col(c).cast("string")
        expr = F.when(name == c, branch).otherwise(expr)
    return expr


def strata_columns(configs: DataFrame, sessions: DataFrame) -> list[str]:
    """Names that the experiments stratify on; an error names those `sessions` lacks."""
    names = [r[0] for r in configs.select(F.explode("stratify_by")).distinct().orderBy("col").collect()]
    unknown = [c for c in names if c not in sessions.columns]
    if unknown:
        raise ValueError(f"unknown stratification columns: {unknown}")
    return names


def user_strata(windowed: DataFrame, candidates=None, use_strata: bool = True) -> DataFrame:
    """One row per (experiment, non-null user) with in-window session count,
    the dominant value of each stratification column and the stratum label.

    A column's dominant value is its most frequent non-null value over the
    user's in-window sessions, the smallest text on ties, and 'unknown' when
    all are null.  `candidates` lists the columns experiments may name (by
    default the clean columns); one that is listed twice counts twice.  Values are
    counted, then the best one is taken, by aggregates that combine map-side.
    """
    if candidates is None:
        candidates = [c for c in CLEAN_COLUMNS if c in windowed.columns]
    user = ["experiment_id", "user_pseudo_id"]
    rows = windowed.where(F.col("user_pseudo_id").isNotNull())
    sessions = rows.groupBy(*user).agg(F.count(F.lit(1)).alias("sessions"))
    if not use_strata or not candidates:
        none = F.array().cast("array<struct<pos:int,column_name:string,value:string>>")
        return sessions.select(*user, "sessions", none.alias("dominant"), F.lit("").alias("stratum"))
    entries = F.transform(
        "stratify_by",
        lambda c, i: F.struct(i.alias("pos"), c.alias("column_name"), _column_lookup(c, candidates).alias("value")),
    )
    counts = (
        rows.select(*user, F.inline_outer(entries))
        .groupBy(*user, "pos", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    rank = F.struct(F.col("value").isNull().alias("is_null"), (-F.col("_c")).alias("neg_count"), "value")
    best = counts.groupBy(*user, "pos", "column_name").agg(F.sum("_c").alias("sessions"), F.min(rank).alias("_best"))
    chosen = F.struct("pos", "column_name", F.coalesce("_best.value", F.lit(UNKNOWN_STRATUM)).alias("value"))
    # Every column of an experiment counts the same sessions.  A user has a row for each column it lists.
    dominant = F.array_sort(F.collect_list(chosen)).alias("dominant")
    per_user = best.groupBy(*user).agg(F.max("sessions").alias("sessions"), dominant)
    stratum = F.array_join(F.transform("dominant", lambda e: e["value"]), STRATUM_SEPARATOR)
    return per_user.select(*user, "sessions", "dominant", stratum.alias("stratum"))


def assign_variants(users: DataFrame, configs: DataFrame) -> DataFrame:
    """Treat exactly floor(n * split) users of each (experiment, stratum).

    Which users is decided by a draw keyed on (seed, experiment, user), so it
    does not depend on partitioning or row order; ranks are exact (see
    `exact_rank`).  The quota uses double arithmetic, so one-user strata go
    to control at any split below 1.
    """
    params = configs.select("experiment_id", "treatment_split", "seed")
    scored = users.join(F.broadcast(params), "experiment_id").withColumn(
        "_u", uniform(F.col("seed"), "assign", F.col("experiment_id"), F.col("user_pseudo_id"))
    )
    ranked = exact_rank(scored, ["experiment_id", "stratum"], "_u", ["user_pseudo_id"])
    quota = F.floor(F.col("_group_n").cast("double") * F.col("treatment_split"))
    return ranked.select(
        "experiment_id",
        "user_pseudo_id",
        "stratum",
        "sessions",
        F.when(F.col("_rank") <= quota, F.lit(TREATMENT)).otherwise(F.lit(CONTROL)).alias("variant"),
    )


def enrol(sessions: DataFrame, configs: DataFrame, stratified: bool | None = None) -> DataFrame:
    """Assignment table (experiment, user, stratum, variant) of valid experiments.

    `stratified=None` stratifies experiments that list strata and randomises
    the others completely; True or False forces one mode (False ignores the
    strata, True keeps only experiments that list some).
    """
    valid = valid_experiments(configs)
    if stratified is True:
        valid = valid.where(F.size("stratify_by") > 0)
    columns = [] if stratified is False else strata_columns(valid, sessions)
    windowed = sessions_in_window(sessions, valid)
    users = user_strata(windowed, columns, use_strata=stratified is not False)
    return assign_variants(users, valid).select("experiment_id", "user_pseudo_id", "stratum", "variant")


def attach_variants(windowed: DataFrame, assignments: DataFrame) -> DataFrame:
    """Inner join of in-window sessions to user assignments.

    The assignment side is as large as the user base, so no broadcast is
    forced; a heavy user's partition is split by adaptive skew-join handling.
    """
    arms = assignments.select("experiment_id", "user_pseudo_id", "variant")
    return windowed.join(arms, ["experiment_id", "user_pseudo_id"])


def assigned_sessions(sessions: DataFrame, configs: DataFrame, stratified: bool | None = None) -> DataFrame:
    """Clean sessions of every valid experiment, labelled with the user's arm."""
    windowed = sessions_in_window(sessions, valid_experiments(configs))
    labelled = attach_variants(windowed, enrol(sessions, configs, stratified))
    return labelled.select(*sessions.columns, "variant", "experiment_id", "experiment_name")


def assignment_summary(sessions: DataFrame, configs: DataFrame) -> DataFrame:
    """Users, sessions and date range per experiment and arm, plus a total row.

    Sessions are summed per user before the arms are joined, so a user with
    many sessions is one row in the join.  A user has one arm, so the total's
    distinct users is the sum over arms.
    """
    windowed = sessions_in_window(sessions, valid_experiments(configs))
    per_user = windowed.groupBy("experiment_id", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("_s"), F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi")
    )
    arms = attach_variants(per_user, enrol(sessions, configs)).groupBy("experiment_id", F.col("variant").alias("arm")).agg(
        F.count("user_pseudo_id").alias("users"),
        F.sum("_s").alias("sessions"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    total = arms.groupBy("experiment_id").agg(
        F.lit(TOTAL).alias("arm"),
        F.sum("users").alias("users"),
        F.sum("sessions").alias("sessions"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
    )
    both = arms.unionByName(total)
    return both.select(
        "experiment_id",
        "arm",
        F.col("users").cast("bigint").alias("users"),
        F.col("sessions").cast("bigint").alias("sessions"),
        F.date_format("_lo", "yyyy-MM-dd").alias("first_date"),
        F.date_format("_hi", "yyyy-MM-dd").alias("last_date"),
    )


def assignment_balance(assigned: DataFrame, dimension: str = "device_type") -> DataFrame:
    """Share of each dimension value's sessions that fell in each arm."""
    counts = assigned.groupBy("experiment_id", dimension, F.col("variant").alias("arm")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = F.sum("_n").over(Window.partitionBy("experiment_id", dimension))
    return counts.select("experiment_id", dimension, "arm", (F.col("_n") / total).alias("share"))
