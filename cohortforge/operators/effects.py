"""Synthetic uplifts applied to the treatment arm, to check that measurement
recovers known effects.

Effects are rows of a plan table (experiment, order, metric, type, size,
optional segment).  They are applied in order as a fold of DataFrame
steps; each step serves every experiment at once by joining that position's
plan rows (one per experiment, broadcast) to the sessions.

* `converted` (multiplicative only): with n targeted sessions converting at
  rate r, exactly q = trunc((min(r * size, 1) - r) * n), clamped to
  [0, non-converting targets], non-converting targets are flipped to
  converted with one transaction.  Each flipped session takes the revenue
  of a donor (a converted session with revenue > 0, any arm or segment,
  read after the flip) drawn uniformly with replacement; with no donors its
  revenue stays.
* other numeric columns: x * size * (1 + 0.01 z) or x + size + 0.1 |size| z,
  floored at 0, z a standard normal draw per row; counts and durations are
  rounded half to even; nulls stay null.

All draws are keyed by (seed, experiment, position, user, session), so the
result does not depend on partitioning.  Conversion steps read the table
several times (quota, candidates, donors), so their output is written once
as a table to keep the plan from growing with every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.functions import features as feat
from cohortforge.functions.draws import standard_normal, uniform
from cohortforge.operators.assignment import TREATMENT, _column_lookup
from cohortforge.operators.ranking import DEFAULT_BUCKETS, exact_rank
from cohortforge.runtime import checkpointed

MULTIPLICATIVE = "multiplicative"
ADDITIVE = "additive"
EFFECT_TYPES = (MULTIPLICATIVE, ADDITIVE)
CONVERSION_METRIC = "converted"
# Columns whose changed values are rounded half to even to whole numbers.
ROUNDED_METRICS = ("pageviews", "event_count", "add_to_cart_events", "transactions", "session_duration_sec")
# Noise scales: relative for multiplicative, a share of |size| for additive.
MULTIPLICATIVE_NOISE = 0.01
ADDITIVE_NOISE = 0.1
DEFAULT_SEED = 42

_NULL_KEY = "\u0000"
_EFFECT_FIELDS = ("_e_metric", "_e_type", "_e_size", "_e_col", "_e_val")


def validate_effect_plans(plans: DataFrame) -> DataFrame:
    """Whether injection may use each plan row, and the first reason why not."""
    etype = F.col("effect_type")
    has_col = F.col("segment_col").isNotNull()
    has_val = F.col("segment_value").isNotNull()
    reason = (
        F.when(etype.isNull() | ~etype.isin(*EFFECT_TYPES), F.lit("unknown_type"))
        .when(has_col != has_val, F.lit("half_segment"))
        .when((F.col("metric") == CONVERSION_METRIC) & (etype == ADDITIVE), F.lit("additive_conversion"))
    )
    return plans.select("experiment_id", "effect_order", reason.isNull().alias("valid"), reason.alias("reason"))


def valid_effects(plans: DataFrame) -> DataFrame:
    checks = validate_effect_plans(plans).where("valid").select("experiment_id", "effect_order")
    return plans.join(checks, ["experiment_id", "effect_order"], "left_semi")


def applicable_plans(plans: DataFrame) -> DataFrame:
    """Plan rows of experiments whose plan has no invalid row at all."""
    rejected = validate_effect_plans(plans).where(~F.col("valid")).select("experiment_id")
    return plans.join(rejected, "experiment_id", "left_anti")


def effect_ground_truth(plans: DataFrame) -> DataFrame:
    """Nominal size of each applied effect, keyed to match measured lifts.

    The key is the metric, or `metric_col = value` for a segment; when a key
    repeats, the highest position wins.  Compounding is not reflected.
    """
    segmented = F.col("segment_col").isNotNull()
    label = F.concat(F.col("segment_col"), F.lit(" = "), F.col("segment_value"))
    keyed = valid_effects(plans).select(
        "experiment_id",
        "effect_order",
        F.when(segmented, F.concat(F.col("metric"), F.lit("_"), label)).otherwise(F.col("metric")).alias("effect_key"),
        "effect_type",
        "effect_size",
        F.when(segmented, label).otherwise(F.lit("global")).alias("segment"),
    )
    latest = keyed.groupBy("experiment_id", "effect_key").agg(
        F.max_by(F.struct("effect_type", "effect_size", "segment"), "effect_order").alias("_e")
    )
    return latest.select("experiment_id", "effect_key", "_e.effect_type", "_e.effect_size", "_e.segment")


def require_effect_columns(plan: DataFrame, sessions: DataFrame) -> None:
    """An error names the metrics that are not numeric columns of `sessions` and unknown segment columns."""
    rows = plan.select("metric", "segment_col").distinct().collect()
    numeric = {f.name for f in sessions.schema if isinstance(f.dataType, T.NumericType)}
    metrics = sorted({r.metric for r in rows} - numeric)
    segments = sorted({r.segment_col for r in rows if r.segment_col is not None} - set(sessions.columns))
    if metrics or segments:
        raise ValueError(f"effects name unknown metrics {metrics} or segment columns {segments}")


def _targeted(segment_columns) -> Column:
    value = _column_lookup(F.col("_e_col"), segment_columns)
    in_segment = F.col("_e_col").isNull() | (value == F.col("_e_val"))
    return F.coalesce((F.col("variant") == TREATMENT) & F.col("_e_metric").isNotNull() & in_segment, F.lit(False))


def _attach_step(df: DataFrame, step_plan: DataFrame, segment_columns) -> DataFrame:
    """Join one position's plan rows (at most one per experiment) to the sessions."""
    step = step_plan.select(
        "experiment_id",
        F.col("metric").alias("_e_metric"),
        F.col("effect_type").alias("_e_type"),
        F.col("effect_size").alias("_e_size"),
        F.col("segment_col").alias("_e_col"),
        F.col("segment_value").alias("_e_val"),
    )
    return df.join(F.broadcast(step), "experiment_id", "left").withColumn("_target", _targeted(segment_columns))


def segment_targeting(assigned: DataFrame, plans: DataFrame) -> DataFrame:
    """For each valid plan row, which of its experiment's sessions it targets."""
    plan = valid_effects(plans)
    require_effect_columns(plan, assigned)
    rows = plan.select(
        "experiment_id",
        "effect_order",
        F.col("metric").alias("_e_metric"),
        F.col("segment_col").alias("_e_col"),
        F.col("segment_value").alias("_e_val"),
    )
    joined = assigned.join(F.broadcast(rows), "experiment_id")
    present = [r[0] for r in plan.where("segment_col is not null").select("segment_col").distinct().collect()]
    return joined.select(
        "experiment_id", "effect_order", "user_pseudo_id", "session_id", _targeted(present).alias("targeted")
    )


def _row_key(position: int) -> list[Column]:
    return [F.col("experiment_id"), F.lit(position), F.col("user_pseudo_id"), F.col("session_id")]


def _key_struct(prefix: str = "") -> Column:
    return F.struct(
        F.col(f"{prefix}_u").alias("u"),
        F.coalesce(F.col(f"{prefix}user_pseudo_id"), F.lit(_NULL_KEY)).alias("user"),
        F.coalesce(F.col(f"{prefix}session_id"), F.lit(_NULL_KEY)).alias("session"),
    )


def _flip_thresholds(candidates: DataFrame, quotas: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per experiment, the q-th smallest candidate key (u, user, session).

    Only the bucket holding the q-th candidate is ranked row by row; the
    output has one row per experiment with a positive quota.
    """
    bucketed = candidates.withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int")
    )
    counts = bucketed.groupBy("experiment_id", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("experiment_id").orderBy("_bucket")
    spans = counts.select(
        "experiment_id",
        "_bucket",
        F.coalesce(F.sum("_n").over(running.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        "_n",
    )
    target = (
        spans.join(F.broadcast(quotas.select("experiment_id", "_q")), "experiment_id")
        .where((F.col("_q") > F.col("_before")) & (F.col("_q") <= F.col("_before") + F.col("_n")))
        .select("experiment_id", "_bucket", (F.col("_q") - F.col("_before")).alias("_need"))
    )
    in_bucket = bucketed.join(F.broadcast(target), ["experiment_id", "_bucket"])
    order = Window.partitionBy("experiment_id", "_bucket").orderBy(_key_struct())
    return (
        in_bucket.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == F.col("_need"))
        .select("experiment_id", _key_struct().alias("_threshold"))
    )


def _conversion_step(df: DataFrame, position: int, seed: int) -> DataFrame:
    is_target = F.col("_target") & (F.col("_e_metric") == CONVERSION_METRIC)
    stats = df.where(is_target).groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("_tn"),
        F.sum("converted").alias("_tc"),
        F.count_if(F.col("converted") == 0).alias("_tnc"),
        F.first("_e_size").alias("_size"),
    )
    rate = F.col("_tc").cast("double") / F.col("_tn").cast("double")
    raw_quota = ((F.least(rate * F.col("_size"), F.lit(1.0)) - rate) * F.col("_tn").cast("double")).cast("bigint")
    quotas = stats.select("experiment_id", F.least(F.greatest(raw_quota, F.lit(0)), F.col("_tnc")).alias("_q")).where(
        F.col("_q") > 0
    )

    scored = df.withColumn("_u", uniform(seed, "flip", *_row_key(position)))
    candidates = scored.where(is_target & (F.col("converted") == 0)).select(
        "experiment_id", "user_pseudo_id", "session_id", "_u"
    )
    thresholds = _flip_thresholds(candidates, quotas)
    marked = scored.join(F.broadcast(thresholds), "experiment_id", "left").withColumn(
        "_flip",
        F.coalesce(is_target & (F.col("converted") == 0) & (_key_struct() <= F.col("_threshold")), F.lit(False)),
    )
    flipped_state = marked.withColumns(
        {
            "converted": F.when(F.col("_flip"), F.lit(1)).otherwise(F.col("converted")),
            "transactions": F.when(F.col("_flip"), F.lit(1).cast("bigint")).otherwise(F.col("transactions")),
        }
    ).drop("_u", "_threshold")
    # The step's input is a written table and every draw is a keyed hash, so
    # the three reads below recompute the same flips without a copy.

    donors = flipped_state.where((F.col("converted") == 1) & (F.col("revenue") > 0)).select(
        "experiment_id",
        "revenue",
        uniform(seed, "donor_order", *_row_key(position)).alias("_du"),
        "user_pseudo_id",
        "session_id",
    )
    ranked_donors = exact_rank(donors, ["experiment_id"], "_du", ["user_pseudo_id", "session_id"]).select(
        "experiment_id", (F.col("_rank") - 1).alias("_pick"), F.col("revenue").alias("_donor_revenue"), "_group_n"
    )
    donor_counts = ranked_donors.where(F.col("_pick") == 0).select("experiment_id", F.col("_group_n").alias("_m"))
    flipped = (
        flipped_state.where("_flip")
        .join(F.broadcast(donor_counts), "experiment_id", "left")
        .withColumn("_pick", F.floor(uniform(seed, "donor_pick", *_row_key(position)) * F.col("_m")).cast("bigint"))
        .join(ranked_donors.drop("_group_n"), ["experiment_id", "_pick"], "left")
        .withColumn("revenue", F.coalesce(F.col("_donor_revenue"), F.col("revenue")))
        .drop("_m", "_pick", "_donor_revenue")
    )
    kept = flipped_state.where(~F.col("_flip"))
    return kept.unionByName(flipped).drop("_flip")


def _continuous_step(df: DataFrame, position: int, seed: int, metrics) -> DataFrame:
    """Scale or shift the step's metric in targeted rows; only the columns
    named by this position's plan rows get an update expression."""
    changed = sorted(set(metrics) - {CONVERSION_METRIC})
    if not changed:
        return df
    df = df.withColumn("_z", F.when(F.col("_target"), standard_normal(seed, "noise", *_row_key(position))))
    z = F.col("_z")
    size = F.col("_e_size")
    updates = {}
    for c in changed:
        x = F.col(c)
        xd = x.cast("double")
        scaled = F.greatest(xd * size * (F.lit(1.0) + F.lit(MULTIPLICATIVE_NOISE) * z), F.lit(0.0))
        shifted = F.greatest(xd + size + F.lit(ADDITIVE_NOISE) * F.abs(size) * z, F.lit(0.0))
        new = F.when(F.col("_e_type") == MULTIPLICATIVE, scaled).otherwise(shifted)
        dtype = df.schema[c].dataType
        if c in ROUNDED_METRICS or isinstance(dtype, T.IntegralType):
            new = F.bround(new, 0)
        new = F.when(x.isNotNull(), new.cast(dtype))
        updates[c] = F.when(F.col("_target") & (F.col("_e_metric") == c), new).otherwise(x)
    return df.withColumns(updates).drop("_z")


def apply_effect_steps(
    assigned: DataFrame, plan: DataFrame, seed: int = DEFAULT_SEED, recompute_flags: bool = True
) -> DataFrame:
    """Apply `plan` rows (already validated) to `assigned` in `effect_order`.

    The positions, and which of them hold a conversion effect, are read from
    the plan table on the driver (the plan is configuration, a handful of
    rows per experiment), so each step only builds expressions for the
    metrics and segment columns it names.  An error names unknown ones.
    """
    require_effect_columns(plan, assigned)
    positions = plan.groupBy("effect_order").agg(
        F.collect_set("metric").alias("_metrics"), F.collect_set("segment_col").alias("_segments")
    ).orderBy("effect_order").collect()
    df = assigned
    if any(CONVERSION_METRIC in row["_metrics"] for row in positions):
        # A conversion step reads its input for the quota, the candidates and
        # the output; materialise the input once instead of recomputing it.
        df = checkpointed(df, "effect_input")
    for row in positions:
        k = int(row["effect_order"])
        metrics = list(row["_metrics"])
        df = _attach_step(df, plan.where(F.col("effect_order") == k), list(row["_segments"]))
        if CONVERSION_METRIC in metrics:
            df = checkpointed(_continuous_step(_conversion_step(df, k, seed), k, seed, metrics), "effect_step")
        else:
            df = _continuous_step(df, k, seed, metrics)
        df = df.drop("_target", *_EFFECT_FIELDS)
    if recompute_flags:
        df = df.withColumns(
            {
                "converted": feat.conversion_flag(F.col("transactions")),
                "is_bounce_proxy": feat.bounce_flag(F.col("pageviews"), F.col("session_duration_sec")),
            }
        )
    return df.select(*assigned.columns)


def inject_effects(assigned: DataFrame, plans: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sessions of experiments with an acceptable plan, with the plan applied.

    Experiments whose plan has an invalid row are rejected whole; experiments
    without a plan are not part of the output.  Control rows and columns
    other than the effect metrics never change.
    """
    plan = applicable_plans(plans)
    scope = assigned.join(plan.select("experiment_id").distinct(), "experiment_id", "left_semi")
    return apply_effect_steps(scope, plan, seed)


def first_effect_per_experiment(plans: DataFrame, condition: Column) -> DataFrame:
    """The lowest-position valid plan row matching `condition`, per experiment,
    renumbered to position 1 so it can be applied on its own."""
    rows = valid_effects(plans).where(condition)
    first = rows.groupBy("experiment_id").agg(F.min("effect_order").alias("effect_order"))
    return rows.join(first, ["experiment_id", "effect_order"]).withColumn("effect_order", F.lit(1).cast(T.IntegerType()))
