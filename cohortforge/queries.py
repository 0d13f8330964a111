"""Named jobs over a folder of input tables, one function per job.

Each function takes a Spark session and the folder holding the tables
(`ga_events`, `session_extracts`, `experiment_configs`, `effect_plans`, one
Parquet file or folder each) and returns a DataFrame.  Jobs that write
tables put them in a new folder under the session's `spark.checkpoint.dir`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortforge.definitions import EXAMPLE_EFFECTS, Effect, Experiment, effect_table, experiment_table
from cohortforge.functions import features as feat
from cohortforge.functions.parsing import parse_day
from cohortforge.operators import assignment as asg
from cohortforge.operators import effects as fx
from cohortforge.operators import metrics as met
from cohortforge.operators import outcomes as out
from cohortforge.operators import profiling as prof
from cohortforge.operators import redraws as draw
from cohortforge.operators.cleaning import (
    CLEAN_SESSION_SCHEMA,
    HISTORY_COLUMNS,
    clean_sessions as clean_transform,
    coerce_types as coerce_transform,
    dedup_sessions as dedup_transform,
    fill_missing_measures as fill_transform,
    normalize_categoricals as normalize_transform,
    session_features,
    typed_sessions,
)
from cohortforge.operators.false_alarms import false_alarm_rates
from cohortforge.operators.planning import detectable_effects
from cohortforge.operators.recovery import GAP_MINUTES
from cohortforge.operators.recovery import recover_sessions as recover_transform
from cohortforge.operators.sessions import extract_event_param as param_transform
from cohortforge.operators.sessions import flatten_sessions as flatten_transform
from cohortforge.operators.sessions import project_event_fields as project_transform
from cohortforge.plans import experiments as plans
from cohortforge.plans import ingest
from cohortforge.runtime import checkpointed, scratch_path
from cohortforge.sources import events as ev
from cohortforge.sources.sinks import (
    as_text,
    read_by_day,
    read_sessions_csv,
    replace_json,
    write_by_day,
    write_sessions_csv,
)
from cohortforge.sources.tables import read_effect_plans, read_experiment_configs, read_exposures, read_session_extracts
from cohortforge.streaming.sessions import stream_event_sessions as stream_job

DEFAULT_DAY_RANGE = ("20251101", "20251130")


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scan_events(spark, _path(data_dir, "ga_events"))


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_session_extracts(spark, _path(data_dir, "session_extracts"))


def _configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_experiment_configs(spark, _path(data_dir, "experiment_configs"))


def _plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_effect_plans(spark, _path(data_dir, "effect_plans"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sessions of the extracts, history included, written by day and read back."""
    return plans.build_clean_sessions(_extracts(spark, data_dir), scratch_path(spark, "clean_sessions"))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sessions without the columns that need each user's earlier sessions."""
    return session_features(_extracts(spark, data_dir))


def _names_history(configs: DataFrame, effects: DataFrame | None = None) -> bool:
    """Whether a stratum, effect or segment uses a user's earlier sessions."""
    names = configs.select(F.explode("stratify_by").alias("c"))
    if effects is not None:
        names = names.unionByName(effects.select(F.explode(F.array("metric", "segment_col")).alias("c")))
    return not names.where(F.col("c").isin(*HISTORY_COLUMNS)).isEmpty()


def _sessions(spark: SparkSession, data_dir: str, with_effects: bool = False, history: bool = False) -> DataFrame:
    """Sessions for enrolment, as a written table because several steps read them;
    with history only if asked for or if the settings name it."""
    effects = _plans(spark, data_dir) if with_effects else None
    if history or _names_history(_configs(spark, data_dir), effects):
        return _clean(spark, data_dir)
    return checkpointed(_features(spark, data_dir), "session_features")


def _assigned(spark: SparkSession, data_dir: str, with_effects: bool = False, history: bool = False) -> DataFrame:
    return asg.assigned_sessions(_sessions(spark, data_dir, with_effects, history), _configs(spark, data_dir))


# Scans and projections of the event log


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir)


def scan_events_date_range(spark: SparkSession, data_dir: str, lo: str = DEFAULT_DAY_RANGE[0], hi: str = DEFAULT_DAY_RANGE[1]) -> DataFrame:
    return ev.scan_events_date_range(spark, _path(data_dir, "ga_events"), lo, hi).select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id"
    )


def project_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_transform(_events(spark, data_dir))


def extract_event_param(spark: SparkSession, data_dir: str) -> DataFrame:
    return param_transform(_events(spark, data_dir))


def flatten_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_transform(_events(spark, data_dir))


def ingest_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_event_sessions(spark, _path(data_dir, "ga_events"), scratch_path(spark, "raw_sessions"))


def recover_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Whole sessions, written as a table; events without a session id join the session around them."""
    return checkpointed(recover_transform(_events(spark, data_dir), gap_minutes=gap_minutes), "recovered_sessions")


def incremental_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "incremental_ingest")
    return ingest.incremental_event_ingest(spark, _path(data_dir, "ga_events"), f"{root}/raw_sessions", f"{root}/state")


def stream_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "stream_sessions")
    return stream_job(spark, _path(data_dir, "ga_events"), f"{root}/raw_sessions", f"{root}/checkpoint")


def raw_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = flatten_transform(_events(spark, data_dir))
    target = scratch_path(spark, "raw_sessions_csv")
    write_sessions_csv(as_text(raw), target)
    return read_sessions_csv(spark, target)


# Typing and features of session extracts (one row per extract row)


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return coerce_transform(_extracts(spark, data_dir))


def parse_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extracts(spark, data_dir).select(
        F.col("event_date").alias("raw_date"), parse_day(F.col("event_date")).alias("event_date")
    )


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_transform(_extracts(spark, data_dir))


def normalize_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_transform(_extracts(spark, data_dir))


def _typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_sessions(_extracts(spark, data_dir), stored_ids=True)
    return typed.withColumn(
        "session_duration_sec", feat.session_duration(F.col("session_start"), F.col("session_end"))
    )


def conversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_rows(spark, data_dir).select(
        "user_pseudo_id", "session_id", "transactions", feat.conversion_flag(F.col("transactions")).alias("converted")
    )


def session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _typed_rows(spark, data_dir).select(
        "user_pseudo_id", "session_id", "session_start", "session_end", "session_duration_sec"
    )


def bounce_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _typed_rows(spark, data_dir)
    return rows.select(
        "user_pseudo_id",
        "session_id",
        "pageviews",
        "session_duration_sec",
        feat.bounce_flag(F.col("pageviews"), F.col("session_duration_sec")).alias("is_bounce_proxy"),
    )


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _typed_rows(spark, data_dir)
    return rows.select(
        "user_pseudo_id",
        "session_id",
        "pageviews",
        "event_count",
        "session_duration_sec",
        feat.engagement_score(F.col("pageviews"), F.col("event_count"), F.col("session_duration_sec")).alias(
            "engagement_score"
        ),
    )


def converting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = fill_transform(_extracts(spark, data_dir))
    return filled.where(F.col("transactions") > 0).select("user_pseudo_id", "session_id", "transactions", "revenue")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_profile(_extracts(spark, data_dir))


def recent_engagement_per_user(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return prof.recent_engagement_per_user(_extracts(spark, data_dir), n)


# Clean sessions and their features


def dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_transform(typed_sessions(_extracts(spark, data_dir)))


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def events_to_clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.events_to_clean_sessions(spark, _path(data_dir, "ga_events"), scratch_path(spark, "events_to_clean"))


def clean_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_transform(_extracts(spark, data_dir))
    target = scratch_path(spark, "clean_sessions_sink")
    write_by_day(clean, target)
    return read_by_day(spark, target, CLEAN_SESSION_SCHEMA)


def _history(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return _clean(spark, data_dir).select("user_pseudo_id", "session_id", column)


def prior_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "prior_sessions")


def prior_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "prior_pageviews")


def prior_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "prior_revenue")


def prior_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "prior_transactions")


def prior_avg_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "prior_avg_engagement")


def purchaser_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).where(F.col("revenue") > 0).select(
        "user_pseudo_id", "session_id", "revenue", "transactions"
    )


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.session_overview(_features(spark, data_dir))


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.device_breakdown(_features(spark, data_dir))


def purchaser_revenue_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.purchaser_revenue_stats(checkpointed(_features(spark, data_dir).select("revenue"), "revenue"))


def first_device_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.first_device_per_user(_features(spark, data_dir))


def preview_sessions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return prof.preview_sessions(_features(spark, data_dir), n).select(
        "user_pseudo_id", "session_id", "event_date", "session_start", "pageviews", "revenue"
    )


# Experiment definitions, windows and assignment


def validate_experiment_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return asg.validate_experiment_configs(_configs(spark, data_dir))


def validate_effect_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.validate_effect_plans(_plans(spark, data_dir))


def experiment_window(spark: SparkSession, data_dir: str) -> DataFrame:
    windowed = asg.sessions_in_window(_sessions(spark, data_dir), _configs(spark, data_dir))
    return windowed.select("experiment_id", "user_pseudo_id", "session_id", "event_date")


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = asg.valid_experiments(_configs(spark, data_dir))
    users = asg.user_strata(asg.sessions_in_window(_sessions(spark, data_dir), valid), use_strata=False)
    return users.select("experiment_id", "user_pseudo_id", "sessions")


def dominant_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = asg.valid_experiments(_configs(spark, data_dir)).where(F.size("stratify_by") > 0)
    sessions = _sessions(spark, data_dir)
    users = asg.user_strata(asg.sessions_in_window(sessions, valid), asg.strata_columns(valid, sessions))
    return users.select("experiment_id", "user_pseudo_id", F.inline("dominant")).select(
        "experiment_id", "user_pseudo_id", "column_name", "value"
    )


def assign_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = asg.enrol(_sessions(spark, data_dir), _configs(spark, data_dir), stratified=False)
    return assigned.select("experiment_id", "user_pseudo_id", "variant")


def assign_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = asg.enrol(_sessions(spark, data_dir), _configs(spark, data_dir), stratified=True)
    return assigned.select("experiment_id", "user_pseudo_id", "stratum", "variant")


def enrol_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    written = plans.enrol_experiments(_clean(spark, data_dir), _configs(spark, data_dir), scratch_path(spark, "enrolment"))
    return written["assignments"]


def assign_users(spark: SparkSession, data_dir: str, experiment_id: str = "exp_checkout_v2") -> DataFrame:
    configs = asg.require_experiment(_configs(spark, data_dir), experiment_id)
    return asg.assigned_sessions(_clean(spark, data_dir), configs)


def freeze_assignments(spark: SparkSession, data_dir: str, earlier_last_day: str = "2025-11-30") -> DataFrame:
    """Enrol the users seen up to `earlier_last_day`, then merge in those of all days; saved arms stay."""
    sessions, configs = _clean(spark, data_dir), _configs(spark, data_dir)
    out_dir = scratch_path(spark, "frozen_enrolment")
    plans.enrol_experiments(sessions.where(F.col("event_date") <= F.lit(earlier_last_day).cast("date")), configs, out_dir)
    merged = plans.freeze_assignments(sessions, configs, f"{out_dir}/assignments")
    return merged.select("experiment_id", "user_pseudo_id", "variant")


def attach_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assigned(spark, data_dir).select(
        "experiment_id", "experiment_name", "user_pseudo_id", "session_id", "variant"
    )


def assignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return asg.assignment_summary(_sessions(spark, data_dir), _configs(spark, data_dir))


def assignment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return asg.assignment_balance(_assigned(spark, data_dir))


# Effects


def effect_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.effect_ground_truth(_plans(spark, data_dir))


def segment_targeting(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.segment_targeting(_assigned(spark, data_dir, with_effects=True), _plans(spark, data_dir))


def inject_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with the planned uplifts; the effects applied are written as a table beside the job's others."""
    plan = _plans(spark, data_dir)
    checkpointed(fx.effect_ground_truth(fx.applicable_plans(plan)), "ground_truth")
    injected = fx.inject_effects(_assigned(spark, data_dir, with_effects=True), plan)
    return injected.select(
        "experiment_id",
        "user_pseudo_id",
        "session_id",
        "variant",
        "converted",
        "transactions",
        "revenue",
        "pageviews",
        "add_to_cart_events",
        "session_duration_sec",
        "is_bounce_proxy",
    )


def _single_effect(spark: SparkSession, data_dir: str, condition, recompute: bool = False) -> DataFrame:
    chosen = fx.first_effect_per_experiment(_plans(spark, data_dir), condition)
    assigned = _assigned(spark, data_dir, with_effects=True).join(chosen.select("experiment_id"), "experiment_id", "left_semi")
    applied = fx.apply_effect_steps(assigned, chosen, recompute_flags=recompute)
    return applied.join(F.broadcast(chosen.select("experiment_id", F.col("metric").alias("_metric"))), "experiment_id")


def inject_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = (F.col("metric") == fx.CONVERSION_METRIC) & (F.col("effect_type") == fx.MULTIPLICATIVE)
    return _single_effect(spark, data_dir, cond).select(
        "experiment_id", "user_pseudo_id", "session_id", "converted", "transactions"
    )


def impute_converter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = (F.col("metric") == fx.CONVERSION_METRIC) & (F.col("effect_type") == fx.MULTIPLICATIVE)
    return _single_effect(spark, data_dir, cond).select("experiment_id", "user_pseudo_id", "session_id", "revenue")


def _effect_value(df: DataFrame) -> DataFrame:
    value = None
    for c in [f.name for f in df.schema if isinstance(f.dataType, NumericType) and not f.name.startswith("_")]:
        branch = F.col(c).cast("double")
        value = F.when(F.col("_metric") == c, branch) if value is None else value.when(F.col("_metric") == c, branch)
    return df.select("experiment_id", "user_pseudo_id", "session_id", value.alias("value"))


def inject_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = (F.col("metric") != fx.CONVERSION_METRIC) & (F.col("effect_type") == fx.MULTIPLICATIVE)
    return _effect_value(_single_effect(spark, data_dir, cond))


def inject_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = (F.col("metric") != fx.CONVERSION_METRIC) & (F.col("effect_type") == fx.ADDITIVE)
    return _effect_value(_single_effect(spark, data_dir, cond))


def inject_count_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    cond = F.col("metric").isin(*fx.ROUNDED_METRICS)
    return _effect_value(_single_effect(spark, data_dir, cond))


def variant_means(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = checkpointed(_assigned(spark, data_dir, with_effects=True), "assigned_sessions")
    injected = fx.inject_effects(assigned, _plans(spark, data_dir))
    return prof.variant_means({"before": assigned, "after": injected})


# Metrics


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard, written as a table and read back."""
    return checkpointed(met.experiment_scorecard(_assigned(spark, data_dir)), "scorecard")


def compare_metric(spark: SparkSession, data_dir: str, column: str = "pageviews", metric_name: str = "pageviews") -> DataFrame:
    return met.compare_metric(_assigned(spark, data_dir, history=column in HISTORY_COLUMNS), column, metric_name)


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "conversion_rate")


def revenue_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "revenue_per_session")


def add_to_cart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "add_to_cart_rate")


def avg_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "avg_pageviews")


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "avg_session_duration")


def avg_engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "avg_engagement_score")


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "bounce_rate")


def session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "session_depth")


def revenue_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.single_metric(_assigned(spark, data_dir), "revenue_volatility")


def metric_confidence_intervals(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Standard error, normal confidence interval and z statistic of each
    scorecard mean's lift, per valid experiment."""
    sessions, configs = _sessions(spark, data_dir), _configs(spark, data_dir)
    windowed = asg.sessions_in_window(sessions, asg.valid_experiments(configs))
    users = asg.attach_variants(met.interval_totals(windowed, ["experiment_id", "user_pseudo_id"]), asg.enrol(sessions, configs))
    return met.user_intervals(users, confidence=confidence).select("experiment_id", *met.INTERVAL_COLUMNS)


def scorecard_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard as JSON, one object per experiment with a list of metrics per tier."""
    return replace_json(met.scorecard_by_tier(experiment_scorecard(spark, data_dir)), scratch_path(spark, "scorecard_json"))


def custom_column_lifts(spark: SparkSession, data_dir: str, field: str = "device.operating_system") -> DataFrame:
    """Conversion by arm within the values of an event field, after enrolment stratified by it."""
    name = "carried_field"
    raw = flatten_transform(_events(spark, data_dir), carried={name: field})
    sessions = session_features(raw, [name]).select("user_pseudo_id", "event_date", "converted", name)
    return met.stratum_lifts(checkpointed(sessions, "carried_sessions"), _configs(spark, data_dir), name)


def plan_experiment(
    spark: SparkSession, data_dir: str, experiment: Experiment = Experiment(), effects: Sequence[Effect] = EXAMPLE_EFFECTS
) -> DataFrame:
    """Which of the planned effects the experiment could detect, judged from past sessions."""
    configs, plan = experiment_table(spark, experiment), effect_table(spark, experiment, effects)
    history = _names_history(configs, plan)
    return detectable_effects(_clean(spark, data_dir) if history else _features(spark, data_dir), configs, plan)


def aa_test(spark: SparkSession, data_dir: str, redraws: int = 1000) -> DataFrame:
    """How often each experiment's measurement would report an effect when there is none."""
    return false_alarm_rates(_sessions(spark, data_dir), _configs(spark, data_dir), redraws)


# Arms that visitors were shown


def funnel_by_arm(spark: SparkSession, data_dir: str, steps: Sequence[str] = ("page_view", "add_to_cart", "purchase")) -> DataFrame:
    """Sessions of each arm that take the steps in order, by the step that they reach."""
    configs, events = _configs(spark, data_dir), _events(spark, data_dir)
    if _names_history(configs):
        sessions = events_to_clean_sessions(spark, data_dir)
    else:
        sessions = checkpointed(session_features(flatten_transform(events)), "session_features")
    enrolled = asg.assigned_sessions(sessions, configs).where("session_id is not null").select("experiment_id", "variant", "user_pseudo_id", "session_id")
    named = param_transform(events).withColumn("session_id", F.col("session_id").cast("string"))
    return out.funnel_by_arm(enrolled, out.steps_reached(named, tuple(steps)), tuple(steps))


# End to end


def run_experiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    written = plans.run_experiment_analysis(
        spark,
        _path(data_dir, "ga_events"),
        _configs(spark, data_dir),
        _plans(spark, data_dir),
        scratch_path(spark, "experiment_analysis"),
    )
    return written["scorecard"].select(
        "experiment_id", "tier", "metric_name", "control_mean", "treatment_mean",
        "absolute_lift", "relative_lift", "control_n", "treatment_n",
    )


def effect_recovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    plan_table = _plans(spark, data_dir)
    assigned = checkpointed(_assigned(spark, data_dir, with_effects=True), "assigned_sessions")
    injected = checkpointed(fx.inject_effects(assigned, plan_table), "injected_sessions")
    return plans.effect_recovery_report(assigned, injected, plan_table)

