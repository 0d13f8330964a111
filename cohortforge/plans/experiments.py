"""End-to-end experiment jobs that write their intermediate tables.

Each job materialises the tables that several later steps read (raw and
clean sessions, assignments, injected sessions), which also cuts lineage:
a lost executor costs a re-read of a written table, not a recomputation
from the event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.operators.assignment import (
    TREATMENT,
    _column_lookup,
    assign_variants,
    attach_variants,
    sessions_in_window,
    strata_columns,
    user_strata,
    valid_experiments,
    validate_experiment_configs,
)
from cohortforge.operators.cleaning import CLEAN_COLUMNS, CLEAN_SESSION_SCHEMA, clean_sessions
from cohortforge.operators.effects import (
    CONVERSION_METRIC,
    MULTIPLICATIVE,
    applicable_plans,
    effect_ground_truth,
    inject_effects,
    validate_effect_plans,
)
from cohortforge.operators.metrics import experiment_scorecard
from cohortforge.plans.ingest import ingest_event_sessions
from cohortforge.sources import snapshots
from cohortforge.sources.sinks import read_by_day, replace_by_day

ASSIGNMENT_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("stratum", T.StringType()),
        T.StructField("variant", T.StringType()),
    ]
)

EXPERIMENT_SESSION_SCHEMA = T.StructType(
    list(CLEAN_SESSION_SCHEMA.fields)
    + [
        T.StructField("variant", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
    ]
)


def write_clean_sessions(clean: DataFrame, path: str) -> DataFrame:
    """Make `clean` the table at `path`, by day (null dates in their own partition), and read it back."""
    replace_by_day(clean, path)
    return read_by_day(clean.sparkSession, path, CLEAN_SESSION_SCHEMA)


def build_clean_sessions(raw: DataFrame, path: str) -> DataFrame:
    return write_clean_sessions(clean_sessions(raw), path)


def events_to_clean_sessions(spark: SparkSession, events_path: str, out_dir: str) -> DataFrame:
    """Events to raw sessions (written) to clean sessions (written)."""
    raw = ingest_event_sessions(spark, events_path, f"{out_dir}/raw_sessions")
    return build_clean_sessions(raw, f"{out_dir}/clean_sessions")


def write_experiment_sessions(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").partitionBy("experiment_id").parquet(path)
    return df.sparkSession.read.schema(EXPERIMENT_SESSION_SCHEMA).parquet(path).select(*EXPERIMENT_SESSION_SCHEMA.fieldNames())


def enrol_experiments(clean: DataFrame, configs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Assign every valid experiment and write the frozen assignment table.

    Writes `experiment_checks` (validity and reason for every definition),
    a new snapshot of `assignments`, and `experiment_sessions` (in-window
    sessions with their arm), and returns them as DataFrames.
    """
    spark = clean.sparkSession
    checks = validate_experiment_configs(configs)
    checks.write.mode("overwrite").parquet(f"{out_dir}/experiment_checks")
    valid = valid_experiments(configs)
    windowed = sessions_in_window(clean, valid)
    assignments = assign_variants(user_strata(windowed, strata_columns(valid, clean)), valid).select(*ASSIGNMENT_SCHEMA.fieldNames())
    written = snapshots.write_snapshot(assignments, f"{out_dir}/assignments")
    frozen = spark.read.schema(ASSIGNMENT_SCHEMA).parquet(written)
    labelled = attach_variants(windowed, frozen).select(*CLEAN_COLUMNS, "variant", "experiment_id", "experiment_name")
    sessions = write_experiment_sessions(labelled, f"{out_dir}/experiment_sessions")
    return {
        "checks": spark.read.parquet(f"{out_dir}/experiment_checks"),
        "assignments": frozen,
        "sessions": sessions,
    }


def freeze_assignments(clean: DataFrame, configs: DataFrame, saved_root: str) -> DataFrame:
    """Merge newly eligible users into the saved assignment table.

    Existing (experiment, user) rows never change; users eligible now but
    absent get an arm drawn among the new users alone, with exactly
    floor(n * split) of a stratum's n new users treated; users no longer
    eligible stay.  The merge is written as a new snapshot, so it is atomic
    and a rerun on the same input adds nothing.
    """
    spark = clean.sparkSession
    saved = snapshots.read_latest_snapshot(spark, saved_root, ASSIGNMENT_SCHEMA)
    if saved is None:
        saved = spark.createDataFrame([], ASSIGNMENT_SCHEMA)
    valid = valid_experiments(configs)
    users = user_strata(sessions_in_window(clean, valid), strata_columns(valid, clean))
    newcomers = users.join(saved.select("experiment_id", "user_pseudo_id"), ["experiment_id", "user_pseudo_id"], "left_anti")
    drawn = assign_variants(newcomers, valid).select(*ASSIGNMENT_SCHEMA.fieldNames())
    merged = saved.select(*ASSIGNMENT_SCHEMA.fieldNames()).unionByName(drawn)
    written = snapshots.write_snapshot(merged, saved_root)
    return spark.read.schema(ASSIGNMENT_SCHEMA).parquet(written)


def run_experiment_analysis(
    spark: SparkSession, events: str, configs: DataFrame, plans: DataFrame, out_dir: str, seed: int = 42
) -> dict[str, DataFrame]:
    """Events to scorecard: sessions, enrolment, planned effects, metrics.

    Experiments with a plan are scored after injection, those without one
    as enrolled; an experiment whose plan has an invalid row is rejected.
    Every stage is written under `out_dir`.
    """
    clean = events_to_clean_sessions(spark, events, out_dir)
    enrolled = enrol_experiments(clean, configs, out_dir)
    sessions = enrolled["sessions"]
    planned = plans.select("experiment_id").distinct()
    rejected = validate_effect_plans(plans).where(~F.col("valid")).select("experiment_id").distinct()
    injected = inject_effects(sessions, plans, seed)
    injected = write_experiment_sessions(injected, f"{out_dir}/injected_sessions")
    truth = effect_ground_truth(applicable_plans(plans))
    truth.write.mode("overwrite").parquet(f"{out_dir}/ground_truth")
    untouched = sessions.join(planned, "experiment_id", "left_anti")
    scored_input = injected.unionByName(untouched).join(rejected, "experiment_id", "left_anti")
    scorecard = experiment_scorecard(scored_input)
    scorecard.write.mode("overwrite").parquet(f"{out_dir}/scorecard")
    return {
        "clean": clean,
        "sessions": sessions,
        "injected": injected,
        "ground_truth": spark.read.parquet(f"{out_dir}/ground_truth"),
        "scorecard": spark.read.parquet(f"{out_dir}/scorecard"),
    }


def effect_recovery_report(before: DataFrame, after: DataFrame, plans: DataFrame) -> DataFrame:
    """Each applied effect beside the change it made to the treatment arm.

    The treatment arm's mean of the metric, over the effect's segment, is taken
    before and after injection, so chance differences between the arms play no
    part.  The expected mean applies, in order, all effects on the metric that
    cover the whole segment: those without a segment and those with the same
    one.  A conversion effect never lowers the rate nor lifts it above one.
    """
    plan = applicable_plans(plans)
    lit = F.lit("")
    rows = plan.select(
        "experiment_id", "effect_order", "metric", "effect_type", "effect_size",
        F.coalesce("segment_col", lit).alias("_col"), F.coalesce("segment_value", lit).alias("_val"),
    )
    keys = ["experiment_id", "metric", "_col", "_val"]
    targets = rows.select(*keys).distinct()
    other = rows.select(F.col("experiment_id").alias("_e"), F.col("metric").alias("_m"), F.col("_col").alias("_c"), F.col("_val").alias("_v"), "effect_order", "effect_type", "effect_size")
    covers = (F.col("experiment_id") == F.col("_e")) & (F.col("metric") == F.col("_m")) & (
        (F.col("_c") == "") | ((F.col("_c") == F.col("_col")) & (F.col("_v") == F.col("_val")))
    )
    steps = targets.join(F.broadcast(other), covers).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("effect_order", "effect_type", "effect_size"))).alias("_steps")
    )
    names = plan.select("metric", "segment_col").distinct().collect()
    metrics = sorted({r.metric for r in names})
    segments = sorted({r.segment_col for r in names} - {None})

    def means(sessions: DataFrame, name: str) -> DataFrame:
        treated = sessions.where(F.col("variant") == TREATMENT).join(F.broadcast(steps), "experiment_id")
        inside = treated.where((F.col("_col") == "") | (_column_lookup(F.col("_col"), segments) == F.col("_val")))
        value = F.coalesce(*[F.when(F.col("metric") == m, F.col(m).cast("double")) for m in metrics], F.lit(None).cast("double"))
        return inside.groupBy(*keys).agg(F.avg(value).alias(name), F.count(value).alias("treatment_n"))

    def step(mean, effect):
        lifted = F.greatest(F.least(mean * effect["effect_size"], F.lit(1.0)), mean)
        scaled = F.when(F.col("metric") == CONVERSION_METRIC, lifted).otherwise(mean * effect["effect_size"])
        return F.when(effect["effect_type"] == MULTIPLICATIVE, scaled).otherwise(F.greatest(mean + effect["effect_size"], F.lit(0.0)))

    both = steps.join(means(before, "mean_before"), keys).join(means(after, "mean_after").drop("treatment_n"), keys)
    start = F.col("mean_before")
    expected = F.aggregate("_steps", start, step)
    return (
        rows.join(both, keys)
        .select(
            "experiment_id", "effect_order", "metric", "effect_type", "effect_size",
            F.when(F.col("_col") == "", "global").otherwise(F.concat("_col", F.lit(" = "), "_val")).alias("segment"),
            F.try_divide(expected - start, start).alias("expected_relative_lift"),
            F.try_divide(F.col("mean_after") - start, start).alias("measured_relative_lift"),
            "mean_before", "mean_after", "treatment_n",
        )
        .orderBy("experiment_id", "effect_order")
    )
