"""Readers for session extracts and the experiment configuration tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 14 columns of a raw session row, in file order.
SESSION_COLUMNS = (
    "user_pseudo_id",
    "session_id",
    "event_date",
    "device_type",
    "country",
    "traffic_source",
    "traffic_medium",
    "event_count",
    "pageviews",
    "transactions",
    "revenue",
    "add_to_cart_events",
    "session_start",
    "session_end",
)

EXPERIMENT_CONFIG_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("hypothesis", T.StringType()),
        T.StructField("primary_metric", T.StringType()),
        T.StructField("guardrail_metrics", T.ArrayType(T.StringType())),
        T.StructField("treatment_split", T.DoubleType()),
        T.StructField("stratify_by", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("seed", T.LongType()),
    ]
)

EFFECT_PLAN_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.StringType()),
        T.StructField("effect_order", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("effect_type", T.StringType()),
        T.StructField("effect_size", T.DoubleType()),
        T.StructField("segment_col", T.StringType()),
        T.StructField("segment_value", T.StringType()),
    ]
)

EXPOSURE_SCHEMA = T.StructType(
    [
        T.StructField("experiment_id", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("variant", T.StringType()),
        T.StructField("exposed_at", T.LongType()),
    ]
)


def read_session_extracts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Session extracts with every column as text.

    CSV is read by header name with no type inference (a CSV schema would
    bind by position, and inference merges ids such as `1234.50` and
    `1234.5`).  Parquet extracts are already text.
    """
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", True)
            .option("escape", '"')
            .csv(path)
        )
    return spark.read.format(fmt).load(path)


def read_experiment_configs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPERIMENT_CONFIG_SCHEMA).parquet(path)


def read_effect_plans(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EFFECT_PLAN_SCHEMA).parquet(path)


def read_exposures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPOSURE_SCHEMA).parquet(path)
