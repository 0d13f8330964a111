"""Scans of the nested web-analytics event log.

The log is read with a declared nested schema, never inferred, so a shard
with an unusual first file cannot change the types.  It may be one file or
a folder of daily shards; when the folder is partitioned by `event_date`
the day filter becomes a partition filter, otherwise it is pushed into the
Parquet reader as a row-group filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.sources.snapshots import is_file

EVENT_PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField(
            "event_params",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("value", EVENT_PARAM_VALUE)]
                )
            ),
        ),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("language", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [T.StructField("country", T.StringType()), T.StructField("continent", T.StringType())]
            ),
        ),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("total_item_quantity", T.LongType()),
                ]
            ),
        ),
        T.StructField("platform", T.StringType()),
    ]
)


def scan_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All event shards as one table, every row and nested field as stored."""
    return spark.read.schema(EVENTS_SCHEMA).format(fmt).load(path).select(*EVENTS_SCHEMA.fieldNames())


def day_range_filter(lo: str | None, hi: str | None):
    """Predicate on the `event_date` text for an inclusive yyyyMMdd range."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("event_date") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("event_date") <= F.lit(hi))
    return cond


def scan_events_date_range(
    spark: SparkSession, path: str, lo: str | None, hi: str | None, fmt: str = "parquet"
) -> DataFrame:
    """Only the events whose shard day lies in [lo, hi] (8-digit text compare).

    Late rows go by the shard they were delivered in (`event_date`), not by
    their timestamp.
    """
    return scan_events(spark, path, fmt).where(day_range_filter(lo, hi))


def event_files(spark: SparkSession, path: str) -> DataFrame:
    """file, size and modified of each Parquet file of the log, without reading any."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(path)
    return files.select(F.col("path").alias("file"), F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def scan_event_files(spark: SparkSession, root: str, files: list[str] | None) -> DataFrame:
    """Events of these files of the log at `root` (None: of all), with `_file`, the name that `event_files` gives."""
    reader = spark.read.schema(EVENTS_SCHEMA)
    if files and not is_file(spark, root):
        reader = reader.option("basePath", root)  # keeps columns that folder names hold
    # The scan writes names as URLs do, but for the plus sign.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return reader.parquet(*(files or [root])).select(*EVENTS_SCHEMA.fieldNames(), name.alias("_file"))
