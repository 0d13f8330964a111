"""Writers and read-backs for session tables.

Session tables are partitioned by `event_date`.  `write_by_day` replaces
exactly the days it produces, so reprocessing a day never duplicates it;
`replace_by_day` replaces the table, for full rebuilds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortforge.sources.tables import SESSION_COLUMNS

# Keep text exactly as stored: no trimming, nulls as empty fields and
# empty strings quoted, so the two stay distinguishable on read.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
}


def write_by_day(df: DataFrame, path: str, day_column: str = "event_date", fmt: str = "parquet") -> None:
    """Replace the day partitions present in `df`; other days are untouched.

    A rebalance on the day clusters each day's rows into few tasks, so a
    day is not scattered as one small file per task; adaptive execution
    coalesces small days and splits a heavy day over several tasks by the
    advisory partition size, so no day is funnelled into a single writer.
    """
    (
        df.hint("rebalance", day_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .format(fmt)
        .save(path)
    )


def replace_by_day(df: DataFrame, path: str, day_column: str = "event_date", fmt: str = "parquet") -> None:
    """Make `df` the whole content of the table, so days it lacks are gone."""
    (
        df.hint("rebalance", day_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(day_column)
        .format(fmt)
        .save(path)
    )


def read_by_day(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a day-partitioned table back with its declared schema and column order."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())


def write_sessions_csv(df: DataFrame, path: str) -> None:
    """Headered delimited text ordered by day, overwriting the target folder.

    The sort key extends past the day so a busy day can be split across
    several tasks instead of one.
    """
    ordered = df.orderBy(
        F.col("event_date").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in df.columns if c != "event_date"],
    )
    ordered.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_sessions_csv(spark: SparkSession, path: str, columns=SESSION_COLUMNS) -> DataFrame:
    """Read headered text back with every column as text (no inference).

    A missing folder raises Spark's path-not-found error.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def as_text(df: DataFrame) -> DataFrame:
    """Render every column as text: integers in decimal, doubles shortest."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def replace_json(df: DataFrame, path: str) -> DataFrame:
    """Make `df` the content of `path`, one JSON object a row with nulls written out, and read it back."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)
