"""Two-level ranks, exact quantiles and chunked history equal their plain forms."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortforge.operators.history import add_user_history
from cohortforge.operators.ranking import exact_quantiles, exact_rank


def test_exact_rank_matches_row_number(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).cast("string").alias("g"), F.col("id").cast("string").alias("k"), F.rand(3).alias("u")
    )
    ranked = exact_rank(df, ["g"], "u", ["k"], buckets=64)
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("u", "k")))
    joined = ranked.join(plain, ["g", "k"])
    assert joined.where(F.col("_rank") != F.col("r")).count() == 0
    assert joined.where(F.col("_group_n") != F.when(F.col("g") == "0", 1667).otherwise(1667 - (F.col("g") == "2").cast("int"))).count() == 0


def test_exact_quantiles_match_numpy(spark):
    values = [1.0, 2.0, 4.0, 10.0] + [5.5] * 7 + [float(x) for x in np.linspace(0, 100, 53)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    row = exact_quantiles(df, "v", (0.25, 0.5, 0.75)).first()
    assert row.n == len(values)
    assert [row.q0, row.q1, row.q2] == list(np.quantile(values, [0.25, 0.5, 0.75]))
    small = exact_quantiles(spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double"), "v", (0.25, 0.5, 0.75)).first()
    assert [small.q0, small.q1, small.q2] == [1.75, 3.0, 5.5]


def test_history_of_a_heavy_user_spans_chunks(spark):
    # One made-up visitor owns most rows, so range partitioning splits it across chunks.
    rows = [("heavy", str(i), int(i * 7 % 1000) if i % 50 else None, i % 4, float(i % 3), i % 2, float(i % 5) / 2)
            for i in range(3000)]
    rows += [(f"light{i}", "1", i, 1, 1.0, 0, 1.0) for i in range(200)]
    df = spark.createDataFrame(
        rows, "user_pseudo_id string, session_id string, session_start bigint, pageviews bigint, revenue double, "
              "transactions bigint, engagement_score double").repartition(8)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = add_user_history(df)
        assert got.where("user_pseudo_id = 'heavy'").select(F.spark_partition_id()).distinct().count() >= 1
        chunks = df.repartitionByRange("user_pseudo_id", F.col("session_start").asc_nulls_last(), "session_id")
        assert chunks.where("user_pseudo_id = 'heavy'").select(F.spark_partition_id()).distinct().count() > 2
        w = Window.partitionBy("user_pseudo_id").orderBy(
            F.col("session_start").asc_nulls_last(), F.col("session_id").asc_nulls_last()
        ).rowsBetween(Window.unboundedPreceding, -1)
        plain = df.select(
            "user_pseudo_id", "session_id",
            F.count(F.lit(1)).over(w).alias("n"),
            F.coalesce(F.sum("pageviews").over(w), F.lit(0)).alias("pv"),
            F.coalesce(F.sum("revenue").over(w), F.lit(0.0)).alias("rev"),
            F.coalesce(F.avg("engagement_score").over(w), F.lit(0.0)).alias("eng"),
        )
        joined = got.join(plain, ["user_pseudo_id", "session_id"])
        assert joined.count() == 3200
        bad = joined.where(
            (F.col("prior_sessions") != F.col("n")) | (F.col("prior_pageviews") != F.col("pv"))
            | (F.abs(F.col("prior_revenue") - F.col("rev")) > 1e-6)
            | (F.abs(F.col("prior_avg_engagement") - F.col("eng")) > 1e-9)
        )
        assert bad.count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
