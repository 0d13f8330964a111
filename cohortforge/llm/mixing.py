"""Mix a corpus's sources to target weights along a training run.

Each source has a weight schedule: its weight at the start of training and at
the end, changing evenly in between.  Its integral over the run is the source's
weight in the whole mix, which sets how many words the source is to give.  The
schedule also tells how many of those words are due at any time.  A source's
documents are laid end to end in a random but fixed order, again and again if
it has to give more than it holds; the words before a document then tell, by
the inverse of that demand, at which position of the run it is read.

All of it is built from Spark's own functions.  A source that holds most of the
corpus is cut into parts by the random order, whose sizes are added up first,
so no task ever sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions.draws import uniform
from cohortforge.llm.texts import free_name
from cohortforge.runtime import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: (start, end) weights, given to the sources in turn; their means are 5, 2 and 1.
SCHEDULES = ((5.5, 4.5), (2.0, 2.0), (0.5, 1.5))
#: Most times that a document is read.
MOST_REPEATS = 3
#: Documents of a source that are put in order together, about.
ROWS_IN_PART = 2_000


def source_targets(sources: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, repeats: int = MOST_REPEATS) -> DataFrame:
    """`sources` (source, source_size) with `place`, the schedule's `early` and `late` weight and `target`.

    The targets share the sum of all sizes by weight.  None is above `repeats`
    times its source's size; what is cut off goes to the others by weight.
    `place` counts sources by code point, null last.  One row a source: the
    table is small even for a large corpus, so it is ordered as a whole.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    pairs = F.array(*[F.struct(F.lit(float(a)).alias("early"), F.lit(float(b)).alias("late")) for a, b in schedules])
    placed = sources.withColumn("place", place).withColumn("pair", F.get(pairs, (F.col("place") - 1) % len(schedules)))
    weighed = placed.select(
        *sources.columns, "place", "pair.early", "pair.late",
        ((F.col("pair.early") + F.col("pair.late")) / 2).alias("weight"), (F.col("source_size") * repeats).alias("most"),
    )
    # Sources reach their limit in this order as the level of words a unit of weight rises.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "place")
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    shared = weighed.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return shared.withColumn("target", target).drop("weight", "most", "level")


def run_position(share: Column, early: Column, late: Column) -> Column:
    """The part of the run after which `share` of a source's words are due."""
    root = F.sqrt(early * early + (late * late - early * early) * share)
    return F.coalesce(F.try_divide((early + late) * share, early + root), F.lit(0.0))


def mix_sources(
    documents: DataFrame,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    repeats: int = MOST_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    name: str = "mix",
    keep: Sequence[str] | None = None,
    seed: int = 42,
) -> DataFrame:
    """The `keep` columns (all by default) and a struct `name`, in the order of training.

    Its fields: `size`, the document's words; `source_size` and `target`, the
    words its source holds and is to give; `taken`, those the mix takes from
    the document; `positions`, from 0 to 1, at which it is read.  The document
    in which a source reaches its target is taken in part.  Rows are sorted by
    first position; documents that aren't read come last.

    A null text has no words; null is a source of its own.  Documents without
    words are never read.  Rows that repeat an id count each.  Equal input
    gives equal results, however it is partitioned.
    """
    keep = list(documents.columns if keep is None else keep)
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint")
    # Ids that repeat are told apart by their texts' hash.
    draw = uniform(seed, "mix", F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.xxhash64(text_col).cast("string"))
    sized = checkpointed(
        documents.select(
            F.struct(*[documents[c] for c in keep]).alias("kept"), F.col(source_col).cast("string").alias("source"),
            size.alias("size"), draw.alias("draw"),
        ),
        "document_sizes",
    )
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / ROWS_IN_PART).alias("parts"))
    # Written, so that Spark knows its size and broadcasts it only if it is small.
    sources = checkpointed(source_targets(sums, schedules, repeats), "source_targets").withColumnRenamed("source", "of")
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", F.floor(F.col("draw") * F.col("parts")))

    before = Window.partitionBy("place").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("place", "part").agg(F.sum("size").alias("words"))
    offsets = parts.select("place", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("place", "part").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    laid = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["place", "part"])

    first = F.col("offset") + F.col("ahead")
    starts = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: first + k * F.col("source_size"))
    due = F.floor("target")
    read = F.when(F.col("size") > 0, F.filter(starts, lambda s: s < due)).otherwise(F.array().cast("array<bigint>"))
    taken = F.aggregate(read, F.lit(0).cast("bigint"), lambda n, s: n + F.least(F.col("size"), due - s))
    positions = F.transform(read, lambda s: run_position(s / F.col("target"), F.col("early"), F.col("late")))
    mixed = laid.select("kept", "draw", F.struct("size", "source_size", "target", taken.alias("taken"), positions.alias("positions")).alias("made"))
    # By the draw too, so that documents that aren't read don't all go to one task.
    return mixed.orderBy(F.get("made.positions", F.lit(0)).asc_nulls_last(), "draw").select(
        *[F.col("kept")[c].alias(c) for c in keep], F.col("made").alias(free_name(documents.select(*keep), name))
    )
