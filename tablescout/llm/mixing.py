"""Mixing sources to target weights along a curriculum.

Each source has a weight, which sets how many words the mix takes from it, and a schedule, which
sets when. The schedule is integrated to the source's cumulative demand over the training run;
inverting that function gives the position at which each of its documents is due. Sorting by
position lays out the training order.

Everything here is DataFrame expressions, and no source is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescout.llm.common import WORD, stored, text_or_empty

#: Each source's documents are dealt into so many slices of a random order.
SLICES = 4096
#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Relative demand at the start and the end of training, for the sources in order, repeated.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def row_key(docs: DataFrame) -> Column:
    """A hash of a whole row, but for columns of types that can't be hashed."""
    return F.xxhash64(*(F.col(f"`{field.name}`") for field in docs.schema
                        if not isinstance(field.dataType, (T.MapType, T.VariantType))))


def draw() -> Column:
    """The random place of a row with ``row_key`` and ``doc_id`` within its source."""
    return F.xxhash64("row_key", "doc_id", F.lit("mix"))


def slice_of(drawn: Column) -> Column:
    """Sources are taken slice by slice; this is the slice of a row's place."""
    return F.pmod(F.shiftrightunsigned(drawn, 40), F.lit(SLICES))


def source_targets(sizes: DataFrame, share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """The number of words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row for each source. The sources, ordered
    by code point with null last, share ``share`` times all words by weight. None gets over
    ``max_repeats`` times its size; what is left over goes to the others by weight. So each gets
    the lesser of its limit and weight times a common rate. The limits are reached in the order
    of limit / weight, which gives the rate without trial.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    pick = lambda values: F.array(*map(F.lit, values))[F.pmod(place, F.lit(len(values)))]
    weighed = sizes.select(
        "source", "source_size", pick([float(w) for w in WEIGHTS]).alias("weight"),
        pick([start for start, _ in SCHEDULES]).alias("early"),
        pick([end for _, end in SCHEDULES]).alias("late"),
        (F.col("source_size") * max_repeats).alias("most"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rate = (share * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rated = weighed.withColumn("rate", rate)
    open_rate = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("most"), F.col("rate")))
    return rated.withColumn("rate", open_rate.over(everything)).select(
        "source", "source_size", "early", "late", F.coalesce(F.least(
            F.col("most"), F.col("rate") * F.col("weight")), "most").alias("target"))


def due(share: Column, early: Column, late: Column) -> Column:
    """When a source has met ``share`` of its demand, as a part of the training run.

    Demand runs linearly from ``early`` to ``late``. Its integral up to time t is
    early * t + (late - early) * t^2 / 2, of (early + late) / 2 in all; this is the inverse.
    """
    root = F.sqrt(early * early + share * (late * late - early * early))
    return F.when(early == late, share).otherwise((root - early) / (late - early))


def mix_plan(docs: DataFrame) -> DataFrame:
    """How often and when the mix takes each row.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. The result has one row for each
    different input row, with ``copies``, the number of input rows equal to it: ``doc_id``,
    ``row_key``, ``size`` (words), ``source``, ``source_size``, ``target``,
    ``passes`` (how often all rows of the source are taken), ``extra`` (how many of the copies
    are taken once more), ``before`` (the source's words ahead of the row in one pass),
    ``early`` and ``late``. A null source is a source of its own; rows without words are part of
    each pass and take up nothing.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    rows = stored(docs.select("doc_id", "source", row_key(docs).alias("row_key"),
                              size.alias("size"))
                  .groupBy("doc_id", "source", "row_key", "size")
                  .agg(F.count("*").alias("copies")), "mix")
    rows = rows.withColumns({"draw": draw(), "slice": slice_of(draw())})
    words = F.sum(F.col("size") * F.col("copies"))
    slices = rows.groupBy("source", "slice").agg(words.alias("words"))
    by_source = Window.partitionBy("source")
    ahead = by_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("slice_source"), F.col("slice").alias("slice_no"),
                           F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("slice_start"))
    targets = source_targets(rows.groupBy("source").agg(words.alias("source_size")))
    targets = targets.withColumnRenamed("source", "target_source")
    in_slice = (Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "row_key")
                .rowsBetween(Window.unboundedPreceding, -1))
    inner = rows.withColumn("inner", F.coalesce(words.over(in_slice), F.lit(0)))
    same = lambda name: F.col("source").eqNullSafe(F.col(name))
    placed = (inner.join(slices, same("slice_source") & (F.col("slice") == F.col("slice_no")))
              .join(targets, same("target_source"))
              .withColumn("before", F.col("slice_start") + F.col("inner"))
              .drop("slice", "slice_no", "slice_source", "slice_start", "inner", "draw",
                    "target_source"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(0)
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    # a row is taken once more if more than half of it lies within the rest
    extra = F.when((F.col("size") > 0) & (rest > 0), F.greatest(F.lit(0), F.least(
        F.col("copies"), F.round((rest - F.col("before")) / F.col("size")).cast("long")))) \
        .otherwise(0)
    return placed.withColumn("passes", passes).withColumn("extra", extra.cast("long"))


def positions(plan: DataFrame) -> DataFrame:
    """One row for each input row: the plan's columns, ``times`` (how often it is taken) and
    ``positions`` (when, each between 0 and 1, ascending)."""
    each = plan.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    times = F.col("passes") + F.when(F.col("copy") <= F.col("extra"), 1).otherwise(0)
    at = F.col("before") + (F.col("copy") - 0.5) * F.col("size")
    share = lambda k: F.least(F.lit(1.0), (k * F.col("source_size") + at) / F.greatest(
        F.col("target"), F.lit(1.0)))
    return (each.withColumn("times", times.cast("int")).withColumn("positions", F.when(
        F.col("times") > 0, F.transform(F.sequence(F.lit(0), F.col("times") - 1), lambda k: due(
            share(k), F.col("early"), F.col("late")))).otherwise(F.array().cast("array<double>"))))


def mixed_documents(docs: DataFrame, position: str | None = None) -> DataFrame:
    """The training order: every row as often as the mix takes it, sorted by position.

    Columns stay as they are; ``position`` names one to add, with each row's position between 0
    and 1. Tables that are written and read back need it, as Spark reads files in another order.
    Rows of sources that the mix does not need in full may be missing, others come more than once.
    """
    plan = positions(mix_plan(docs)).where("times > 0")
    # rows beyond the last slice that their source needs are left out before texts are moved; one
    # row for each source is written, so that Spark knows how small the table is
    last = stored(plan.groupBy(F.col("source").alias("of")).agg(
        F.max(slice_of(draw())).alias("last")), "mix-slices")
    plan = plan.select("row_key", "doc_id", F.explode("positions").alias("at"))
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", "source", row_key(docs).alias("row_key"))
    rows = rows.join(last, F.col("source").eqNullSafe(F.col("of")) & (
        slice_of(draw()) <= F.col("last")), "left_semi")
    single = rows.groupBy("row_key", "doc_id").agg(F.first("doc").alias("doc"))
    same = (plan["row_key"] == single["row_key"]) & plan["doc_id"].eqNullSafe(single["doc_id"])
    added = [F.col("at").alias(position)] if position else []
    return single.join(plan, same).select("doc", "at").orderBy("at").select("doc.*", *added)
