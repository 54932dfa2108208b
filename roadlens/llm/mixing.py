"""Mixes sources to target weights along a curriculum whose weights change over training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roadlens.llm.running import running_total
from roadlens.sources.tables import materialize, read_table

MAX_REPEATS = 3
# Weight of a source in each equally long phase of training. Sources take these
# schedules in turn, in code-point order of their names; their means are 5, 2, 1.
SCHEDULES = ((6.0, 5.0, 4.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and ASCII line, tab and page breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Adds each source's ``schedule`` and ``target`` words to a table of (group, source, source_size).

    A source's weight is the integral of its schedule over training. The targets
    share the words of all sources by weight; a target stops at ``max_repeats``
    times its source, and the rest is shared again among the others. In order of
    how soon a source fills up, the level of the rest can be read off running
    sums, so this takes one pass over one row per source.
    """
    table = F.array(*(F.array(*(F.lit(float(w)) for w in s)) for s in schedules))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (
        sources.withColumn("schedule", F.element_at(table, (turn % len(schedules) + 1).cast("int")))
        .withColumn("weight", F.aggregate("schedule", F.lit(0.0), lambda a, w: a + w) / F.size("schedule"))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    filling = W.orderBy(F.col("most") / F.col("weight"), "group")
    earlier, everywhere = filling.rowsBetween(W.unboundedPreceding, -1), W.partitionBy(F.lit(0))

    def level(most: Column, weight: Column) -> Column:
        return (F.sum("source_size").over(everywhere) - most) / (F.sum("weight").over(everywhere) - weight)

    def before(c: str) -> Column:
        return F.coalesce(F.sum(c).over(earlier), F.lit(0.0))

    full = ranked.withColumn("full", F.col("most") / F.col("weight") <= level(before("most"), before("weight")))

    def filled(c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("full"), F.col(c))).over(everywhere), F.lit(0.0))

    share = F.when(~F.col("full"), level(filled("most"), filled("weight")) * F.col("weight"))
    return full.withColumn("target", F.coalesce(share, F.col("most"))).select(
        "group", "source_size", "schedule", "target"
    )


def training_time(share: Column, schedule: Column) -> Column:
    """The time in [0, 1) at which a source has delivered ``share`` of its target.

    The schedule's running integral is linear inside a phase, so its inverse is
    the phase in which the share is reached plus the fraction of that phase.
    """
    total = F.aggregate(schedule, F.lit(0.0), lambda a, w: a + w)
    step = F.aggregate(
        schedule,
        F.struct(F.lit(0.0).alias("time"), (share * total).alias("left")),
        lambda at, w: F.struct(
            (at["time"] + F.when(w > 0, F.least(F.lit(1.0), at["left"] / w)).otherwise(F.signum(at["left"]))).alias("time"),
            F.greatest(F.lit(0.0), at["left"] - w).alias("left"),
        ),
    )
    return step["time"] / F.size(schedule)


def curriculum(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: Column | str = "size",
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Plans what the mix takes from each document and when.

    Each source is laid out as an endless stream of its documents in a fixed
    shuffled order, and the mix reads the stream up to the source's target. A
    document read again counts again; the one in which the target ends counts with
    the words before it. Inverting the integrated schedule gives the training time
    at which each reading starts.

    Returns ``row`` (the input row as a struct), ``size``, ``source_size``,
    ``target``, ``taken`` words, and ``readings``: an array of (``time`` in [0, 1),
    ``words``), one per reading. Documents of null source form a source; those
    without words are never read. An empty table gives an empty plan. Equal input
    gives an equal plan, however it is partitioned.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("group"),
        F.col(source).alias("source"),
        F.coalesce(F.col(size) if isinstance(size, str) else size, F.lit(0)).cast("long").alias("size"),
    )
    sources = rows.groupBy("group").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    order = [F.xxhash64("key"), F.col("key"), F.col("size")]
    targets = source_targets(sources, schedules, max_repeats)
    planned = running_total(rows, "group", F.col("size"), order, "start", per_group=targets)
    end = F.round("target").cast("long")

    def reading(again: Column) -> Column:
        start = F.col("start") + again * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), end - start)).cast("long")
        time = F.when(words > 0, training_time(start / F.col("target"), F.col("schedule")))
        return F.struct(time.alias("time"), words.alias("words"))

    readings = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), reading), lambda r: r["words"] > 0)
    return planned.withColumn("readings", readings).select(
        "row",
        "size",
        "source_size",
        "target",
        F.aggregate("readings", F.lit(0).cast("long"), lambda a, r: a + r["words"]).alias("taken"),
        "readings",
    )


def training_order(plan: DataFrame) -> DataFrame:
    """One input row per reading, sorted by training time over all partitions.

    A reading cut by the end of its source's target stays, whole, if at least half
    of it was taken.
    """
    readings = plan.select("row", "size", F.explode("readings").alias("reading"))
    return readings.where(F.col("reading.words") * 2 >= F.col("size")).orderBy("reading.time").select("row.*")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix reads, in training order, each as often as it is read."""
    return training_order(curriculum(docs, size=word_count(F.col("text"))))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes from every document, in the order in which training first reads them."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    first = F.get("readings", F.lit(0))["time"]
    return (
        curriculum(sizes)
        .select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", "taken", first.alias("first_read"))
        .orderBy(F.col("first_read").asc_nulls_last(), "doc_id")
    )
