"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, over and over up to
``max_repeats`` times.  A document's virtual finish time is the number of
words its source has sent once it is through, divided by the source's target.
Sorted by finish time over all sources, the documents interleave in
proportion to the targets; the mix is the head of that order that fits the
total budget.

Neither the queues nor the global order is ever in one task.  Running totals
are taken in two steps: over ranges of the order, whose totals form a small
table, and inside each range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm.tables import read_documents, written

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 20_000
_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weigh_in_turn(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, by code point, null last.

    One window over the table of sources, which has one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the sum of ``source_size`` by ``weight``; no target above ``max_repeats`` sizes.

    What a full source cannot take is shared again among the others.  The
    end of that process is one common level of words per weight: sources that
    it would overfill keep their ceiling.  They are those with the lowest
    ceiling per weight, so a running total in that order finds the level.
    """
    ceiling = F.col("source_size") * F.lit(max_repeats)
    order = Window.orderBy("fill", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    steps = (
        sources.withColumn("ceiling", ceiling)
        .withColumn("fill", F.col("ceiling") / F.col("weight"))
        .withColumn("full", F.coalesce(F.sum("ceiling").over(order.rowsBetween(*_BEFORE)), F.lit(0)))
        .withColumn("shares", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(whole) - F.col("full")) / F.col("shares"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(whole)["level"])
    )
    return steps.withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("ceiling")).cast("double"))


def queue_documents(docs: DataFrame, max_repeats: int = 3, seed: int = 11) -> DataFrame:
    """How often the mix takes each document: one row per distinct document.

    Rows equal in ``doc_id``, ``source`` and ``text`` queue as one entry with
    their number in ``rows``, so they are taken equally often.  ``order`` is a
    seeded hash that shuffles the queue alike in every run.  ``size`` counts
    the words of one row; documents without words are never taken, a null
    source is a source of its own, and an empty table gives no entries.
    ``copies`` runs from 0 to ``max_repeats``; ``sent`` is the number of words
    that the source has sent once the entry is through for the first time.
    """
    entries = written(
        docs.select("doc_id", "source", word_count("text").alias("size"), _text_hash(seed).alias("order"))
        .groupBy("doc_id", "source", "size", "order")
        .agg(F.count(F.lit(1)).alias("rows")),
        "mix-entries",
    ).withColumn("words", F.col("size") * F.col("rows"))
    by_source = entries.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("n"))
    shares = written(targets(weigh_in_turn(by_source), max_repeats), "mix-targets")
    budget, n = shares.agg(F.sum("source_size"), F.sum("n")).first()
    ranges = max(1, -(-(n or 0) // RANGE_ROWS))
    queued = _queue(entries, shares, ranges)
    last = _last_finish(queued, budget, max_repeats, ranges) if budget else 0.0
    taken = sum(F.when((F.col("size") > 0) & (_finish(turn) <= F.lit(last)), 1).otherwise(0) for turn in range(max_repeats))
    return queued.select("doc_id", "source", "order", "rows", "size", "source_size", "sent", "target", taken.alias("copies"))


def interleave(docs: DataFrame, queue: DataFrame, seed: int = 11) -> DataFrame:
    """Every copy in the mix as ``row``, with its ``order`` and ``finish`` time, sorted by the latter.

    ``queue`` is what ``queue_documents`` gives for ``docs`` and ``seed``.
    """
    taken = queue.where("copies > 0").select(
        F.col("doc_id").alias("d"), F.col("source").alias("s"), F.col("order").alias("o"), "copies", "sent", "source_size", "target"
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), _text_hash(seed).alias("order"))
    same = F.col("row.doc_id").eqNullSafe(F.col("d")) & F.col("row.source").eqNullSafe(F.col("s")) & (F.col("order") == F.col("o"))
    turns = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("turn")
    return (
        rows.join(taken, same)
        .select("row", "order", "sent", "source_size", "target", turns)
        .select("row", "order", _finish(F.col("turn")).alias("finish"))
        .repartitionByRange("finish", "order")
        .sortWithinPartitions("finish", "order")
    )


def mix_sources(docs: DataFrame, max_repeats: int = 3, seed: int = 11) -> DataFrame:
    """The mixed corpus in its order: every row of ``docs`` as often as the mix takes it."""
    return interleave(docs, queue_documents(docs, max_repeats, seed), seed).select("row.*")


def _text_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _queue(entries: DataFrame, shares: DataFrame, ranges: int) -> DataFrame:
    """Words that each entry's source has sent when the entry is through."""
    entries = entries.withColumn("range", F.pmod(F.shiftright("order", 20), F.lit(ranges)).cast("int"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range").rowsBetween(*_BEFORE))
    starts = (
        entries.groupBy("source", "range")
        .agg(F.sum("words").alias("words"))
        .withColumn("before", F.coalesce(before, F.lit(0)))
        .join(shares.select(F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s")))
        .select(F.col("source").alias("s"), F.col("range").alias("r"), "before", "source_size", "target")
    )
    inside = Window.partitionBy("source", "range").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        entries.withColumn("inside", F.sum("words").over(inside))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
        .withColumn("sent", F.col("before") + F.col("inside"))
    )


def _finish(turn: int | Column) -> Column:
    """Virtual finish time in the given pass over the source (0 is the first)."""
    return (F.col("source_size") * turn + F.col("sent")) / F.col("target")


def _last_finish(queued: DataFrame, budget: int, max_repeats: int, ranges: int) -> float:
    """Finish time of the last document that fits the budget in the global order."""
    turns = F.explode(F.array(*map(F.lit, range(max_repeats))))
    copies = (
        queued.where(F.col("size") > 0)
        .select("words", "sent", "source_size", "target", turns.alias("turn"))
        .select("words", _finish(F.col("turn")).alias("finish"))
        # The total budget is reached close to time 1; beyond it, one range will do.
        .withColumn("range", F.least(F.floor(F.col("finish") * ranges), F.lit(2 * ranges)).cast("int"))
    )
    totals = copies.groupBy("range").agg(F.sum("words").alias("words"))
    before = F.coalesce(F.sum("words").over(Window.orderBy("range").rowsBetween(*_BEFORE)), F.lit(0))
    cut = (
        totals.withColumn("before", before)
        .where(F.col("before") < budget)
        .orderBy(F.desc("range"))
        .first()
    )
    running = F.sum("words").over(Window.orderBy("finish", "words").rowsBetween(Window.unboundedPreceding, 0))
    inside = copies.where(F.col("range") == cut["range"]).withColumn("running", running)
    last = inside.where(F.col("running") <= budget - cut["before"]).agg(F.max("finish")).first()[0]
    return last if last is not None else math.nextafter(cut["range"] / ranges, 0)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mix of all documents; list the words it holds of each, next to its source's target."""
    docs = read_documents(spark, data_dir)
    queue = written(queue_documents(docs), "mix-queue")
    # A row stays in one column, where its own columns may have any name.
    mix = written(interleave(docs, queue), "mix", compression="zstd")
    held = mix.groupBy(F.col("row.doc_id").alias("d"), F.col("row.source").alias("s"), F.col("order").alias("o")).agg(
        F.sum(word_count("row.text")).alias("held")
    )
    same = F.col("doc_id").eqNullSafe(F.col("d")) & F.col("source").eqNullSafe(F.col("s")) & (F.col("order") == F.col("o"))
    return queue.join(held, same, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce(F.col("held") / F.col("rows"), F.lit(0)).cast("long").alias("taken"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("row"),
    ).drop("row")
