"""Mixing sources to target weights by a low-discrepancy schedule."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import WORD, stored, with_running_total

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
CHUNK = 1 << 14
TASK_SLOTS = 1 << 20


def word_count():
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``sources`` (source, source_size).

    The sources, by code point with null last, take the weights in turn and
    divide ``share`` of all words by them. A target stops at ``repeats``
    times its source; what is over goes to the others by weight. That is one
    water level: each target is the lesser of its stop and level x weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    stops = (
        sources.withColumn("source_no", number)
        .withColumn("weight", weight)
        .withColumn("stop", F.col("source_size") * F.lit(float(repeats)))
    )
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "source_no")
    filled = F.coalesce(F.sum("stop").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levels = stops.withColumn("level", (F.sum("source_size").over(everything) * F.lit(share) - filled) / open_weight)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.struct(F.col("stop") / F.col("weight"), F.col("source_no"), F.col("level")))
    level = F.coalesce(F.min(reached).over(everything)["level"], F.lit(math.inf))
    return levels.select("source", "source_no", "source_size", F.least("stop", level * F.col("weight")).alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """(source_no, block, slot): which block of words each slot takes.

    The van der Corput point of slot i is i with its bits reversed. Mapped
    through the cumulative targets, the points that fall on a source are one
    run of numbers, so each source gets its exact number of slots, spread
    evenly over the schedule. A source's slots, ranked, take its blocks in
    turn.
    """
    cumulative = F.sum("target").over(Window.orderBy("source_no"))
    runs = targets.select(
        "source_no",
        F.ceil((cumulative - F.col("target")) / block_words).alias("low"),
        F.ceil(cumulative / block_words).alias("high"),
    )
    slots = runs.agg(F.max("high")).first()[0] or 1
    bits = max(1, (slots - 1).bit_length())
    chunks = runs.where("low < high").select(
        "source_no", "high", F.explode(F.sequence("low", F.col("high") - 1, F.lit(CHUNK))).alias("from")
    )
    # Spark would merge the few short rows of chunks into one task; a number keeps them apart.
    points = chunks.repartition(slots // TASK_SLOTS + 1, "source_no", "from").select(
        "source_no", F.explode(F.sequence("from", F.least("high", F.col("from") + CHUNK) - 1)).alias("point")
    )
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    spread = points.select("source_no", slot.alias("slot")).withColumn("order", F.shiftleft("slot", 63 - bits))
    return with_running_total(spread, F.lit(1), "order", "block", ("source_no",)).drop("order")


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, repeats: int = 2, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents`` (doc_id, text, source) by its sources' targets.

    Returns the documents (doc_id, source, size, source_no, source_size,
    target, start), where ``start`` is a document's first word in its
    source's shuffled order, and the plan (source_no, start, slot, words):
    how many words of which document each slot takes. A source's words, up
    to ``repeats`` times over, are cut into blocks of ``block_words``, and
    the schedule says which slot takes which block. Documents without words
    have no rows in the plan. The order depends on doc_id and text alone, so
    reruns agree; repeated rows are documents of their own.
    """
    sizes = stored(
        documents.select("doc_id", "source", word_count().alias("size"), F.xxhash64("doc_id", "text").alias("order")), "mix-sizes"
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, repeats), "mix-targets")
    numbered = sizes.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).drop("_source")
    # The size is part of the order: documents without words would share a start.
    placed = stored(with_running_total(numbered, F.col("size"), "order", "start", ("source_no",)), "mix-order").drop("order")
    passes = placed.where("size > 0").select(
        "source_no", "start", "size", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("pass"), "source_size"
    )
    spans = passes.select("source_no", "start", (F.col("start") + F.col("pass") * F.col("source_size")).alias("low"), "size")
    first, last = F.floor(F.col("low") / block_words), F.floor((F.col("low") + F.col("size") - 1) / block_words)
    pieces = spans.select("source_no", "start", "low", "size", F.explode(F.sequence(first, last)).alias("block"))
    words = F.least(F.col("low") + F.col("size"), (F.col("block") + 1) * block_words) - F.greatest("low", F.col("block") * block_words)
    # The schedule comes from a few targets, so Spark expects few slots and would broadcast them all.
    plan = pieces.withColumn("words", words).join(schedule(targets, block_words).hint("merge"), ["source_no", "block"])
    return placed, plan.select("source_no", "start", "slot", "words")


def mixed_words(documents: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of every document:
    the words that the mix takes of it, repeats counted."""
    placed, plan = mix(documents)
    taken = plan.groupBy("source_no", "start").agg(F.sum("words").alias("_taken"))
    # Documents without words share the start of the next one; they take none.
    found = placed.join(taken, ["source_no", "start"], "left")
    return found.select(
        "doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).alias("taken")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: each appears as often as it is
    taken, to the nearest whole time, with its columns unchanged."""
    taken = mixed_words(documents).where("taken > 0 and 2 * taken >= size").select(
        F.col("doc_id").alias("_taken_id"), F.round(F.col("taken") / F.col("size")).cast("int").alias("_times")
    )
    times = taken.groupBy("_taken_id").agg(F.max("_times").alias("_times"))
    kept = documents.join(times, F.col("doc_id").eqNullSafe(F.col("_taken_id")))
    return kept.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*documents.columns)
