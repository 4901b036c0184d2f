"""Benchmark passages in documents, found by spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import small_side, stored

# 1: the token counts, 0: it may differ.
MASKS = ("110010011", "1100111", "111101")
MISMATCH = 2
LONG_OVERLAP = 13
ITEM_SHARE = 0.75
SHORT_ITEM = 9


def tokens(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)"))


def seeds(texts: DataFrame, name: str, masks: tuple[str, ...]) -> DataFrame:
    """(name, position, seed): for each mask and place, a hash of the tokens
    under the mask's ones. ``texts`` has the columns ``name`` and tokens."""
    width = max(map(len, masks))
    shifted = F.arrays_zip(*(F.slice("tokens", i + 1, F.greatest(F.size("tokens"), F.lit(1))).alias(f"t{i}") for i in range(width)))
    rows = texts.where(F.size("tokens") > 0).select(name, F.posexplode(shifted).alias("position", "window"))
    hashes = []
    for number, mask in enumerate(masks):
        under = [F.col("window")[f"t{i}"] for i, bit in enumerate(mask) if bit == "1"]
        hashes.append(F.when(under[-1].isNotNull(), F.xxhash64(F.lit(number), *under)))
    return rows.select(name, "position", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def longest_overlap(same: Column) -> Column:
    """The best run of aligned tokens: one point for a match, ``MISMATCH``
    off for a substitution."""
    start = F.struct(F.lit(0).alias("here"), F.lit(0).alias("best"))

    def step(state: Column, match: Column) -> Column:
        here = F.greatest(F.lit(0), state["here"] + F.when(match, 1).otherwise(-MISMATCH))
        return F.struct(here.alias("here"), F.greatest(state["best"], here).alias("best"))

    return F.aggregate(same, start, step, lambda state: state["best"])


def contaminated(documents: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Overlaps of ``documents`` (doc_id, text) with ``benchmark`` (item_id,
    text): one row for each pair, (doc_id, item_id, first_token, matched,
    item_tokens, overlap).

    Fixed masks hash the tokens at some positions and ignore the others, so
    a seed survives substitutions at the ignored ones. Where a document and
    an item share a seed, their tokens are aligned there and compared. A
    pair counts if ``ITEM_SHARE`` of the item's tokens match in place, or if
    some stretch scores ``LONG_OVERLAP`` (``longest_overlap``). Items of fewer
    than ``SHORT_ITEM`` tokens count only if all their tokens match. Items
    shorter than every mask are phrases that any text may hold; they match
    nothing, as do missing and empty texts. Of repeated rows, the best counts.

    A match is missed where its substitutions leave no seed. Of all placements
    of as many substitutions as ``ITEM_SHARE`` allows, ``MASKS`` miss at most
    6 %: 5.6 % in 9 tokens, 3.6 % in 12, 0.4 % in 16. Matches without
    substitutions are always found.
    """
    items = stored(benchmark.select("item_id", tokens("text").alias("tokens")), "benchmark-tokens")
    known = stored(seeds(items, "item_id", masks).withColumnRenamed("position", "item_position").distinct(), "benchmark-seeds")
    hits = stored(
        seeds(documents.select("doc_id", tokens("text").alias("tokens")), "doc_id", masks)
        .join(small_side(known), "seed")
        .select("doc_id", "item_id", (F.col("position") - F.col("item_position")).alias("shift"))
        .distinct(),
        "benchmark-hits",
    )
    aligned = (
        documents.select("doc_id", "text")
        .join(small_side(hits), "doc_id")
        .withColumn("doc_tokens", tokens("text"))
        .join(small_side(items), "item_id")
    )
    skipped, first = F.greatest(F.lit(0), -F.col("shift")), F.greatest(F.lit(0), F.col("shift"))
    length = F.greatest(F.lit(0), F.least(F.size("tokens") - skipped, F.size("doc_tokens") - first))
    same = F.zip_with(
        F.slice("tokens", skipped + 1, length), F.slice("doc_tokens", first + 1, length), lambda a, b: a == b
    )
    compared = aligned.select("doc_id", "item_id", first.alias("first_token"), same.alias("same"), F.size("tokens").alias("item_tokens"))
    needed = F.when(F.col("item_tokens") < SHORT_ITEM, F.col("item_tokens")).otherwise(ITEM_SHARE * F.col("item_tokens"))
    scored = compared.select(
        "doc_id",
        "item_id",
        F.struct(F.size(F.filter("same", lambda s: s)).alias("matched"), longest_overlap(F.col("same")).alias("overlap"), -F.col("first_token")).alias("found"),
        "item_tokens",
    ).where((F.col("found.matched") >= needed) | (F.col("found.overlap") >= LONG_OVERLAP))
    best = scored.groupBy("doc_id", "item_id").agg(F.max("found").alias("found"), F.max("item_tokens").alias("item_tokens"))
    return best.select("doc_id", "item_id", (-F.col("found.col3")).alias("first_token"), "found.matched", "item_tokens", "found.overlap")


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that overlap with the benchmark."""
    found = contaminated(documents, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(small_side(stored(found, "contaminated")), F.col("doc_id") == F.col("_found"), "left_anti")
