"""Near copies on two-word shingles: MinHash bands propose pairs, odd sketches
choose among them, and full shingle sets decide."""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import small_side, stored
from tripflow.llm.similarity import MIX, components, scramble

SAMPLES = 256
BANDS, ROWS = 32, 5  # sets at the bound of 0.8 share no band in 3 of a million cases
BITS = 1_024
# Sets at the bound have 51 differing samples on average; 90, six standard
# deviations more, leave about so many odd bits.
MOST_ODD = int(BITS / 2 * (1 - exp(-2 * 2 * 90 / BITS)))
DOCUMENTS_A_PART = 1_000
SHINGLES_A_PART = 2_000_000
SHINGLES_AT_ONCE = 4_096
MULTIPLY, ADD = np.random.default_rng(5).integers(0, 2**32, (2, SAMPLES, 1), dtype=np.uint32)
MULTIPLY |= np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct pairs of successive words,
    with A-Z in lower case. A single word is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.array([], np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) * MIX[0]
    return np.unique(scramble(hashes[:-1] + hashes[1:] * MIX[1] if len(words) > 1 else hashes))


def samples(found: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of ``SAMPLES`` hashes."""
    short, smallest = (found >> np.uint64(32)).astype(np.uint32), np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), SHINGLES_AT_ONCE):
        smallest = np.minimum(smallest, (MULTIPLY * short[at : at + SHINGLES_AT_ONCE] + ADD).min(axis=1))
    return smallest


def bands(smallest: np.ndarray) -> np.ndarray:
    """One hash for each run of ``ROWS`` samples, different for each band."""
    rows = smallest[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
    return scramble((rows * MIX[:ROWS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(smallest: np.ndarray) -> np.ndarray:
    """A bitmap in which each sample flips one bit: what two sets have in
    common cancels out when their bitmaps are combined by XOR."""
    numbered = smallest + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))
    flips = np.bincount((scramble(numbered) % np.uint64(BITS)).astype(np.int64), minlength=BITS)
    return np.packbits(flips % 2 == 1).view(np.uint64)


def signatures(documents: DataFrame) -> DataFrame:
    """(doc_id, n, key, bands, sketch): a document's set size, a hash of its
    set, its bands and its odd sketch."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text)
                smallest = samples(found)
                key = np.array([found.sum(dtype=np.uint64), np.bitwise_xor.reduce(scramble(found))]).tobytes()
                rows.append((doc_id, len(found), key, bands(smallest), odd_sketch(smallest).view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "key", "bands", "sketch"])

    named = documents.select("doc_id", "text").where("doc_id is not null")
    return named.mapInPandas(signed, "doc_id long, n long, key binary, bands array<long>, sketch array<long>")


def dealt(entries: DataFrame) -> DataFrame:
    """``entries`` (block, doc_id, n, everywhere) with the part of the block
    that each goes to. Parts have a bounded size; documents marked as
    ``everywhere`` go to all of them, so that they meet all others."""
    count = F.ceil(F.greatest(F.count(F.lit(1)) / DOCUMENTS_A_PART, F.sum("n") / SHINGLES_A_PART, F.lit(1)))
    parts = entries.groupBy("block").agg(count.alias("parts"))
    home = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return (
        entries.join(parts, "block")
        .withColumn("home", home)
        .withColumn("part", F.explode(F.when(F.col("everywhere"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("home"))))
    )


def alike(a: Column, b: Column) -> Column:
    """Whether two odd sketches differ in few enough bits for a link."""
    odd = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(odd, F.lit(0), lambda total, bits: total + bits) <= MOST_ODD


def with_partner_alike(rows: pd.DataFrame) -> pd.DataFrame:
    """The documents of a part that have another in it, of another component,
    whose odd sketch is alike."""
    sketches = np.stack(rows["sketch"].to_list()).view(np.uint64)
    n, component, home = (rows[c].to_numpy() for c in ("n", "component", "home"))
    here, found = home == rows["part"].iloc[0], np.zeros(len(rows), bool)
    for i in np.flatnonzero(rows["everywhere"].to_numpy()):
        others = np.flatnonzero((component != component[i]) & (here | here[i]) & (np.minimum(n, n[i]) * 5 >= np.maximum(n, n[i]) * 4))
        near = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64) <= MOST_ODD]
        found[near] = True
        found[i] |= len(near) > 0
    return rows.loc[found, ["block", "doc_id"]]


def confirmed(rows: pd.DataFrame) -> pd.DataFrame:
    """(a, b): links between documents of a part, by their full sets, that join
    all its components which have any link between them."""
    sets, ids, component = [shingles(text) for text in rows["text"]], rows["doc_id"].to_numpy(), rows["component"].to_numpy(copy=True)
    n, links = np.array([len(s) for s in sets]), []
    for i in range(len(rows)):
        for j in np.flatnonzero((component != component[i]) & (np.minimum(n, n[i]) * 5 >= np.maximum(n, n[i]) * 4)):
            if component[j] != component[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common * 100 >= (n[i] + n[j] - common) * 80:
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_within(parts: DataFrame, documents: DataFrame) -> DataFrame:
    """``confirmed`` links of all ``parts`` (block, part, doc_id, component)."""
    wanted = small_side(stored(parts.select("block", "part", "doc_id", "component"), "sketch-parts"))
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    return texts.groupBy("block", "part").applyInPandas(confirmed, "a long, b long")


def near_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document (doc_id, text).

    Two documents link when their sets of two-word shingles have a Jaccard
    similarity of 0.8 or more; a component is named by its smallest doc_id,
    which is the document kept. Equal sets are joined first, and one document
    stands for them.

    Documents that share a MinHash band meet in the block of the smallest
    doc_id with that band. First each is compared with the one block it shares
    most bands with, if the odd sketches of it and the block's first document
    are alike. This joins most copies. Blocks that still hold several components
    are searched whole: odd sketches find documents with a partner in another
    component, and only those are compared by their full sets. A block's
    largest component is dealt to parts, and the others meet each part.

    Rows without a doc_id are left out; documents without words link with
    nothing; rows with one doc_id are one document, linked by any of its texts.
    """
    signed = stored(signatures(documents), "sketches")
    sizes = signed.groupBy("doc_id").agg(F.min(F.struct("n", "key")).alias("set")).select("doc_id", "set.*")
    classes = sizes.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    classes = small_side(stored(classes.select("key", "first"), "sketch-classes"))
    members = stored(sizes.join(classes, "key", "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "sketch-members")
    copies = small_side(stored(members.where("doc_id != first").select("doc_id"), "sketch-copies"))
    firsts = signed.where("n > 0").join(copies, "doc_id", "left_anti")

    banded = firsts.select("doc_id", "n", F.explode("bands").alias("band"))
    blocks = banded.groupBy("band").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("last")).where("block != last")
    blocks = small_side(stored(blocks.select("band", "block"), "sketch-bands"))
    entries = banded.join(blocks, "band").groupBy("block", "doc_id").agg(F.count(F.lit(1)).alias("shared"), F.max("n").alias("n"))
    entries = stored(entries, "sketch-blocks")
    nodes = stored(entries.select(F.col("doc_id").alias("node")).distinct(), "sketch-nodes")

    closest = entries.where("block != doc_id").groupBy("doc_id").agg(F.max_by(F.struct("block", "n"), F.struct("shared", -F.col("block"))).alias("of")).select("doc_id", "of.*")
    sketches = firsts.select("doc_id", "sketch")
    heads = sketches.select(F.col("doc_id").alias("block"), F.col("sketch").alias("head"))
    near = stored(closest.join(sketches, "doc_id").join(heads, "block").where(alike(F.col("sketch"), F.col("head"))).select("block", "doc_id", "n"), "sketch-closest")
    heads = near.groupBy("block").agg(F.lit(0).cast("long").alias("n")).select("block", F.col("block").alias("doc_id"), "n", F.lit(True).alias("everywhere"))
    parts = dealt(near.withColumn("everywhere", F.lit(False)).unionByName(heads)).withColumn("component", F.col("doc_id"))
    links = stored(links_within(parts, documents), "sketch-links")

    groups = stored(components(nodes, links), "sketch-groups")
    across = entries.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    counted = across.groupBy("block", "component").agg(F.count(F.lit(1)).alias("count"))
    largest = counted.groupBy("block").agg(F.max_by("component", "count").alias("largest"), F.count(F.lit(1)).alias("several")).where("several > 1")
    rest = across.join(largest, "block").select("block", "doc_id", "n", "component", (F.col("component") != F.col("largest")).alias("everywhere"))
    rest = stored(rest, "sketch-rest")
    partnered = dealt(rest).join(sketches, "doc_id").groupBy("block", "part").applyInPandas(with_partner_alike, "block long, doc_id long")
    parts = dealt(rest.join(partnered.distinct(), ["block", "doc_id"]))
    links = links.union(stored(links_within(parts, documents), "sketch-links-across"))

    named = members.join(components(nodes, links).withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return named.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
