"""Near-duplicate documents: an exact Jaccard join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripflow.llm.frames import small_side, stored
from tripflow.operators.graph import connected_components

WORDS = 5
MARGIN = 0.05
PARTNERS = 8
LEAST_SHARED = 2
DOCUMENTS_A_PART = 1_000
SHINGLES_A_PART = 1_000_000
LINKS_A_TASK = 1_000_000
COMMON_SHARE = 0.001
LEAST_COMMON = 4
MOST_COMMON = 200_000
ROWS_AT_ONCE = 2_000
CHARACTERS_AT_ONCE = 1_000_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
SETS = "doc_id long, n int, shingles array<long>"


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * MIX[1]
    return (x ^ x >> np.uint64(29)) * MIX[2]


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of the batches, few enough at once to hold all their sets."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[start : start + ROWS_AT_ONCE]


def hashed(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles: runs
    of five words, with A-Z in lower case. A text of fewer words is one
    shingle; one without words has none."""
    at = 0
    while at < len(texts):
        words, sizes, characters = [], [], 0
        while at < len(texts) and (not sizes or characters < CHARACTERS_AT_ONCE):
            found = (texts[at] or "").encode("utf-8", "replace").lower().split()
            words += found
            sizes.append(len(found))
            characters += len(texts[at] or "")
            at += 1
        hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.array([], np.uint64)
        runs = max(0, len(hashes) - WORDS + 1)
        full = scramble(sum((hashes[i : i + runs] * MIX[i] for i in range(WORDS)), np.zeros(runs, np.uint64)))
        start = 0
        for size in sizes:
            if size >= WORDS:
                yield np.unique(full[start : start + size - WORDS + 1])
            elif size:
                yield scramble(np.array([sum(int(h) * int(m) for h, m in zip(hashes[start : start + size], MIX)) + size & 0xFFFFFFFFFFFFFFFF], np.uint64))
            else:
                yield np.array([], np.uint64)
            start += size


def shingle_sets(documents: DataFrame) -> DataFrame:
    """(doc_id, n, key, common): the size and a hash of each document's
    shingle set; in rows without doc_id, shingles found in over a thousandth
    of a run of documents."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = list(hashed(batch["text"].tolist()))
            key = [np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(scramble(s))]).tobytes().hex() for s in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n": [len(s) for s in found], "key": key, "common": None})
            shingles, counts = np.unique(np.concatenate(found), return_counts=True)
            often = shingles[counts >= max(LEAST_COMMON, COMMON_SHARE * len(found))]
            if len(often):
                yield pd.DataFrame({"doc_id": pd.array([None], "Int64"), "n": [0], "key": [""], "common": [often.view(np.int64)]})

    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(sets, "doc_id long, n int, key string, common array<long>")


def least_overlap(a: Column, b: Column) -> Column:
    """The common shingles that two sets of these sizes need at least: 75 % of
    the union is 75/175 of both sizes together."""
    return F.ceil((a + b) * 75 / F.lit(175))


def prefixes(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """(doc_id, n, shingles): each document's first shingles in one order that
    holds for all: by hash, those in ``common`` last. Of equal sets read
    together, only that of the smallest doc_id is returned."""

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            batch = batch.sort_values("doc_id")
            rows, seen = [], set()
            for doc_id, shingles in zip(batch["doc_id"], hashed(batch["text"].tolist()), strict=True):
                n, key = len(shingles), (len(shingles), int(shingles.sum(dtype=np.uint64)))
                if n and key not in seen:
                    seen.add(key)
                    at = np.minimum(np.searchsorted(common, shingles), max(0, len(common) - 1))
                    late = common[at] == shingles if len(common) else np.zeros(n, bool)
                    keep = n - -(-n * 3 // 4) + 1 + int(n * MARGIN)
                    rows.append((doc_id, n, np.concatenate([shingles[~late], shingles[late]])[:keep].view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "shingles"])

    return documents.select("doc_id", "text").where("doc_id is not null").mapInPandas(first, SETS)


def full_sets(documents: DataFrame) -> DataFrame:
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found = [s.view(np.int64) for s in hashed(batch["text"].tolist())]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "n": [len(s) for s in found], "shingles": found})

    return documents.select("doc_id", "text").mapInPandas(sets, SETS)


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets overlap enough."""
    pairs = small_side(stored(pairs.select("a", "b"), "pairs-to-check"))
    sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id", "left_semi")
    a = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(overlap >= least_overlap(F.col("n_a"), F.col("n_b"))).select("a", "b")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document (doc_id, text).

    Two documents link when their shingle sets have a Jaccard similarity of
    0.75 or more; a component is named by its smallest doc_id. Equal sets are
    joined first, and one document stands for them.

    The rest is a product of the sparse document x shingle matrix with its
    transpose, which keeps only entries that can reach the bound. Linked sets
    of sizes a and b have at least o = 75/175 (a + b) shingles in common.
    Ordered alike, their first common ones lie within the first a - o and
    b - o others, so a prefix of a quarter and a margin has each link, and by
    at least the margin's number of shingles. Documents with fewer shared
    columns than that are dropped. The others are first compared with a few
    partners and grouped; then only documents of different groups are
    multiplied, in blocks (``product_links``).

    Common shingles come last in the order, which keeps columns short; which
    are taken for common changes the speed, not the result. Rows without a
    doc_id are left out; documents without words link with nothing; of rows
    with one doc_id, any may stand for it.
    """
    found = stored(shingle_sets(documents), "shingle-sets")
    sizes = found.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("n", "key")).alias("set")).select("doc_id", "set.*")
    common = (
        found.select(F.explode("common").alias("shingle")).groupBy("shingle").count().orderBy(F.desc("count"), "shingle").limit(MOST_COMMON).select("shingle")
    )
    late = np.sort(np.array(common.toPandas()["shingle"], dtype=np.int64).view(np.uint64))
    # Stored, so that the join below can split the members of a large class.
    several = sizes.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    classes = small_side(stored(several.select("key", "first"), "copied-sets"))
    members = stored(sizes.join(classes, "key", "left").select("doc_id", "n", F.coalesce("first", "doc_id").alias("first")), "shingle-classes")

    # Columns with several documents.
    entries = prefixes(documents, late).select("doc_id", "n", F.explode("shingles").alias("shingle"))
    alone = F.count(F.lit(1)).over(by_shingle()) == 1
    shared = stored(entries.withColumn("alone", alone).where("not alone").drop("alone"), "shared-shingles")
    copies = members.where("doc_id != first").select("doc_id")
    shared = shared.join(copies, "doc_id", "left_anti")
    columns = stored(with_enough_columns(shared), "shingle-columns")

    candidates = stored(columns.select("doc_id").distinct(), "candidates")
    sets = stored(full_sets(documents.join(small_side(candidates), "doc_id", "left_semi")), "candidate-sets")
    nodes = candidates.select(F.col("doc_id").alias("node"))
    apart = nodes.withColumn("component", F.col("node"))
    links = stored(linked(partner_pairs(columns_across(columns, apart)), sets), "partner-links")
    groups = stored(components(nodes, links), "partner-groups")
    links = links.union(stored(product_links(columns_across(columns, groups), sets), "product-links"))
    groups = components(nodes, links)

    named = members.join(groups.withColumnRenamed("node", "first"), "first", "left")
    return named.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def by_shingle() -> WindowSpec:
    return Window.partitionBy("shingle")


def columns_across(columns: DataFrame, groups: DataFrame) -> DataFrame:
    """Columns that join several groups, of documents with enough of them."""
    across = columns.join(groups.withColumnRenamed("node", "doc_id"), "doc_id")
    several = F.min("component").over(by_shingle()) != F.max("component").over(by_shingle())
    return with_enough_columns(across.withColumn("several", several).where("several").drop("several"))


def with_enough_columns(columns: DataFrame) -> DataFrame:
    """The rows of documents that have as many as any link needs."""
    rows = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    return columns.withColumn("rows", rows).where(F.col("rows") >= F.greatest(F.lit(1), F.floor(F.col("n") * MARGIN))).drop("rows")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component): nodes with the smallest node that stored ``links``
    (a, b) connect them to.

    Each task first reduces up to ``LINKS_A_TASK`` links to their groups. Only
    where several tasks did so can groups still need joining.
    """
    tasks = max(1, -(-links.count() // LINKS_A_TASK))
    reduced = stored(links.coalesce(tasks).mapInPandas(joined, "a long, b long"), "joined-links")
    if tasks > 1:
        return connected_components(nodes, reduced.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return nodes.join(reduced.withColumnRenamed("b", "node"), "node", "left").select("node", F.coalesce("a", "node").alias("component"))


def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(smallest of its group, node) of all linked nodes but the smallest."""
    above: dict[int, int] = {}

    def smallest(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = sorted((smallest(a), smallest(b)))
            above[b] = a
    groups = [(smallest(node), node) for node in list(above)]
    yield pd.DataFrame([g for g in groups if g[0] != g[1]], columns=["a", "b"], dtype="int64")


def partner_pairs(columns: DataFrame) -> DataFrame:
    """(a, b): documents of different groups, of which one is the first in
    some column by one of several orders, with several such columns."""
    order = F.xxhash64("doc_id", F.pmod("shingle", F.lit(PARTNERS)))
    partner = F.min(F.struct(order.alias("order"), "doc_id", "n", "component")).over(by_shingle())
    ids, sizes = (F.col("doc_id"), F.col("partner.doc_id")), (F.col("n"), F.col("partner.n"))
    return (
        columns.withColumn("partner", partner)
        .where((F.col("component") != F.col("partner.component")) & (F.least(*sizes) * 4 >= F.greatest(*sizes) * 3))
        .groupBy(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
        .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least(*sizes)).alias("n"))
        .where(F.col("shared") >= F.greatest(F.lit(LEAST_SHARED), F.col("n") * MARGIN / (2 * PARTNERS)))
        .select("a", "b")
    )


def product_links(columns: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): links that join all groups of ``columns`` (shingle, doc_id, n,
    component) which have any link between them.

    The product of the document x shingle matrix with its transpose, in
    blocks. Columns with the same smallest document make a block, as near
    copies share most of theirs. Of all the columns that a link needs, some
    block has at least its share by the number of blocks that a document is
    in, so documents with fewer leave the block. The others are dealt to
    parts of bounded size, and each two parts are one task's work.
    """
    blocked = columns.withColumn("block", F.min("doc_id").over(by_shingle()))
    entries = blocked.groupBy("block", "doc_id").agg(F.count(F.lit(1)).alias("shared"), F.first("n").alias("n"), F.first("component").alias("component"))
    blocks_of_it = F.count(F.lit(1)).over(Window.partitionBy("doc_id"))
    entries = stored(entries.withColumn("blocks", blocks_of_it).where(F.col("shared") * F.col("blocks") >= F.floor(F.col("n") * MARGIN)), "block-entries")
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / DOCUMENTS_A_PART, F.sum("n") / SHINGLES_A_PART))
    blocks = entries.groupBy("block").agg(parts.alias("parts"), F.min("component").alias("first"), F.max("component").alias("last"))
    blocks = small_side(stored(blocks.where("first != last").select("block", "parts"), "blocks"))
    placed = entries.join(blocks, "block").select("block", "doc_id", "n", "component", "parts")
    dealt = (
        small_side(stored(placed, "block-places"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "n", "component", "shingles")
    )
    return dealt.groupBy("block", "low", "high").applyInPandas(multiply, "a long, b long").distinct()


def multiply(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the documents of two parts, or within one, that join
    their groups: the product's rows one by one, less what is joined already."""
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    ids, n, part, group = (rows[c].to_numpy(copy=True) for c in ("doc_id", "n", "part", "component"))
    document = np.repeat(np.arange(len(rows)), rows["shingles"].map(len))
    _, column, counts = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    size = np.bincount(document[shared], minlength=len(rows))
    of_document = np.split(column[shared], np.cumsum(size)[:-1])
    own, links = np.zeros(len(counts), bool), []
    for i in np.flatnonzero(part == low):
        others = (part == high) & (group != group[i]) & (np.minimum(size, size[i]) * 175 >= (n + n[i]) * 75)
        if low == high:
            others[:i] = False
        others = np.flatnonzero(others)
        if len(others):
            own[of_document[i]] = True
            overlap = np.add.reduceat(own[np.concatenate([of_document[j] for j in others])], np.cumsum(size[others]) - size[others], dtype=np.int64)
            own[of_document[i]] = False
            found = others[overlap * 175 >= (n[others] + n[i]) * 75]
            joined, first = np.unique(group[found], return_index=True)
            links += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in found[first]]
            group[np.isin(group, joined)] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each component: that with its
    smallest doc_id."""
    others = near_duplicates(documents).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return documents.join(small_side(stored(others, "near-copies")), F.col("doc_id") == F.col("_copy"), "left_anti")
