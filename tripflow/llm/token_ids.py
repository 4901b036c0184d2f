"""Token ids written as patched frame-of-reference blocks."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.frames import small_side, stored
from tripflow.llm.tokens import PARTS, byte_letters

BLOCK = 4096
PERCENTILE = 98
PAGE_IDS = 1 << 18
CACHED = 1_000_000
LONGEST_KEPT = 40

LETTERS = re.compile(r"[^\W\d_]+")
# A space between other white space, or at the end after some. The pre-tokenizer may keep it with what is
# before it; all other spaces begin a piece.
WIDE_SPACE = re.compile(r"[^\S\x1c-\x1f] (?![\S\x1c-\x1f])")

PAGES = "part int, page int, doc_ids array<long>, lengths array<long>, starts array<int>, blocks binary"
IDS = np.dtype("<u4")


def pack(ids: np.ndarray) -> bytes:
    """One block: its minimum, its width in bits, the number of ids and of
    exceptions; then all ids less the minimum, cut to the width; then the
    exceptions' places and what the width cut off.

    The width is the ``PERCENTILE`` of the bits that the differences need.
    """
    low = int(ids.min()) if len(ids) else 0
    rest = (ids - low).astype(np.uint32)
    needed = np.frexp(rest.astype(np.float64))[1]
    place = -(-(len(ids) - 1) * PERCENTILE // 100)
    width = int(np.partition(needed, place)[place]) if len(ids) else 0
    over = np.flatnonzero(needed > width)
    bits = np.unpackbits(rest.astype(IDS).view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    head = np.array([low, width, len(ids), len(over)], IDS)
    high = (rest[over].astype(np.uint64) >> np.uint64(width)).astype(IDS)
    return b"".join([head.tobytes(), np.packbits(bits, bitorder="little").tobytes(), over.astype("<u2").tobytes(), high.tobytes()])


def unpack(block: bytes) -> np.ndarray:
    low, width, n, n_over = np.frombuffer(block, IDS, 4).tolist()
    at = 16 + (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(block, np.uint8, at - 16, 16), count=n * width, bitorder="little").reshape(n, width)
    padded = np.zeros((n, 32), np.uint8)
    padded[:, :width] = bits
    ids = np.packbits(padded, bitorder="little").view(IDS).astype(np.uint64)
    over = np.frombuffer(block, "<u2", n_over, at)
    ids[over] |= np.frombuffer(block, IDS, n_over, at + 2 * n_over).astype(np.uint64) << np.uint64(width)
    return (ids + np.uint64(low)).astype(IDS)


def pack_page(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Where each block of ``BLOCK`` ids starts, and the blocks."""
    blocks = [pack(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return np.cumsum([0, *map(len, blocks)])[:-1].tolist(), b"".join(blocks)


def unpack_page(starts: list[int], blocks: bytes) -> np.ndarray:
    ends = [*starts[1:], len(blocks)]
    return np.concatenate([unpack(blocks[a:b]) for a, b in zip(starts, ends, strict=True)]) if len(starts) else np.array([], IDS)


class Words(dict):
    """The ids of each word met, as little-endian bytes, where ``space`` comes
    before it.

    A word that is new is put together from its letters and what follows them, such
    as a full stop, or from its lines. ``others`` has what follows. Long words are
    not kept.
    """

    def __init__(self, tokenizer: Tokenizer, space: str, others: Words | None = None):
        self.tokenizer, self.space, self.others = tokenizer, space, self if others is None else others
        self.merge = tokenizer.model.tokenize
        self.letters = {byte: ord(letter) for byte, letter in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def encode(self, word: str) -> bytes:
        if word.isalpha():  # one piece for the tokenizer's model, as most words are
            return array("I", [token.id for token in self.merge((self.space + word).encode().decode("latin-1").translate(self.letters))]).tobytes()
        start = LETTERS.match(word)
        if start and start[0].isalpha():
            return self[start[0]] + self.others[word[start.end() :]]
        if "\n" in word:
            first, *rest = PARTS.findall(word)
            if rest:
                return self[first] + b"".join(map(self.others.__getitem__, rest))
            if not self.space and word[0] == "\n" and not word[1:2].isspace() and len(word) > 1:
                return self["\n"] + self[word[1:]]
        return array("I", self.tokenizer.encode(self.space + word, add_special_tokens=False).ids).tobytes()


class Encoder:
    """The tokenizer's ids of a text, as little-endian bytes. Words that came
    before are not encoded again."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = False
        self.plain = Words(tokenizer, "")
        self.spaced = Words(tokenizer, " ", self.plain)

    def encode(self, text: str) -> bytes:
        if len(self.plain) + len(self.spaced) > CACHED:
            self.plain.clear()
            self.spaced.clear()
        if WIDE_SPACE.search(text):
            return b"".join(
                self.spaced[part[1:]] if part[0] == " " and not part[1:2].isspace() else self.plain[part] for part in PARTS.findall(text)
            )
        first, *words = text.split(" ")
        return (self.plain[first] if first else b"") + b"".join(map(self.spaced.__getitem__, words))


@cache
def encoder_of(path: str) -> Encoder:
    """One encoder for all tasks of a Python worker, which share its words."""
    return Encoder(path)


def write_token_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of ``documents`` (doc_id, text), each followed by
    ``end_id``, in ascending doc_id order to the folder ``path``.

    The files are Parquet. A row is a page of whole documents: their ids and
    lengths, the blocks' starts, and the blocks (``pack``). Missing and empty
    texts have the end id alone. Documents without an id come first, repeated
    ones follow one another. ``tokenizer`` is the file of a byte-level
    vocabulary, which every executor must have.
    """

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, page = encoder_of(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], IDS).tobytes()
        doc_ids, encoded, size = [], [], 0

        def full() -> pd.DataFrame:
            starts, blocks = pack_page(np.frombuffer(b"".join(encoded), IDS))
            lengths = [len(e) // 4 for e in encoded]
            return pd.DataFrame({"part": [part], "page": [page], "doc_ids": [doc_ids], "lengths": [lengths], "starts": [starts], "blocks": [blocks]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                encoded.append(encoder.encode(text or "") + end)
                size += len(encoded[-1]) // 4
                if size >= PAGE_IDS:
                    yield full()
                    doc_ids, encoded, size, page = [], [], 0, page + 1
        if encoded:
            yield full()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(pages, PAGES).write.option("compression", "zstd").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): the documents written to ``path``, with
    the number of ids before each and its ids as little-endian bytes."""
    pages = spark.read.schema(PAGES).parquet(path)
    totals = pages.select("part", "page", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("total"))
    parts = totals.groupBy("part").agg(F.sum("total").alias("total"))
    before = lambda window: F.coalesce(F.sum("total").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part_starts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    page_starts = totals.select("part", "page", before(Window.partitionBy("part").orderBy("page")).alias("page_start"))
    starts = page_starts.join(part_starts, "part").select("part", "page", (F.col("page_start") + F.col("part_start")).alias("start"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack_page(list(row.starts), row.blocks)
                ends = np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "part": row.part,
                    "page": row.page,
                    "doc_id": pd.array(row.doc_ids, dtype="Int64"),
                    "inside": ends - row.lengths,
                    "n_tokens": row.lengths,
                    "ids": [ids[end - n : end].tobytes() for end, n in zip(ends, row.lengths, strict=True)],
                })

    unpacked = pages.mapInPandas(documents, "part int, page int, doc_id long, inside long, n_tokens long, ids binary")
    return unpacked.join(small_side(stored(starts, "page-starts")), ["part", "page"]).select("doc_id", (F.col("start") + F.col("inside")).alias("start"), "n_tokens", "ids")
