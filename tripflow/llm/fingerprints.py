"""Document fingerprints from prefix polynomial hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_000_003, 69_069)
SPAN = 24
KEPT = 64
COMPARED = StructType([
    StructField("fingerprint", StringType()),
    StructField("edited_fingerprint", StringType()),
    StructField("near_edited", DoubleType()),
    StructField("near_next", DoubleType()),
    StructField("common_start", LongType()),
])
SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


class Powers:
    """Powers of the bases and of their inverses, extended as longer texts
    come."""

    def __init__(self, bases: tuple[int, ...]):
        self.bases = bases
        self.known = [np.ones(1, np.int64) for _ in bases]

    def up_to(self, n: int) -> list[np.ndarray]:
        for k, (prime, base) in enumerate(zip(PRIMES, self.bases, strict=True)):
            while len(self.known[k]) <= n:
                known = self.known[k]
                step = int(known[-1]) * base % prime
                self.known[k] = np.concatenate([known, known * step % prime])
        return self.known


POWERS = Powers(BASES)
INVERSES = Powers(tuple(pow(base, -1, prime) for base, prime in zip(BASES, PRIMES, strict=True)))


class PrefixHashes:
    """Prefix arrays of a text, one for each of two primes.

    Entry i sums code point x power over the first i code points, modulo the
    prime. The difference of two entries, divided by the power at the span's
    start, is a hash of the span alone, so any two spans of any two texts
    compare in constant time.
    """

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64) + 1
        self.n = len(points)
        self.sums = [
            np.concatenate([[0], np.cumsum(points * power[: self.n] % prime) % prime])
            for prime, power in zip(PRIMES, POWERS.up_to(self.n), strict=True)
        ]
        self.inverses = INVERSES.up_to(self.n)

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of the code points from ``start`` to before ``end``."""
        return tuple(
            int(sums[end] - sums[start]) % prime * int(inverse[start]) % prime
            for prime, sums, inverse in zip(PRIMES, self.sums, self.inverses, strict=True)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points agree from the given starts on, by binary
        search over span hashes."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def spans(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` code points, or of the whole text
        if it is shorter."""
        length = min(length, self.n)
        starts = self.n - length + 1
        return (self.sums[0][length:] - self.sums[0][:starts]) % PRIMES[0] * self.inverses[0][:starts] % PRIMES[0]


def fingerprint(text: str | PrefixHashes | None) -> str:
    """The hash and length of the whole text, then the ``KEPT`` smallest
    scrambled hashes of its spans of ``SPAN`` code points, in hexadecimal.

    Equal texts have equal fingerprints. A missing text counts as empty.
    """
    hashes = text if isinstance(text, PrefixHashes) else PrefixHashes(text or "")
    spans = (hashes.spans(SPAN).astype(np.uint64) * SCRAMBLE >> np.uint64(32)).astype(np.uint32)
    if len(spans) > 16 * KEPT:  # most texts: sort only what may be among the smallest
        few = spans[spans < np.uint32(2**32 * 8 * KEPT // len(spans))]
        spans = few if len(np.unique(few)) >= KEPT else spans
    whole = "-".join(f"{x:x}" for x in (hashes.n, *hashes.span(0, hashes.n)))
    return ".".join([whole, *(f"{x:08x}" for x in np.unique(spans)[:KEPT].tolist())])


def likeness(a: str, b: str) -> float:
    """Estimated share of the spans of two texts that both have, from their
    fingerprints: of the smallest hashes of both together, the common ones."""
    if a == b:
        return 1.0
    spans_a, spans_b = set(a.split(".")[1:]), set(b.split(".")[1:])
    smallest = sorted(spans_a | spans_b)[:KEPT]
    return sum(x in spans_a and x in spans_b for x in smallest) / len(smallest)


@F.pandas_udf(StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """``fingerprint`` as a column function."""
    return pd.Series([fingerprint(text) for text in texts], dtype=object)


@F.pandas_udf(COMPARED)
def compared_versions(texts: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
    """Fingerprints of a text and of its edited version, the likeness of the
    text's to the edited and to the following text's, and how many code
    points the edit left unchanged at the start."""
    rows, ahead = [], ("", fingerprint(""))
    for text, changed, after in zip(texts.fillna(""), edited.fillna(""), following.fillna(""), strict=True):
        hashes, changed_hashes = PrefixHashes(text), PrefixHashes(changed)
        own = ahead[1] if text == ahead[0] else fingerprint(hashes)
        other = fingerprint(changed_hashes)
        ahead = after, fingerprint(after)  # the next row's own, where rows follow one another
        rows.append((own, other, likeness(own, other), likeness(own, ahead[1]), hashes.common_extension(0, changed_hashes, 0)))
    return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next", "common_start"])
