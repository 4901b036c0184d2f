"""Token counts from a byte-pair vocabulary compiled to a transducer."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import repeat

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 1 << 16
CACHED = 300_000

# The byte-level pre-tokenizer's pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space, as the pre-tokenizer sees it, and what follows it. No piece has white space after anything
# else, so a text is the pieces of these parts.
PARTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
START = ((0, None, 0),)


def byte_letters() -> dict[int, str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if
    printable, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class Transducer:
    """A deterministic transducer from the bytes of a piece to its tokens.

    The tokens of a longer piece can differ from those of its beginning only
    where a token is still growing. A state therefore holds, for each place
    from which a token may still grow, the node of the token tree reached
    since, the token before that place, and the tokens up to there less the
    tokens so far. A transition reads a byte and emits the change of the
    count. Of the tokens that could end at a byte, the one that byte-pair
    merging picks is the one that merging keeps apart from the token before
    it. Transitions are compiled when first met, and kept.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        letters = byte_letters()
        as_byte = {letter: byte for byte, letter in letters.items()}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.special = [t["content"] for t in model["added_tokens"] if t["special"]]
        self.letters = letters
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[str | None] = [None]
        for token in [*letters.values(), *(a + b for a, b in pairs)]:
            node = 0
            for letter in token:
                byte = as_byte[letter]
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][byte]
            self.token_at[node] = token
        self.states: dict[tuple, int] = {START: 0}
        self.places = [START]
        self.transitions: dict[int, tuple[int, int]] = {}
        self.apart = cache(self.stay_apart)

    def merged(self, letters: str) -> list[str]:
        """Byte-pair merging as defined: the first-ranked pair, leftmost."""
        tokens, never = list(letters), len(self.ranks)
        while len(tokens) > 1:
            ranks = [*map(self.ranks.get, zip(tokens, tokens[1:]), repeat(never))]
            rank = min(ranks)
            if rank == never:
                break
            i = ranks.index(rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    def stay_apart(self, before: str | None, token: str) -> bool:
        return self.merged((before or "") + token) == ([before, token] if before else [token])

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(self.children[node].get(byte), before, count) for node, before, count in self.places[state]]
        grown = [g for g in grown if g[0] is not None]
        last, emitted = next(
            (self.token_at[node], count + 1) for node, before, count in grown if self.token_at[node] and self.apart(before, self.token_at[node])
        )
        places = tuple((node, before, count - emitted) for node, before, count in grown if self.children[node]) + ((0, last, 0),)
        target = self.states.setdefault(places, len(self.places))
        if target == len(self.places):
            self.places.append(places)
        self.transitions[state << 8 | byte] = target, emitted
        return target, emitted

    def count(self, piece: bytes) -> int:
        """Tokens of one piece."""
        if len(self.transitions) > 2 * CACHED:
            self.states, self.places, self.transitions = {START: 0}, [START], {}
            self.apart.cache_clear()
        state = total = 0
        known = self.transitions
        for byte in piece:
            key = state << 8 | byte
            state, emitted = known[key] if key in known else self.compile(state, byte)
            total += emitted
        return total


class TokenCounter:
    """Counts the tokens of texts, chunk by chunk.

    What a chunk does to a count does not depend on the text before it, but
    for its first part, which may continue that text, and its last, which the
    next chunk may continue. So a chunk maps to (first part, count between,
    last part). Such maps compose in any grouping, as a prefix scan needs.
    """

    def __init__(self, path: str):
        self.transducer = Transducer(path)
        self.special = regex.compile("|".join(map(regex.escape, self.transducer.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def count_part(self, part: str) -> int:
        if part.removeprefix(" ").isalpha():  # one piece, as most parts are
            return self.transducer.count(part.encode())
        between = self.special.split(part)
        pieces = (piece for text in between for piece in PIECES.findall(text))
        return len(between) - 1 + sum(self.transducer.count(piece.encode("utf-8", "replace")) for piece in pieces)

    def count_parts(self, parts: list[str]) -> int:
        if len(self.known) > CACHED:
            self.known.clear()
        for part in {*parts}.difference(self.known):
            self.known[part] = self.count_part(part)
        return sum(map(self.known.__getitem__, parts))

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(first part, count between, last part), or (part, None, "") for a
        chunk that is one part."""
        parts = PARTS.findall(chunk)
        if len(parts) < 2:
            return chunk, None, ""
        return parts[0], self.count_parts(parts[1:-1]), parts[-1]

    def compose(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks together."""
        if a[1] is None and b[1] is None:
            return self.chunk_map(a[0] + b[0])
        if a[1] is None:
            joined = self.chunk_map(a[0] + b[0])
            return (joined[0], b[1], b[2]) if joined[1] is None else (joined[0], joined[1] + self.count_part(joined[2]) + b[1], b[2])
        joined = self.chunk_map(a[2] + b[0])
        if b[1] is None:
            return (a[0], a[1], joined[0]) if joined[1] is None else (a[0], a[1] + self.count_part(joined[0]) + joined[1], joined[2])
        return a[0], a[1] + self.count_text(a[2] + b[0]) + b[1], b[2]

    def count_text(self, text: str) -> int:
        if len(text) <= CHUNK:
            return self.count_parts(PARTS.findall(text))
        first, between, last = reduce(self.compose, (self.chunk_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)))
        return self.count_part(first) + (between + self.count_part(last) if between is not None else 0) if first else 0


def token_count(path: str) -> Callable[[str], Column]:
    """A column function that counts the tokens of a text by the byte-level
    vocabulary file at ``path``, which every executor must have. Strings of
    special tokens count as those tokens. Missing and empty texts have none.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(path)
        for texts in batches:
            yield pd.Series([counter.count_text(text or "") for text in texts], dtype="int64")

    return count
