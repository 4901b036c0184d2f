"""Near copies on two-word shingles against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripflow.llm import odd_sketches

DOCUMENTS = "doc_id long, text string, component long, n string"


def word_pairs(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else ())


def smallest_linked(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {doc_id: word_pairs(text) for doc_id, text in texts.items()}
    component = {doc_id: doc_id for doc_id in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and component[a] != component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {d: low if c == high else c for d, c in component.items()}
    return component


@pytest.fixture(scope="module")
def texts():
    """Copies with more and more changed words, whose similarities lie on both
    sides of the bound, beside short, empty, missing and very long texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    found = []
    for length in (1, 2, 9, 60, 200):
        for _ in range(3):
            words = [word() for _ in range(length)]
            found += [" ".join(words), " ".join(words).upper()]
            for _ in range(12):
                words[rng.randrange(length)] = word()
                found.append("\n".join(words))
    found += [None, "", " \t", "one", "ONE", " ".join(word() for _ in range(30_000))]
    rng.shuffle(found)
    return dict(enumerate(found))


def test_components_match_a_comparison_of_all_pairs(spark, texts, monkeypatch):
    monkeypatch.setattr(odd_sketches, "DOCUMENTS_A_PART", 5)  # several parts a block
    rows = [(doc_id, text, 0, "x") for doc_id, text in texts.items()]
    documents = spark.createDataFrame([*rows, rows[0], (None, "without an id", 0, "x")], DOCUMENTS)
    found = odd_sketches.near_copies(documents).collect()
    component = smallest_linked(texts)
    assert len(set(component.values())) < len(texts) - 30
    assert sorted(map(tuple, found)) == [(d, len(word_pairs(texts[d])), component[d], component[d] == d) for d in sorted(texts)]


def test_no_documents_have_no_copies(spark):
    assert odd_sketches.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_odd_bits_grow_with_the_difference():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 2**63, 5_000, dtype=np.uint64)
    odd = []
    for changed in (0, 250, 500, 2_000):  # similarities of 1, 0.9, 0.82 and 0.43
        other = common.copy()
        other[:changed] = rng.integers(0, 2**63, changed, dtype=np.uint64)
        a, b = (odd_sketches.odd_sketch(odd_sketches.samples(s)) for s in (common, other))
        odd.append(int(np.bitwise_count(a ^ b).sum()))
    assert odd[0] == 0 and odd == sorted(odd)
    assert odd[2] <= odd_sketches.MOST_ODD < odd[3]
