"""Clustering and fill-in-the-middle examples against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripflow.llm.clustering import clustered, integer_vectors
from tripflow.llm.infilling import infilling_examples, original_text

EMBEDDINGS = "vec_id long, embedding array<float>, cluster int"


def plain_clusters(vectors: list[tuple], clusters: int, rounds: int, seed: int) -> list[tuple]:
    order = sorted(vectors, key=lambda v: (v[0] is None, hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [list(v[1]) for v in order[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, vector in vectors:
            members[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(vec_id, *reversed(nearest(vector))) for vec_id, vector in vectors]
    inertia = [sum(d for _, c, d in found if c == i) for i in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(v, c, d, inertia[c], sum(inertia), digest[c]) for v, c, d in found]


@pytest.mark.parametrize("count", [0, 3, 200])
def test_clusters_match_a_plain_version(spark, count):
    rng = random.Random(count)
    rows = [(i, [rng.choice([-1, 0, 2]) + rng.random() for _ in range(5)], 0) for i in range(count)]
    if count > 3:
        rows += [rows[0], (900, rows[1][1], 0), (None, rows[2][1], 0)]  # a repeated row, an equal vector, no id
    odd = [(901, None, 0), (902, [], 0), (903, [1.0] * 4, 0), (904, [1.0] * 4 + [None], 0), (905, [1.0] * 4 + [float("nan")], 0), (906, [float("-inf")] * 5, 0)]
    vectors = integer_vectors(spark.createDataFrame(rows + odd, EMBEDDINGS), 5).repartition(3).cache()
    found = clustered(vectors, components=5, clusters=4, rounds=6, seed=3)
    expected = plain_clusters([tuple(r) for r in vectors.collect()], 4, 6, 3)
    assert vectors.count() == len(rows)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_examples_are_cut_at_units_and_restored(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a", "é", "word", " ", "\n", " ", "<", ">"]) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    texts += [None, "", " \t ", "holds <P> itself", "<S", "long " * 50_000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    rows += [(None, "without an id", "x"), rows[0]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = infilling_examples(documents).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert sorted((r.doc_id or -1, r.restored) for r in found) == sorted((i or -1, t or "") for i, t, _ in rows)
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    forms = set()
    for row in found:
        text, units = row.restored, unit.findall(row.restored)
        digest = hashlib.sha256(f"42:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        first, second, share, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or share % 100 >= 50:
            expected = (len(units), "plain", None, None, text)
        elif order % 100 < 80:
            expected = (len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = (len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(row)[1:6] == expected
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}


def test_no_documents_make_no_examples(spark):
    assert infilling_examples(spark.createDataFrame([], "doc_id long, text string")).count() == 0
