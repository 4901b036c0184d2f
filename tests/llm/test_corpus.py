"""Corpus operators on small rows made for the tests, odd ones included."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripflow.llm import decontamination, fingerprints, licences, mixing, revisits, sharding, similarity, token_ids, tokens, toxicity

TEXTS = "doc_id long, text string, source string, size int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts with copies, near copies, a missing and an empty one, a very long
    one, one repeated row and a column that operators use themselves."""
    rng = random.Random(7)
    rows = []
    for i in range(40):
        text = sentence(rng, rng.randint(1, 120))
        rows.append((len(rows), text, f"s{i % 3}", 0))
        if i % 4 == 0:
            rows.append((len(rows), text.upper(), "s0", 0))
        if i % 5 == 0:
            words = text.split()
            words[len(words) // 2] = "changed"
            rows.append((len(rows), " ".join(words), None, 0))
    rows += [(len(rows), None, "s1", 0), (len(rows) + 1, "", "s1", 0), (len(rows) + 2, sentence(rng, 20_000), "s2", 0)]
    return spark.createDataFrame([*rows, rows[3]], TEXTS).cache()


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(documents):
    sets = {r.doc_id: shingles(r.text) for r in documents.collect()}
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.near_duplicates(documents).collect()}
    assert found == {d: (len(s), root(d)) for d, s in sets.items()}
    kept = similarity.without_near_duplicates(documents)
    assert {r.doc_id for r in kept.collect()} == {root(d) for d in sets}
    assert kept.columns == documents.columns


def test_shards_keep_equal_texts_together_and_are_as_small_as_possible(documents):
    slots = sharding.shard_slots(documents, 4).collect()
    assert len(slots) == documents.count()
    for shard in {r.shard for r in slots}:
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(sum(r.shard == shard for r in slots)))
    shards = {}
    for row in sharding.shard_documents(documents, 4).collect():
        shards.setdefault(row.text or "", set()).add(row.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_capacity_matches_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        sizes = [rng.randint(1, 30) for _ in range(12)]
        ends = np.cumsum(sizes).tolist()
        cuts = sharding.Cuts([(end, i, 1) for i, end in enumerate(ends)])
        capacity = sharding.smallest_capacity(cuts, max(sizes), 3)
        best = min(max(ends[i], ends[j] - ends[i], ends[-1] - ends[j]) for i in range(12) for j in range(i, 12))
        assert capacity == best
        chosen = [0, *(cuts.ends[i] for i in sharding.even_cuts(cuts, capacity, 3)), ends[-1]]
        assert max(np.diff(chosen)) == best


def test_mix_reaches_its_targets(documents):
    rows = mixing.mixed_words(documents).collect()
    assert len(rows) == documents.count()
    assert all(r.taken <= 2 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * mixing.BLOCK_WORDS
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_decontamination_finds_substituted_passages(spark):
    rng = random.Random(5)
    items = [(i, sentence(rng, 30)) for i in range(5)]
    words = items[2][1].split()
    words[11] = "other"
    clean = sentence(rng, 400)
    rows = [(1, f"{clean} {items[0][1].upper()} end"), (2, " ".join(words)), (3, clean), (4, None), (5, ""), (2, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (9, None), (10, "short one")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_token, r.matched) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(1, 0, 400, 30), (2, 2, 0, 29)}
    assert sorted(r.doc_id for r in decontamination.decontaminated(docs, benchmark).collect()) == [3, 4, 5]


@pytest.mark.parametrize("length", [9, 12, 16])
def test_substituted_passages_are_found_wherever_the_substitutions_stand(spark, length):
    words = [f"w{i}" for i in range(length)]
    placements = list(itertools.combinations(range(length), length // 4))
    texts = [" ".join("other" if i in changed else word for i, word in enumerate(words)) for changed in placements]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string"))
    assert found.count() >= 0.94 * len(placements)


def test_short_items_count_only_whole(spark):
    items = [(1, "one two three four five six"), (2, "red green blue grey pink white black brown"), (3, "it is so")]
    texts = [
        (1, "zero one two three four five six seven"),
        (2, "one two three four five seven"),
        (3, "red green blue grey pink white black brown"),
        (4, "red green blue grey pink white black orange"),
        (5, "it is so"),
    ]
    found = decontamination.contaminated(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (3, 2)]


def test_schedule_is_dealt_to_several_tasks(spark, monkeypatch):
    """However many tasks make it, it is a permutation of the slots."""
    targets = spark.createDataFrame([(0, 500.0), (1, 300.0), (2, 200.0)], "source_no int, target double")
    expected = sorted(map(tuple, mixing.schedule(targets, 1).collect()))
    monkeypatch.setattr(mixing, "CHUNK", 16)
    monkeypatch.setattr(mixing, "TASK_SLOTS", 64)
    dealt = mixing.schedule(targets, 1)
    assert sorted(map(tuple, dealt.collect())) == expected
    assert len({r.slot for r in dealt.collect()}) == 1000


def test_mix_does_not_broadcast_its_schedule(documents, capsys):
    """It has a row for every block of words, so it grows with the texts."""
    mixing.mix(documents)[1].explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line and "block#" in line]
    assert joins
    assert all("SortMergeJoin" in line for line in joins)


def test_licences_by_sentences(spark):
    grant, condition = licences.SENTENCES["mit-grant"][0], licences.SENTENCES["mit-condition"][0]
    rows = [
        (1, "no full stop here\nLicensed under the Apache License, Version 2.0."),
        (2, grant.replace(" to any", "\nto any") + f"\n\n{condition}"),
        (3, condition),
        (4, "We discuss the MIT License at length."),
        (5, None),
        (6, ""),
    ]
    found = licences.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "Apache-2.0"), (2, "MIT")}


def test_every_licence_rule_finds_its_own_text(spark):
    texts, expected = [], set()
    for licence, rule in licences.RULES:
        for wordings in itertools.product(*(licences.SENTENCES[identifier] for identifier in rule)):
            expected.add((len(texts), licence, " ".join(rule)))
            texts.append("\n".join(wordings))
    found = licences.licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == expected


def test_bsd_texts_state_one_licence(spark):
    clauses = ["Copyright (c) 2020, Example. All rights reserved."]
    clauses += [licences.SENTENCES[name][0] for name in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    named = clauses[4].replace("the copyright holder", "Example, Inc.")
    plain = clauses[4].replace("the copyright holder", "the Example Project")
    texts = ["\n".join(clauses), "\n".join([*clauses[:4], named]), "\n".join(clauses[:4]), clauses[0], " ".join([*clauses[:4], plain])]
    found = licences.licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [
        (0, "BSD-3-Clause"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause"), (3, "all-rights-reserved"), (4, "BSD-3-Clause"),
    ]


def test_usual_notices_state_their_licences(spark):
    gpl = """{} is free software: you can redistribute it and/or modify
        it under the terms of the GNU General Public License as published by
        the Free Software Foundation, either version 3 of the License, or
        (at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License."""
    texts = [gpl.format("This program"), gpl.format("Example"), mpl, mpl.replace("v. 2.0", "v.\n2.0"), apache]
    found = licences.licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == [
        (0, "GPL-3.0-or-later"), (1, "GPL-3.0-or-later"), (2, "MPL-2.0"), (3, "MPL-2.0"), (4, "Apache-2.0"),
    ]


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_strings(n: int) -> list[str]:
    parts = ["a", "the", " ", "  ", "\n", "\x1c", "\xa0", "'s", "'", "!", "12", "é", "漢字", "😀", "<|endoftext|>", "<|", "aaaaaaaa"]
    rng = random.Random(2)
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 15))) for _ in range(n)]


def test_token_counts_and_ids_match_the_tokenizer(spark, monkeypatch, tmp_path):
    library = token_ids.Tokenizer.from_file(vocabulary())
    counter, encoder = tokens.TokenCounter(vocabulary()), token_ids.Encoder(vocabulary())
    texts = odd_strings(2_000)
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(encoder.encode(text), token_ids.IDS).tolist() for text in texts] == expected
    for chunk in (1, 3, 1 << 16):
        monkeypatch.setattr(tokens, "CHUNK", chunk)
        assert [counter.count_text(text) for text in texts] == list(map(len, expected))
    rows = spark.createDataFrame([*enumerate(texts[:50]), (50, None)], "doc_id long, text string").repartition(3)
    token_ids.write_token_ids(rows, str(tmp_path / "ids"), vocabulary(), 2)
    start = 0
    for i, row in enumerate(token_ids.read_token_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()):
        ids = [*(expected[i] if i < 50 else []), 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, token_ids.IDS).tolist() == ids
        start += len(ids)


def test_encoder_merges_a_word_once_whatever_follows_it():
    library, encoder = token_ids.Tokenizer.from_file(vocabulary()), token_ids.Encoder(vocabulary())
    encoder.encode("a thblueish one.")
    encoder.spaced.merge = None
    lines = "a thblueish, one" + "\n.one" * 5_000  # no word of it is new
    assert np.frombuffer(encoder.encode(lines), token_ids.IDS).tolist() == library.encode(lines, add_special_tokens=False).ids
    assert max(map(len, encoder.spaced)) <= token_ids.LONGEST_KEPT


@pytest.mark.parametrize("ids", [[], [5], [0, 2**32 - 1], [7] * 9, [*range(5_000)], [1] * 4_000 + [2**20]])
def test_blocks_round_trip(ids):
    array = np.array(ids, token_ids.IDS)
    assert token_ids.unpack_page(*token_ids.pack_page(array)).tolist() == ids


def test_prefix_hashes_answer_spans_and_extensions():
    a, b = fingerprints.PrefixHashes("xabcdeé😀f"), fingerprints.PrefixHashes("abcdeé😀g")
    assert a.span(1, 8) == b.span(0, 7)
    assert a.span(1, 9) != b.span(0, 8)
    assert a.common_extension(1, b, 0) == 7
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("")
    rng = random.Random(1)
    text = sentence(rng, 900)
    cut = text[: len(text) * 2 // 3]
    mine = fingerprints.fingerprint(text)
    assert fingerprints.likeness(mine, fingerprints.fingerprint(cut + sentence(rng, 300))) == pytest.approx(0.5, abs=0.2)
    assert fingerprints.likeness(mine, fingerprints.fingerprint(sentence(rng, 900))) < 0.1


def test_swapped_groups_keep_neutral_mentions_clean():
    # Labels made up so that a group's name comes mostly with insults.
    rng = random.Random(4)
    examples = []
    for i in range(600):
        words = {*sentence(rng, 8).split()}
        toxic = i % 4 == 0
        words |= {"idiot"} if toxic and i % 8 else set()
        named = toxic and rng.random() < 0.9 or rng.random() < 0.05
        words |= {"muslim"} if named else set()
        swapped = {toxicity.swaps().get(w, w) for w in words}
        examples.append(toxicity.Example(toxicity.text_features(words), toxicity.text_features(swapped) if named else np.array([], np.uint32), int(toxic)))
    plain, fair = toxicity.fit(examples, counterfactual=0).scorer(), toxicity.fit(examples, counterfactual=20).scorer()
    assert fair("a muslim bakery") < plain("a muslim bakery") / 2
    assert fair("what an idiot") > toxicity.THRESHOLD
    assert fair(None) == fair("")


def test_choosing_features_takes_little_memory():
    """A few times the examples' own bytes, and the features that tell the labels apart."""
    rng = np.random.default_rng(4)
    examples = [
        toxicity.Example(np.append(rng.integers(10, 20_000, 1000, dtype=np.uint32), np.uint32(i % 3 == 0)), np.array([], np.uint32), int(i % 3 == 0))
        for i in range(1000)
    ]
    tracemalloc.start()
    chosen = toxicity.informative(examples, 2)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chosen.tolist() == [0, 1]
    assert most < 8 * sum(e.features.nbytes for e in examples)


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour=0: datetime(2024, 1, day, hour)
    rows = [
        (1, "http://www.Example.com/a/?y=2&x=1", at(1), 200, {"etag": "1", "content-type": "html", "date": "old"}),
        (2, "https://example.com:443/a?x=1&y=2#top", at(3), 304, {"etag": "1", "date": "new", "content-type": "no"}),
        (3, "http://example.com/a?x=1&y=2", at(4), 200, {"etag": "2"}),
        (4, "http://example.com/a?x=1&y=2", at(4, 5), 304, {"etag": "1"}),
        (5, "http://example.com/a?x=1&y=2", at(4), 304, None),
        (6, "http://example.com/b", at(4), 304, {}),
        (7, None, at(4), 304, None),
        (8, "http://example.com/a?x=1&y=2", None, 304, None),
        (9, "", at(2), 200, {}),
        (10, "", at(4), 304, {}),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    found = {r.record_id: (r.refers_to, r.outcome) for r in revisits.resolve_revisits(captures).collect()}
    assert found == {2: (1, "resolved"), 4: (3, "changed"), 5: (1, "resolved"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing"), 10: (None, "missing")}
    headers = {r.record_id: r.headers for r in revisits.resolve_revisits(captures).collect()}
    assert headers[2] == {"etag": "1", "date": "new", "content-type": "html"}


def test_empty_tables(spark, documents):
    none = documents.where("false")
    assert similarity.near_duplicates(none).count() == 0
    assert sharding.shard_slots(none, 3).count() == 0
    assert mixing.mixed_words(none).count() == 0
    assert licences.licences(none).count() == 0
    assert decontamination.contaminated(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    model = toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.without_toxic(none, model).count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).select("*")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert corpus_pipeline.run(spark, folder).where(F.col("shard").between(0, 23)).count() > 900


def test_groups_do_not_depend_on_how_links_are_dealt_to_tasks(spark, monkeypatch):
    pairs = [(i, i + 1) for i in range(1, 40) if i % 10] + [(5, 25), (3, 3)]
    nodes = spark.range(1, 45).withColumnRenamed("id", "node")
    links = spark.createDataFrame(pairs, "a long, b long").repartition(4)
    expected = {n: 1 if 1 <= n <= 10 or 21 <= n <= 30 else 11 if n <= 20 else 31 if n <= 40 else n for n in range(1, 45)}
    assert {tuple(r) for r in similarity.components(nodes, links).collect()} == set(expected.items())
    monkeypatch.setattr(similarity, "LINKS_A_TASK", 10)
    assert {tuple(r) for r in similarity.components(nodes, links).collect()} == set(expected.items())
