"""Licences recognised by the sentences that grant them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.frames import literal_rows

# Identifiers of licence sentences and their usual wordings, each one sentence
# as SENTENCE_END cuts them.
SENTENCES = {
    "apache-notice": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License");',
    ],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "gpl3-notice": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is licensed under the GNU General Public License, version 3.",
    ],
    "gpl3-or-later": [  # follows "This program is free software:", or another name
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission."
    ],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-4": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "mpl-2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved."],
}

# Licences, each by the sentences that must follow one another.
RULES = [
    ("Apache-2.0", ["apache-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl3-or-later"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("MPL-2.0", ["mpl-2"]),
    ("all-rights-reserved", ["reserved"]),
]

# A sentence ends at . ! ? ; or : before white space, or at an empty line, but
# not within a version such as "v. 2.0".
STOP = r"(?<=[.!?;:])(?!(?<=\b[vV]\.)\s+\d)\s+"
SENTENCE_END = STOP + r"|\n\s*\n"
LINE_OR_SENTENCE_END = STOP + r"|\s*\n\s*"


# The BSD clause on names may name any holder, also one such as "Example Inc.",
# whose full stop ends a sentence.
NAMES = r"^(neither the names? of .* )?nor the names of (its|their|any) contributors"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"


def normalised(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.when(F.startswith(words, F.lit("neither the name")) | F.startswith(words, F.lit("nor the names of")), F.regexp_replace(words, NAMES, ANY_HOLDER)).otherwise(words)


def stated(sequence: Column) -> Column:
    """The rules that a sequence of sentence identifiers fulfils. Longer rules
    come first and use up their sentences, so a text with all clauses of one
    licence does not state the licence of its first clauses, too. Reserved
    rights before a grant state nothing of their own."""
    longest_first = sorted(RULES, key=lambda rule: -len(rule[1]))
    rules = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(" ".join(rule)).alias("sentences")) for licence, rule in longest_first))

    def apply(state: Column, rule: Column) -> Column:
        wanted = F.concat(F.lit(" "), rule["sentences"], F.lit(" "))
        found = F.when(F.contains(state["left"], wanted), F.array_append(state["found"], rule)).otherwise(state["found"])
        return F.struct(F.replace(state["left"], wanted, F.lit(" | ")).alias("left"), found.alias("found"))

    nothing = F.array().cast("array<struct<licence:string,sentences:string>>")
    start = F.struct(F.regexp_replace(sequence, r" reserved(?= (?!reserved )\S)", "").alias("left"), nothing.alias("found"))
    return F.aggregate(rules, start, apply, lambda state: state["found"])


def licences(documents: DataFrame) -> DataFrame:
    """(doc_id, licence, sentences): the licences that ``documents`` (doc_id,
    text) state, with the rule's sentence identifiers.

    Each normalised sentence is looked up among the known ones; a licence
    is stated where the recognised sentences of a text, in order, hold all
    those of a rule next to one another (``stated``). Texts are read twice, with line
    ends as spaces (wrapped licence texts) and as sentence ends (a notice
    below a line without a full stop). Missing and empty texts state none;
    repeated rows give one row for each licence.
    """
    spark = documents.sparkSession
    wordings = [(identifier, text) for identifier, texts in SENTENCES.items() for text in texts]
    known = literal_rows(spark, wordings, ["identifier", "wording"]).select("identifier", normalised(F.col("wording")).alias("sentence"))
    readings = F.array(F.split("text", SENTENCE_END), F.split("text", LINE_OR_SENTENCE_END))
    found = (
        documents.where("text is not null")
        .select("doc_id", F.posexplode(readings).alias("reading", "parts"))
        .select("doc_id", "reading", F.posexplode("parts").alias("position", "part"))
        .select("doc_id", "reading", "position", normalised(F.col("part")).alias("sentence"))
        .join(F.broadcast(known), "sentence")
    )
    in_order = F.sort_array(F.collect_set(F.struct("position", "identifier")))
    sequences = found.groupBy("doc_id", "reading").agg(F.concat(F.lit(" "), F.array_join(in_order["identifier"], " "), F.lit(" ")).alias("sequence"))
    return sequences.select("doc_id", F.inline(stated(F.col("sequence")))).distinct()
