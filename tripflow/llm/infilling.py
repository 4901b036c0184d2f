"""Fill-in-the-middle examples: a text's middle is moved behind the rest, so
that a model trained left to right learns to fill gaps."""

from __future__ import annotations

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Cuts fall between units: a word with the white space before it, or white
# space at the end. Every text is a run of units.
SPACE = r"\x20\x09-\x0D"
UNITS = regex.compile(rf"([{SPACE}]*+[^{SPACE}]++|[{SPACE}]++)*+")
PARTS = "n long, form string, prefix_chars long, middle_chars long, output string"


def rearranged(text: str, draws: list[int], share: int, suffix_first_share: int) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix, of the middle, output)."""
    ends = [0, *UNITS.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or draws[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = sorted(ends[draw % (n + 1)] for draw in draws[:2])
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first_share:
        return n, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def infilling_examples(documents: DataFrame, seed: int = 42, share: int = 50, suffix_first_share: int = 80) -> DataFrame:
    """``documents`` (doc_id, text) as (doc_id, n, form, prefix_chars,
    middle_chars, output), one row for each.

    ``share`` percent of the texts are cut at two places among their n units;
    of these, ``suffix_first_share`` percent put the suffix first (form spm),
    the others the prefix (psm). The draws depend on ``seed`` and doc_id
    alone, so a rerun agrees and repeated rows are treated alike. Texts that
    hold a marker stay as they are (plain), as do empty ones; a missing text
    counts as empty, and a missing doc_id as an empty one.
    """

    @F.pandas_udf(PARTS)
    def examples(texts: pd.Series, digests: pd.Series) -> pd.DataFrame:
        rows = [
            rearranged(text, [int(digest[i : i + 8], 16) for i in range(0, 32, 8)], share, suffix_first_share)
            for text, digest in zip(texts, digests, strict=True)
        ]
        found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    example = examples(F.coalesce("text", F.lit("")), digest)
    return documents.select("doc_id", example.alias("example")).select("doc_id", "example.*")


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    last = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    rest = F.split_part(output, F.lit(MIDDLE), F.lit(1))
    first_is_prefix = form == "psm"
    second_mark = F.when(first_is_prefix, SUFFIX).otherwise(PREFIX)
    first = F.split_part(F.substr(rest, F.lit(len(PREFIX) + 1)), second_mark, F.lit(1))
    second = F.split_part(F.substr(rest, F.lit(len(PREFIX) + 1)), second_mark, F.lit(2))
    return (
        F.when(form == "plain", output)
        .when(first_is_prefix, F.concat(first, last, second))
        .otherwise(F.concat(second, last, first))
    )
