"""Repeated rows and keys in raw files."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from tripflow import spec
from tripflow.plans.questions import duplicate_rows_by_file


def test_repeats_are_counted_in_one_pass(spark, capsys):
    rng = random.Random(3)
    schema = T.StructType([T.StructField(c, spec.column_type(c)) for c in spec.CONFORMED_COLUMNS])
    values = {
        T.StringType(): (None, "a", "b"), T.TimestampType(): (None, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)),
        T.DoubleType(): (None, 1.0, float("nan")), T.IntegerType(): (None, 1), T.LongType(): (None, 1),
    }
    varied = {*spec.SILVER_KEY, "tip_amount"}
    rows = [
        tuple(rng.choice(("x/f1", "x/f2")) if f.name == "source_file" else rng.choice(values[f.dataType]) if f.name in varied else None for f in schema)
        for _ in range(2000)
    ]
    found = duplicate_rows_by_file(spark.createDataFrame(rows, schema))
    found.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2

    def distinct(file: str, columns) -> int:
        places = [schema.names.index(c) for c in columns]
        return len({repr([r[i] for i in places]) for r in rows if r[schema.names.index("source_file")].endswith(file)})

    assert {tuple(r) for r in found.collect()} == {
        (file, sum(r[schema.names.index("source_file")].endswith(file) for r in rows),
         distinct(file, schema.names), distinct(file, spec.SILVER_KEY), distinct(file, spec.GOLD_KEY))
        for file in ("f1", "f2")
    }
