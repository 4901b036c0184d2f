"""Reference SQL for the questions, for DuckDB over the publisher tables.

Each ``sql/<question>.sql`` continues the shared opening ``sql/trip_layers.sql``
(silver and gold of one default-scope load computed straight from the
publisher tables) with the question's own SELECT. The tests compare every
question with its reference result. Queries on later files, too, continue
``sql/later_files.sql``. Means and ratios round half up using
exact integer arithmetic on cents, since DuckDB divides decimals in binary
floating point.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
LAYERS = "trip_layers"
LATER = "later_files"


def reference_sql() -> dict[str, str]:
    opening = (SQL_DIR / f"{LAYERS}.sql").read_text()
    later = (SQL_DIR / f"{LATER}.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in (LAYERS, LATER):
            continue
        question = path.read_text()
        more = later if LATER in question else ""
        out[path.stem] = "\n".join((opening, more, question))
    return out
