"""Reference SQL (DuckDB dialect) stating what some jobs return.

The statements in `sql/` read the input tables as views under their own
names.  They are written independently of the Spark plans and serve as
executable specifications: the tests run both and compare.  Two macros keep
them short: `{name}` inlines another statement as a sub-query, and
`{m:Header}` parses a raw logger column the way readings do.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _measure(col: str) -> str:
    v = f'try_cast(trim("{col}") AS DOUBLE)'
    return f"(CASE WHEN isnan({v}) OR {v} = -7999 THEN NULL ELSE {v} END)"


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    text = re.sub(r"\{m:(\w+)\}", lambda m: _measure(m.group(1)), text)

    def inline(m: re.Match) -> str:
        return reference_sql(m.group(1))

    return re.sub(r"\{([a-z][a-z_]*)\}", inline, text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
