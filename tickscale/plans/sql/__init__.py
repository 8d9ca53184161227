"""Reference SQL of the batch jobs, for DuckDB over the same tables.

Each ``<query>.sql`` states in plain SQL what the query of that name
returns; the tests compare the Spark jobs with it. A statement may start
with ``-- uses: <base>``, naming a file of common table expressions it is
appended to, and ``-- with: <name> = <query>`` lines, each adding another
statement of this folder as a named expression.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent
BASES = (
    "overshoot_states", "classic_states", "magnitude_states", "scaled_seed_states", "ladder_states",
    "parsed_quotes", "decoded_feeds",
)
# Statements that are read together, one as a view of the other.
VIEWED = ("quote_books", "liquidity_at_reversals")


def _strip(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _body(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def compose(name: str) -> str:
    """The complete statement for query ``name``."""
    text = _body(name)
    uses = re.findall(r"^-- uses: (\w+)\s*$", text, re.M)
    withs = re.findall(r"^-- with: (\w+) = (\w+)\s*$", text, re.M)
    body = _strip(text)
    if not uses:
        return body
    sql = _strip(_body(uses[0]))
    for cte, source in withs:
        sql += f",\n{cte} AS (\n{_strip(_body(source))}\n)"
    return sql + "\n" + body


def reference_sql() -> dict[str, str]:
    """Every query with reference SQL, by query name."""
    names = sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in BASES + VIEWED)
    return {name: compose(name) for name in names}
