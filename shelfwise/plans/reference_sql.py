"""Reference SQL (DuckDB dialect) stating what each query returns.

Each `sql/<name>.sql` file holds one SELECT that computes the relation `name`.
Its first line lists the relations it reads that are themselves defined in
this folder (`-- uses: a, b`).  `reference_sql(name)` returns a runnable
statement: the used relations as common table expressions, in dependency
order, followed by the file's own SELECT.  Raw feeds are read from views
named after the feeds (`sales_daily`, `inventory_daily`, ...).

The SQL is a second, independent statement of each query's semantics; the
tests run it over small tables and compare its result with the Spark plan's.
"""

from __future__ import annotations

import os
import re
from functools import cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_USES = re.compile(r"^--\s*uses:\s*(.*)$")


@cache
def _read(name: str) -> tuple[tuple[str, ...], str]:
    with open(os.path.join(SQL_DIR, name + ".sql")) as f:
        text = f.read()
    first, _, rest = text.partition("\n")
    m = _USES.match(first.strip())
    if not m:
        return (), text.strip().rstrip(";")
    uses = tuple(u.strip() for u in m.group(1).split(",") if u.strip())
    return uses, rest.strip().rstrip(";")


def available() -> list[str]:
    """Names of all relations with reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The full statement computing relation `name`."""
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _read(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n)[1]}\n)" for n in order[:-1]]
    body = _read(name)[1]
    return (f"WITH {',\n'.join(ctes)}\n{body}" if ctes else body)
