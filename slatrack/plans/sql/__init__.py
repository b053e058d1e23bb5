"""DuckDB SQL that states what each query returns, as an independent check.

`prepared_recorded.sql` defines the recorded-profile prepared rows; every
other file is one query over the landed tables (registered as views by
name) and may read the common table `prepared_recorded`.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
COMMON = ("landed_parsed", "prepared_recorded", "prepared_computed")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def query_sql(name: str) -> str:
    """Self-contained SQL of one query file, with the common tables it reads inlined."""
    return expand_sql(_read(name))


def expand_sql(body: str) -> str:
    """Inline the common tables a query reads.

    `{{name}}` in a query is replaced by the common query `name` itself, so a
    query can run the common logic over its own `shipment_rows` table.
    """
    body = _strip_comments(body)
    for c in COMMON:
        body = body.replace("{{" + c + "}}", _strip_comments(_read(c)))
    used = [c for c in COMMON if re.search(rf"\b{c}\b", body)]
    if "prepared_computed" in used and "prepared_recorded" not in used:
        used.insert(0, "prepared_recorded")
    ctes = [f"{c} AS (\n{_strip_comments(_read(c))}\n)" for c in COMMON if c in used]
    if not ctes:
        return body
    head = ",\n".join(ctes)
    m = re.match(r"(?is)^\s*with\s", body)
    if m:
        return f"WITH {head},\n" + body[m.end():]
    return f"WITH {head}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL, for every .sql file but the common ones."""
    names = sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
    return {n: query_sql(n) for n in names if n not in COMMON}
