"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each ``<name>.sql`` is one SELECT over the source tables, registered as views
under their own names; a first line ``-- uses: a, b`` names other reference
queries it reads, which ``reference_sql`` inlines as common table
expressions.  The test suite runs each query on Spark and its reference SQL on
DuckDB over the same files and compares the rows.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def _body(name: str) -> tuple[list[str], str]:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    m = re.match(r"\s*--\s*uses:\s*(.*)\n", text)
    uses = [u.strip() for u in m.group(1).split(",") if u.strip()] if m else []
    return uses, text


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name``, with the queries it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        uses, _ = _body(n)
        for u in uses:
            if u not in order:
                visit(u)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _body(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[1]}\n)" for d in deps)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if re.match(r"\s*WITH\s", code, re.IGNORECASE):
        rest = re.sub(r"^\s*WITH\s", "", code, count=1, flags=re.IGNORECASE)
        return f"WITH {ctes},\n{rest}"
    return f"WITH {ctes}\n{code}"
