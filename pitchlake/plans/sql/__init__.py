"""Reference SQL (DuckDB dialect) stating what each model returns.

Each ``<model>.sql`` file reads the raw tables, or other models by name,
listed on its ``-- needs:`` line. ``reference_sql(name)`` inlines the needed
models as common table expressions so the text runs over the raw tables
alone. The files are independent statements of the results, used by the
tests to check the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    for line in _text(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def _body(name: str) -> str:
    lines = [ln for ln in _text(name).splitlines() if not ln.startswith("-- needs:")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    """The model's SQL with every needed model inlined, in dependency order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(n):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    if not ctes:
        return _body(name)
    return "WITH " + ",\n".join(ctes) + f",\n__result AS (\n{_body(name)}\n)\nSELECT * FROM __result"
