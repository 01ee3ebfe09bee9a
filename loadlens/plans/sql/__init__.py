"""Reference SQL for the queries, as DuckDB text over views named like the tables.

Each ``<query>.sql`` file states what one query returns; files starting with
an underscore hold shared steps that are not queries themselves. A file may use the
results of other queries as if they were tables; its first line then reads
``-- uses: a, b``, and :func:`compose` inlines those queries as CTEs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def compose(name: str) -> str:
    """The query's SQL with every query it uses inlined as a CTE, in order."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    body = _body(name)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"


def _body(name: str) -> str:
    return _strip(_read(name))


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.startswith("-- uses:")]
    return "\n".join(lines).strip().rstrip(";")


def compose_text(text: str) -> str:
    """Compose SQL text that is not one of this folder's files but uses them."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_read(n)):
            visit(dep)
        if n not in order:
            order.append(n)

    for dep in _uses(text):
        visit(dep)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order]
    body = _strip(text)
    if not ctes:
        return body
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"


def oracle_queries() -> dict[str, str]:
    """Every query that has a SQL file, composed to stand alone."""
    return {p.stem: compose(p.stem) for p in sorted(HERE.glob("*.sql"))
            if not p.stem.startswith("_")}
