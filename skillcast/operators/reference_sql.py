"""Reference SQL of the verification queries, for cross-checking the DataFrame plans.

Each ``sql/<name>.sql`` file is one SELECT over the stored tables (registered as
views under their names) or over other files' results, which it names in a
leading ``-- uses:`` line.  :func:`reference_sql` inlines those as common table
expressions, so every query becomes one self-contained statement that any SQL
engine with DuckDB's dialect can run.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _source(name: str) -> tuple[tuple[str, ...], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = tuple(u.strip() for u in line[len("-- uses:"):].split(",") if u.strip())
        else:
            body.append(line)
    return uses, "\n".join(body).strip()


def _order(name: str, seen: list[str]) -> None:
    for dep in _source(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The self-contained SQL statement of ``name``."""
    deps: list[str] = []
    _order(name, deps)
    body = _source(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_source(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\n{body}"
