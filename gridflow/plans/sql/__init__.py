"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``NAME.sql`` describes the result of the job of the same name over
views named after the tables (``landings``, ``landing_lines``,
``traveller_records``, ``saved_travellers``) with the default parameters
(T = 3 seconds, K = 2, a 10 x 10 grid). ``{usable_landings}`` and
``{accepted_lines}`` stand for the shared prefixes in ``*.part.sql``.
The test suite runs them in DuckDB and compares the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _part(name: str) -> str:
    return (_HERE / f"{name}.part.sql").read_text()


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its shared prefix filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    return text.replace("{usable_landings}", _part("usable_landings")).replace(
        "{accepted_lines}", _part("accepted_lines"))


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.name.endswith(".part.sql"))
