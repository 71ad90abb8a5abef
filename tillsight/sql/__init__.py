"""Reference SQL (DuckDB dialect) stating what some jobs return.

The statements read the input tables as views named after them. They are
written independently of the Spark plans, in the most direct correlated
form, and serve as an executable specification in the test suite. Files
may use the shared common table expressions of ``current_fact.sql`` (the
current lines and the sales fact), ``current_report.sql`` (the year-end
report) and ``price_changes.sql`` by writing ``{fact}``, ``{report}`` or
``{changes}`` where they go.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FRAGMENTS = {"fact": "current_fact.sql", "report": "current_report.sql", "validated": "validated_lines.sql", "changes": "price_changes.sql"}


def reference_sql(name: str) -> str:
    """The reference statement ``{name}.sql`` with the shared fact CTEs filled in."""
    text = (_HERE / f"{name}.sql").read_text()
    for part, file in _FRAGMENTS.items():
        fragment = (_HERE / file).read_text().strip()
        text = text.replace("{" + part + "}", fragment)
    return text
