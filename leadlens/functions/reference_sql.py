"""Reference SQL for the queries, runnable in DuckDB over the same tables.

Each `<query>.sql` file sits beside the module that implements the query and
states its result in plain SQL, independently of the Spark code. Files use
`$name` placeholders: `$as_of` and `$tz` are parameters, and any other name
is replaced by that query's own SQL (or by a shared fragment such as
`$clean_leads`, the test-record rule plus local day and source label), so
derived queries build on the SQL of what they derive from. `$$` is a
literal dollar sign. Tables are referenced by their names (lead_report,
lead_changes, spend_payloads, spend_fallback, report_snapshots).
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

from leadlens import config as C

_ROOT = Path(__file__).resolve().parent.parent
# Shared pieces that are not queries of their own.
FRAGMENTS = ("clean_leads", "test_record_rules", "payload_checks", "latest_report_documents", "headline_measures")


def _find(name: str) -> Path:
    matches = sorted(_ROOT.glob(f"*/{name}.sql"))
    if not matches:
        raise KeyError(f"no reference SQL named {name}")
    return matches[0]


def available() -> list[str]:
    """Names of all queries that have reference SQL (fragments excluded)."""
    return sorted(p.stem for p in _ROOT.glob("*/*.sql") if p.stem not in FRAGMENTS)


def _placeholders(text: str) -> set[str]:
    found = set()
    for m in Template.pattern.finditer(text):
        name = m.group("named") or m.group("braced")
        if name:
            found.add(name)
    return found


def render(name: str, as_of: dt.date = C.DEFAULT_AS_OF, tz: str = C.REPORT_ZONE) -> str:
    """The reference SQL of one query with parameters and references filled in."""
    text = _find(name).read_text()
    params: dict[str, str] = {"as_of": as_of.isoformat(), "tz": tz}
    for ref in _placeholders(text) - params.keys():
        params[ref] = render(ref, as_of, tz)
    return Template(text).substitute(params).strip().rstrip(";")
