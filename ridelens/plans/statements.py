"""Plain SQL statements of what the reports return, for checking them.

Each `sql/<name>.sql` file states one result in SQL over the tables
`trip_records`, `zone_lookup` and `trip_feed`, written for DuckDB. They are
independent restatements of the DataFrame plans and serve as test oracles.
Report statements share the enrichment through the marker
`__ENRICHED_TRIPS__`, which is replaced by `sql/enriched_trips.sql`.
"""

from __future__ import annotations

from importlib import resources

ENRICHED_MARKER = "__ENRICHED_TRIPS__"


def _read(name: str) -> str:
    return resources.files("ridelens.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all statements."""
    folder = resources.files("ridelens.plans").joinpath("sql")
    names = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "enriched_trips")


def sql_statement(name: str) -> str:
    """The statement for result `name`, with the shared enrichment filled in."""
    text = _read(name)
    if ENRICHED_MARKER in text:
        text = text.replace(ENRICHED_MARKER, _read("enriched_trips"))
    return text
