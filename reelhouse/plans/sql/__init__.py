"""Reference SQL for DuckDB, beside the plans it restates.

Each ``<query>.sql`` file states in plain SQL what the Spark plan of the same name
returns, over the landed and silver tables registered as views under their table
names.  Files that read the warehouse start from ``warehouse.sql`` (the warehouse
tables as common table expressions, inserted where a file says ``{warehouse}``);
gold files start from ``gold.sql`` in the same way (``{gold}``), and files that read
the collaboration fact append ``gold_edges.sql`` to the warehouse (``{gold_edges}``).
Tests compare each plan with its SQL on small tables.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


FRAGMENTS = ("warehouse", "gold", "gold_edges")


def reference_sql(name: str) -> str:
    text = _read(name)
    for fragment in FRAGMENTS:
        marker = "{" + fragment + "}"
        if marker in text:
            text = text.replace(marker, _read(fragment))
    return text


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in FRAGMENTS)


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
