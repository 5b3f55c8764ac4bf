"""The analyses of each business area, their jobs and their reference SQL.

Each area package (``loyalty``, ``orders``, ``delivery``, ``subscriptions``)
holds ``analyses.py`` -- DataFrame functions plus ``run_<name>(spark,
tables_dir)`` runners that read the inputs -- and, beside it, one
``<name>.sql`` file per analysis whose result SQL can state exactly.  The SQL
reads the input tables by name and is an independent statement of what the
analysis returns, used to test it on another engine.
"""

from __future__ import annotations

from importlib import resources

AREAS = ("loyalty", "orders", "delivery", "subscriptions")


def _package(area: str) -> str:
    return "patronage.streaming" if area == "streaming" else f"patronage.plans.{area}"


def reference_sql(area: str, name: str) -> str:
    """The reference SQL text of ``name`` in business area ``area`` (or ``'streaming'``)."""
    return resources.files(_package(area)).joinpath(f"{name}.sql").read_text("utf-8")


def reference_sql_names(area: str) -> list[str]:
    """Names in ``area`` that have reference SQL."""
    folder = resources.files(_package(area))
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
