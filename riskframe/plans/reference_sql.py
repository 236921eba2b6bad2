"""Reference SQL for DuckDB that states what a query returns, used to test the Spark jobs.

Each ``sql/<query>.sql`` file runs over the raw tables registered as views
under their own names (``train_events``, ``train_labels`` and so on).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("riskframe.plans").joinpath("sql")
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
