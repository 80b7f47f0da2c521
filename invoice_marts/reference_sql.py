"""Reference SQL kept beside the queries it describes.

Some queries have a plain SQL statement of what they return, written over views named
after the data-folder tables (``invoice_lines``, ``late_invoice_lines``, ``landing_files``,
``publish_runs``, ``curated_contract``). The statements serve as executable
specifications: the test suite runs them on an embedded SQL engine and compares the Spark
results with them.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = (
    "invoice_marts.operators",
    "invoice_marts.sources",
    "invoice_marts.plans",
    "invoice_marts.streaming",
)


def available() -> dict[str, str]:
    """Every reference statement by query name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found


def load(name: str) -> str:
    statements = available()
    if name not in statements:
        raise KeyError(f"no reference SQL for {name!r}")
    return statements[name]
