"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can
state; tests run it over the same Parquet tables and compare."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def load(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
