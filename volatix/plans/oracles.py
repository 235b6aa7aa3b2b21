"""Collects the reference SQL statements of all jobs, keyed by job name."""

from __future__ import annotations

from types import ModuleType


def _collect(*modules: ModuleType) -> dict[str, str]:
    found: dict[str, str] = {}
    for module in modules:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and isinstance(value, str) and attr.isupper():
                found[attr[: -len("_SQL")].lower()] = value
    return found
