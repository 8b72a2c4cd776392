"""Reference SQL of the jobs, for checking them with DuckDB over the raw tables.

Each ``<name>.sql`` beside the job modules (batch jobs in ``plans``,
streaming jobs in ``streaming``) states what job ``name`` returns in
plain SQL over tables registered under their own names. A placeholder
``{{other}}`` stands for the query of ``other.sql`` (used as a subquery), so
shared parts such as the conformed trips are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise FileNotFoundError(f"no reference SQL named {name}")


def _body(name: str) -> str:
    text = _file(name).read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with shared parts filled in."""
    text = _file(name).read_text()
    for _ in range(10):
        expanded = _PLACEHOLDER.sub(lambda m: _body(m.group(1)), text)
        if expanded == text:
            return text
        text = expanded
    raise ValueError(f"placeholders of {name} nest too deeply")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    shared = {"conformed_trips", "polygon_moments"}
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql") if p.stem not in shared)
