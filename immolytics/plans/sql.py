"""SQL statements of the jobs' results, one ``.sql`` file per job beside
the job code.  They state in plain SQL what a job returns over the same
input tables (registered as views under their dataset names) and serve as
an independent check of the Spark plans."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The SQL statement of job ``name``, without its comment lines."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()
