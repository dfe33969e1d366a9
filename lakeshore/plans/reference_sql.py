"""Reference SQL for DuckDB, kept beside the jobs it describes.

Each ``<name>.sql`` file in this package states what one job returns, as a
SELECT over the raw change tables registered as views under their names. The
silver and gold tables are shared definitions in ``star_tables.sql`` and are
prepended as common table expressions. The test suite runs these statements
with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
# Jobs keep their SQL beside their code: the batch plans here, streams next door.
_FOLDERS = [_HERE, _HERE.parent / "streaming"]


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _sql_file(name: str) -> Path:
    for folder in _FOLDERS:
        if (folder / f"{name}.sql").exists():
            return folder / f"{name}.sql"
    raise KeyError(name)


def available() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql")
                  if p.stem != "star_tables")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    prelude = _strip_comments((_HERE / "star_tables.sql").read_text()).strip()
    body = _strip_comments(_sql_file(name).read_text()).strip()
    if body.upper().startswith("WITH "):
        return f"WITH {prelude},\n{body[5:]}"
    return f"WITH {prelude}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in available()}
