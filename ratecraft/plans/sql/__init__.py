"""DuckDB SQL that states what jobs return, used to test them.

``study.sql`` builds the shared chain (clean snapshot R, feature table F, the two
splits) as common table expressions over views named after the tables, and
``_rating_lines.sql`` parses rating lines for the jobs that name ``parsed``; each other
``<job>.sql`` file is the final SELECT of one job over those expressions.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def study_sql() -> str:
    """The WITH clause shared by every job's SQL (ends without a trailing comma)."""
    return _text("study.sql").strip()


def job_sql(name: str) -> str:
    """Full DuckDB SQL of job ``name``: the shared chain followed by its final SELECT."""
    body = _text(f"{name}.sql").strip()
    if "parsed" in body:
        rest = ",\n" + body[5:] if body.upper().startswith("WITH ") else "\n" + body
        body = "WITH " + _text("_rating_lines.sql").strip() + rest
    if body.upper().startswith("WITH "):
        return study_sql() + ",\n" + body[5:]
    return study_sql() + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Job name -> full SQL, for every job with a SQL file."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql") and p.name != "study.sql" and p.name[0] != "_")
    return {n: job_sql(n) for n in names}
