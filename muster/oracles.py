"""DuckDB SQL that states what the jobs return, used as tests of the jobs.

Each ``plans/sql/<job>.sql`` file holds the SQL of one job over the source
tables (registered as views by table name).  Files named after a shared
step (``current_reports``, ``master_posts``) are common table expressions
that job files include with ``{current_reports}`` / ``{master_posts}``.
"""

from __future__ import annotations

from importlib import resources

SHARED_STEPS = ("current_reports", "master_posts", "alert_grid", "year_posts", "regional_sessions")


def _sql_files() -> dict[str, str]:
    folder = resources.files("muster.plans").joinpath("sql")
    return {item.name[:-4]: item.read_text() for item in folder.iterdir()
            if item.name.endswith(".sql")}


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB SQL text."""
    files = _sql_files()
    shared = {name: files[name].strip() for name in SHARED_STEPS if name in files}
    out = {}
    for name, sql in sorted(files.items()):
        if name in SHARED_STEPS:
            continue
        for step, body in shared.items():
            sql = sql.replace("{" + step + "}", body)
        out[name] = sql
    return out
