"""Plain SQL statements of what some jobs compute, for checking them with another engine.

Each file under `sql/` is named after the job it restates and reads the feeds as tables
named user_basic_info, user_order, user_action, user_comment_score and forecast_submission.
"""

from __future__ import annotations

from importlib import resources


def sql_statement(name: str) -> str:
    """The statement for `name`; a `{{other}}` line is replaced by the statement for `other`."""
    text = resources.files("shopcast.jobs").joinpath("sql", f"{name}.sql").read_text()
    for other in statement_names():
        marker = "{{" + other + "}}"
        if marker in text:
            text = text.replace(marker, sql_statement(other))
    return text


def statement_names() -> list[str]:
    folder = resources.files("shopcast.jobs").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
