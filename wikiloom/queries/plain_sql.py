"""What each query returns, stated a second time as plain DuckDB SQL over the input tables.

The statements in ``sql`` take the most direct route, such as comparing every pair, and share no
code with the queries. The tests hold the queries to them. ``{{part}}`` stands for a file of
``sql/parts``, and ``{{part: text}}`` for that file with the text in place of ``_INPUT_``.
"""

import html
import html.entities
import re
from importlib.resources import files

_SQL_DIR = files("wikiloom.queries") / "sql"
_INNERMOST_PLACEHOLDER = re.compile(
    r"\{\{(\w+)(?:: ((?:(?!\{\{|\}\}).)*))?\}\}", re.DOTALL
)


def list_statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def render_statement(name: str) -> str:
    """The SQL of the query with that name."""
    return expand((_SQL_DIR / f"{name}.sql").read_text())


def expand(sql: str) -> str:
    """``sql`` with all its parts written out."""
    replaced = True
    while replaced:
        sql, replaced = _INNERMOST_PLACEHOLDER.subn(_expand_placeholder, sql)
    return sql


def _expand_placeholder(match: re.Match) -> str:
    name, argument = match.groups("")
    if name == "entities":
        return _render_html_entities()
    return (
        (_SQL_DIR / "parts" / f"{name}.sql")
        .read_text()
        .strip()
        .replace("_INPUT_", argument)
    )


def _render_html_entities() -> str:
    """HTML5's named entities, and the numbered ones up to 159, some of which are replaced."""
    numbered = {f"#{code}": html.unescape(f"&#{code};") for code in range(160)}
    entities = html.entities.html5 | numbered
    rows = (f"('{name}',{list(map(ord, text))})" for name, text in entities.items())
    return "VALUES " + ",".join(rows)
