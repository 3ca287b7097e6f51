"""DuckDB reference queries that define each job's expected output for tests.

The queries read the raw tables by name and favour clarity over speed. ``$name`` expands to the
statement in ``name.sql``. ``$whole(text)``, ``$big(text)`` and ``$amount(text)`` cast a string
column to INTEGER, BIGINT and DECIMAL respectively.
"""

import re
from importlib.resources import files

_INTEGER_PATTERN = r"\s*[+-]?[0-9]+\s*"
_DECIMAL_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
_NUMERIC_CASTS = {
    "whole": (_INTEGER_PATTERN, "INTEGER"),
    "big": (_INTEGER_PATTERN, "BIGINT"),
    "amount": (_DECIMAL_PATTERN, "DECIMAL(18,2)"),
}


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and expand its placeholders into a self-contained statement."""
    return expand_placeholders(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_placeholders(template: str) -> str:
    """Expand all placeholders in a SQL template."""
    return re.sub(r"\$(\w+)(?:\((\w+)\))?", _render_placeholder, template)


def _render_placeholder(placeholder: re.Match) -> str:
    name, column = placeholder.groups()
    if column is None:
        return f"({load_statement(name)})"
    pattern, data_type = _NUMERIC_CASTS[name]
    is_numeric = f"regexp_full_match({column}, '{pattern}')"
    return f"CASE WHEN {is_numeric} THEN TRY_CAST({column} AS {data_type}) END"
