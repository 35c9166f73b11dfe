"""Quote identifiers and string literals for Spark SQL."""

import re


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
