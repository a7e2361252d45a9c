"""Helpers for quoting SQL identifiers and string literals."""

from __future__ import annotations

_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\173", "}": r"\175"})


def quoted(name: str) -> str:
    """Quote a column or table name, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal. Braces are also escaped to prevent variable substitution."""
    return "'" + text.translate(_ESCAPES) + "'"
