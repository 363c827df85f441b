"""Column expressions for text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The registered, copyright and trade mark signs, removed from catalog text.
LEGAL_SIGNS = "\u00ae\u00a9\u2122"


def strip_legal_signs(col: Column) -> Column:
    """`col` with every legal sign removed; nothing else changes, NULL stays NULL."""
    return F.translate(col, LEGAL_SIGNS, "")


def trim_chars(col: Column, chars: str) -> Column:
    """Remove leading and trailing characters that occur in `chars` (a set, not a word)."""
    return F.btrim(col, F.lit(chars))


def has_text(col: Column) -> Column:
    """True unless the value is NULL or ''; a value of spaces counts as text."""
    return F.coalesce(col, F.lit("")) != F.lit("")


def sql_string(value: str) -> str:
    """`value` as a Spark SQL string literal."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'")
               .replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t"))
    return f"'{escaped}'"
