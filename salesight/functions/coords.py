"""Coordinates and other numbers delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction. No exponent,
# no thousands separators and no decimal comma ('12,5' is rejected).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decimal_text_is_valid(text: Column | str) -> Column:
    """True when the text, stripped of surrounding white space, is a decimal number."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(_strip(col).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_text(text: Column | str) -> Column:
    """The text read as DOUBLE, or NULL when it is missing or not a decimal number."""
    col = F.col(text) if isinstance(text, str) else text
    stripped = _strip(col)
    return F.when(stripped.rlike(DECIMAL_PATTERN), stripped.cast("double"))
