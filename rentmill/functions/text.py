"""Whitespace, character width and case normalization for Japanese listing text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four separators U+001C to U+001F, matching Python's ``str.strip``.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

DIGIT = "[0-9０-９]"

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
_FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF01, 0xFF5F)))
_HALF_WIDTH_CHARS = "".join(map(chr, range(0x21, 0x7F)))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_digits(text: Column | str, dropping: str = "") -> Column:
    """Convert full-width digits to ASCII and remove the characters in ``dropping``."""
    return F.translate(text, _FULL_WIDTH_DIGITS + dropping, string.digits)


def fold(text: Column | str) -> Column:
    """Normalize character width and ASCII case and remove whitespace, which all vary by agent."""
    return F.translate(
        text,
        _FULL_WIDTH_CHARS + string.ascii_uppercase + WHITE_SPACE,
        _HALF_WIDTH_CHARS.lower() + string.ascii_lowercase,
    )


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends, avoiding ``$`` because it allows a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches the pattern."""
    return F.regexp_like(text, F.lit(anchor_pattern(pattern)))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
