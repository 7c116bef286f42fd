"""Serialization and strict parsing of JSON Lines records.

Spark's JSON parser coerces numbers and objects to strings and ignores trailing content after an
object. Two workarounds make it strict. Every string in a line is prefixed with a ``$`` marker,
which a coerced value cannot have. The line is also wrapped in an array followed by a sentinel
object holding the line's hash (``seal``), which is the second element only if there is no trailing
content.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rentmill.schemas import LONG, RECORD, TEXT, TEXT_ARRAY, struct

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_MARKED_RECORD_SCHEMA = ArrayType(
    struct(**{f"${field.name}": field.dataType for field in RECORD}, seal=LONG)
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def serialize_record() -> Column:
    """Serialize the row's record fields as JSON, in schema order with non-ASCII text unescaped."""
    return F.to_json(F.struct(*RECORD.names))


def decode_line(line: Column) -> Column:
    """Mark and parse a line for :func:`is_single_json_object` and :func:`extract_valid_record`."""
    marked = F.regexp_replace(line, _JSON_STRING_PATTERN, r'"\$$1')
    line_hash = F.xxhash64(line).cast("string")
    wrapped = F.concat(F.lit("["), marked, F.lit(',{"seal":'), line_hash, F.lit("}]"))
    return F.from_json(wrapped, _MARKED_RECORD_SCHEMA, _STRICT_JSON_OPTIONS)


def is_single_json_object(decoded: Column, line: Column) -> Column:
    """Check whether the line is exactly one JSON object."""
    return (
        F.get(decoded, 1)["seal"].eqNullSafe(F.xxhash64(line))
        & F.get(decoded, 0).isNotNull()
    )


def extract_valid_record(decoded: Column) -> Column:
    """Return a decoded line's record, or null if a field is missing, null or of the wrong type."""
    values, checks = [], []
    for field in RECORD:
        value = F.get(decoded, 0)[f"${field.name}"]
        if field.dataType == TEXT:
            value, check = _strip_marker(value), _has_marker(value)
        elif field.dataType == TEXT_ARRAY:
            value, check = F.transform(value, _strip_marker), F.forall(
                value, _has_marker
            )
        else:
            check = value.isNotNull()
        values.append(value.alias(field.name))
        checks.append(check)
    return F.when(reduce(and_, checks), F.struct(*values))


def _has_marker(text: Column) -> Column:
    return text.isNotNull() & text.startswith("$")


def _strip_marker(text: Column) -> Column:
    return F.substr(text, F.lit(2))
