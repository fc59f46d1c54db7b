"""JSON helpers built on Spark's own JSON expressions.

Payloads are parsed with string-typed leaves: a JSON string yields its text,
a number its literal text and an object or array its compact JSON.  Numbers
are then validated and cast, so ``7`` and ``"7"`` read the same and ``"2x"``
is rejected instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"

INTEGER_TEXT = r"^-?[0-9]+$"
#: Large JSON numbers reach the check with an exponent, as in 1.23456789E7.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
MONEY = "decimal(18,2)"
#: Spark's JSON reader accepts these extras of other notations by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(value: Column, ddl: str) -> Column:
    """Parse ``value`` with a DDL schema, keeping a corrupt-record marker.

    The result is null for null or empty text; its ``_corrupt`` field is
    non-null when the text is not a JSON object (truncated, plain text, an
    array or a scalar).
    """
    return F.from_json(value, f"{ddl}, {CORRUPT} string", {"columnNameOfCorruptRecord": CORRUPT,
                                                            "mode": "PERMISSIVE"})


def is_object(parsed: Column) -> Column:
    """True when a ``parse_object`` result came from a JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object and nothing else, whatever its members hold.

    Members of one name may repeat.  Inside array brackets, text that trails the object makes the whole invalid or adds
    a second element.
    """
    alone = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<map<string,string>>", STRICT)
    return F.coalesce((F.size(alone) == 1) & alone[0].isNotNull(), F.lit(False))


def lenient_long(text: Column) -> Column:
    """64-bit integer written as a JSON number or a digit string; null otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def lenient_decimal(text: Column, dtype: str = MONEY) -> Column:
    """Decimal written as a JSON number or a numeric string; null for 'NaN', '' or text."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(dtype))


def utc_timestamp(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text that is known to be UTC, independent of the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def member_json(payload: Column, member: str) -> Column:
    """The JSON text of one top-level member: ``7`` stays ``7``, ``"7"`` keeps its quotes."""
    return F.to_json(F.try_variant_get(F.try_parse_json(payload), f"$.{member}", "variant"))
