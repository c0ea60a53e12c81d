"""Strict JSON type checking using Spark's variant type.

Spark's JSON reader coerces ``"5"`` to 5 and cannot tell a missing key from a null value. Variants
keep both distinctions: a missing key is SQL null, while a JSON null is a variant of type VOID.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNLIMITED = str(2**31 - 1)
# Strict JSON parsing, with no length limit on strings or numbers.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}


def parse_array(text: Column) -> Column:
    """Parse ``text`` wrapped as ``[text, [sentinel]]``; see ``get_array_elements``.

    The parser streams through the array and creates one variant per element, so the 128 MiB
    variant size limit applies to each element rather than to the whole text.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",["), _end_sentinel(text), F.lit("]]"))
    return F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)


def get_array_elements(parsed: Column, text: Column) -> Column:
    """Return the elements from ``parse_array``, or null unless ``text`` is exactly one array.

    Spark's parser ignores trailing content after the first value. The sentinel, a hash of the
    text, is the second element only if the parser consumed the whole text and found nothing else.
    """
    return F.when(
        F.get(F.get(parsed, 1), 0).try_cast("string") == _end_sentinel(text), parsed[0]
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value, regardless of size or nesting depth.

    The parser skips the value without materializing it, once as an object field and once as an
    array element. Only a single JSON value is valid in both positions.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        opening = F.lit(f'{{"skipped":{prefix}')
        closing = F.lit(f'{suffix},"mark":"')
        wrapped = F.concat(opening, text, closing, _end_sentinel(text), F.lit('"}'))
        parsed = F.from_json(
            wrapped,
            "mark string",
            {**_STRICT_JSON_OPTIONS, "maxNestingDepth": _UNLIMITED},
        )
        return parsed["mark"].eqNullSafe(_end_sentinel(text))

    return parses_when_wrapped("", "") & parses_when_wrapped("[", "]")


def _end_sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer to bigint; null otherwise, e.g. ``5.0``, ``"5"`` or ``true``."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; null for any other type."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def is_positive_integer(value: Column) -> Column:
    """Return whether a non-null variant is a positive integer, even if it overflows bigint."""
    variant_type = F.schema_of_variant(value)
    number = value.try_cast("double")
    overflows_bigint = variant_type.like("DECIMAL(%,0)") & (number >= 2.0**63)
    return F.when(variant_type == "BIGINT", number > 0).otherwise(overflows_bigint)
