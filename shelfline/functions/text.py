"""String expressions for messages, ids and file names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and column values; null if any value is null."""
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def one_decimal(number: Column) -> Column:
    """Format to one decimal place, rounding half to even (``format_string`` gives 6.3 for 6.25)."""
    return F.call_function("format_number", number, F.lit("0.0"))


def serial_number(number: Column) -> Column:
    """Zero-pad a number to three digits without truncating longer values."""
    return F.format_string("%03d", number)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def normalise_id(raw_id: Column) -> Column:
    """Trim spaces and uppercase ASCII letters so inconsistently formatted ids match."""
    return F.translate(F.trim(raw_id), string.ascii_lowercase, string.ascii_uppercase)


def path_safe(name: Column, max_bytes: int = 255) -> Column:
    """Sanitise a path component: replace spaces with ``_`` and reserved characters with ``-``.

    Names longer than ``max_bytes`` are truncated at a UTF-8 character boundary.
    """
    sanitised = F.regexp_replace(
        F.translate(name, " ", "_"), r'[/\\:*?"<>|%\p{Cntrl}]', "-"
    )
    prefix = F.make_valid_utf8(
        F.substring(sanitised.cast("binary"), 1, max_bytes).cast("string")
    )
    truncated = F.rtrim(prefix, F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.when(F.octet_length(sanitised) <= max_bytes, sanitised).otherwise(
        truncated
    )
