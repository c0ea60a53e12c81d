"""Parsing and type conversion for CSV text whose schema varies between files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted field with "" escapes. Possessive quantifiers avoid backtracking on long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them. Unmatched quotes are kept as literal text."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with optional sign and padding as bigint; null if invalid or too large."""
    return F.when(field.rlike(r"^ *[+-]?[0-9]+ *\z"), field.try_cast("bigint"))


def is_blank(field: Column) -> Column:
    """Return whether a field is null, empty or only whitespace."""
    return field.isNull() | ~field.rlike(r"(?U)\S")


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unquoted).otherwise(
        field
    )
