"""Column expressions for parsing a raw CSV record or line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Matches a quoted or unquoted field and its trailing comma.
FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'

# Matches zero or more complete fields followed by a field with an unclosed quote.
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}'
)


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field, meaning the record continues on the next line."""
    return (concat(lit('"'), line) if starts_in_quotes else line).rlike(
        rf"\A{UNCLOSED_QUOTE_PATTERN}\z"
    )


def field_count(record: Column) -> Column:
    return regexp_count(concat(record, lit(",")), lit(FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(FIELD_PATTERN), 1), _unquote
    )
