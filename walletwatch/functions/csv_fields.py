"""Strict CSV field parsing. Malformed values become null instead of raising an error.

`from_csv` is unsuitable here: it requires the same column order on every line and does not expose the field count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d++)?"

# Casts alone are too permissive: they accept '1d' as a number, 'y' as true and '2024' as a timestamp.
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "boolean": "(?i:true|false)",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted field values."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def parse(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed, non-finite or out of range."""
    if data_type == "string":
        return text
    pattern = _PATTERNS_BY_TYPE[data_type.partition("(")[0]]
    value = when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
    return when(F.abs(value) < float("inf"), value) if data_type == "double" else value
