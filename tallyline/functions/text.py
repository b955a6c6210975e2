"""Column expressions for splitting lines into fields and joining fields into lines."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    rtrim,
    split,
    substring,
    try_element_at,
    when,
)

# Characters removed by trimming: U+0000 through U+0020 (space), inclusive.
BLANK_CHARS = "".join(map(chr, range(0x21)))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing `BLANK_CHARS`, which include tabs but not no-break spaces."""
    # Most values need no trimming, and two comparisons cost far less than btrim.
    is_trimmed = (text >= "!") & (substring(text, -1, 1) >= "!")
    return when(is_trimmed, text).otherwise(btrim(text, lit(BLANK_CHARS)))


def split_drop_empty(line: Column, separator: str) -> Column:
    """Split a line on the separator and drop empty fields, shifting later fields left."""
    line, separator_char = _normalize_separator(line, separator)
    return array_remove(split(line, re.escape(separator_char)), "")


def split_drop_trailing(line: Column, separator: str) -> Column:
    """Split a line on the separator and drop trailing empty fields."""
    line, separator_char = _normalize_separator(line, separator)
    line = when(
        line.endswith(separator_char), rtrim(line, lit(separator_char))
    ).otherwise(line)
    empty_array = array().cast("array<string>")
    return when(line == "", empty_array).otherwise(
        split(line, re.escape(separator_char))
    )


def _normalize_separator(line: Column, separator: str) -> tuple[Column, str]:
    """Return the line rewritten to use a single-character separator, along with that character.

    Splitting on a longer separator compiles a regular expression for every row. A newline is a
    safe substitute because lines never contain one.
    """
    if len(separator) == 1:
        return line, separator
    return replace_text(line, separator, "\n"), "\n"


def field(fields: Column, position: int) -> Column:
    """Return the field at a 1-based position (from the end if negative), or '' if missing."""
    return coalesce(try_element_at(fields, lit(position)), lit(""))


def replace_text(text: Column, old: str, new: str) -> Column:
    """Replace all non-overlapping occurrences of `old` with `new`, from left to right."""
    return replace(text, lit(old), lit(new))


def join_fields(separator: str, *values: Column | str) -> Column:
    """Join values with a separator. Nulls become empty fields to preserve field positions."""
    columns = (col(value) if isinstance(value, str) else value for value in values)
    return concat_ws(separator, *(coalesce(c.cast("string"), lit("")) for c in columns))


def format_key_value_line(
    keys: list[Column | str], values: list[Column | str]
) -> Column:
    """Format a line as `key,key<TAB>value,value`."""
    return concat_ws("\t", join_fields(",", *keys), join_fields(",", *values))


def format_tuple_line(*values: Column | str) -> Column:
    """Format a line as `(value,value)`."""
    return concat(lit("("), join_fields(",", *values), lit(")"))
