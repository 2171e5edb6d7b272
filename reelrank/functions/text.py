"""Parse raw text into typed values. Malformed input returns null, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    timestamp_seconds,
    transform,
    trim,
    when,
)

from reelrank.functions.ratings import is_finite

# A quoted or unquoted CSV field and its trailing comma. Possessive quantifiers keep matching linear.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)

# 9999-12-31 23:59:59 UTC. Larger values are usually milliseconds sent by mistake.
_MAX_EPOCH_SECONDS = 253_402_300_799


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving their quotes."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes. Return null if empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unescaped)
        .otherwise(field)
    )


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer, returning null instead of rounding or overflowing."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_rating(text: Column) -> Column:
    """Parse a decimal number as a finite float, without validating the rating range."""
    value = text.try_cast("float")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer Unix epoch seconds as a timestamp."""
    seconds = text.try_cast("long")
    is_valid = text.rlike(_INTEGER_PATTERN) & seconds.between(0, _MAX_EPOCH_SECONDS)
    return timestamp_seconds(when(is_valid, seconds))


def split_genres(genres: Column | str) -> Column:
    """Split a ``|``-separated genre list into trimmed, non-empty labels."""
    labels = transform(split(genres, r"\|"), lambda label: trim(label))
    return array_remove(labels, "")
