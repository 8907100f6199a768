"""Helpers for normalizing and parsing text from different source systems."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, rtrim, struct, to_json, trim, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Spark's default format truncates timestamps to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def fold(text: Column | str) -> Column:
    """Normalize a label for comparison, grouping and sorting by lowercasing it and trimming trailing spaces.

    Accents, leading spaces and other whitespace remain significant.
    """
    return lower(rtrim(text))


def parse_integer(text: Column | str) -> Column:
    """Parse a string as a 32-bit integer, so that ``' 007'`` and ``'7'`` match.

    Blank strings parse as 0. Out-of-range values and anything other than optionally signed digits return null.
    """
    trimmed = trim(text)
    return when(trimmed == "", 0).when(
        trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("int")
    )


def as_json(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object. Lossless, except that null fields are omitted."""
    return to_json(struct(*columns), JSON_OPTIONS)


def normalize_for_comparison(value: Column, type_name: str) -> Column:
    """Normalize ``value`` for change detection: apply ``fold`` to strings and leave other types unchanged."""
    return fold(value) if type_name == "string" else value
