"""Parse strings into numbers, timestamps and booleans, ignoring surrounding whitespace. Invalid values become null.

Spark's casts are too permissive for raw feeds: they accept ``30d`` and ``NaN`` as doubles and ``2024`` as a
timestamp. Values are therefore validated against a regex before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    when,
)

from loanstrata.functions.text import BLANK_TOKENS, tidy

_PADDING = r"\p{IsWhite_Space}*+"
_INTEGER = r"[+-]?\d++"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_BOOLEAN = r"(?i:true|false)"

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_ISO_TIME = r"[ T]\d\d?:\d\d(?::\d\d(?:\.\d++)?)?"
_UTC_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_PLAIN_TIME = r" \d\d?:\d\d(?::\d\d)?"
_SIMPLE_NUMBER_PATTERNS = {"bigint": r"\d{1,18}+", "double": r"\d{1,18}+(?:\.\d++)?"}
_SIMPLE_NUMBER_PATTERNS |= dict.fromkeys(
    ("timestamp", "timestamp_ntz"), f"{_ISO_DATE}(?:{_ISO_TIME})?"
)


def _build_padded_pattern(pattern: str) -> str:
    """Anchor the pattern to the whole string, allowing surrounding whitespace."""
    return rf"\A{_PADDING}(?:{pattern}){_PADDING}\z"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the first capture group of a full match, ignoring surrounding whitespace, or null if there is no match."""
    return get(regexp_extract_all(text, lit(_build_padded_pattern(pattern))), 0)


def remove_commas(text: Column) -> Column:
    """Remove thousands separators."""
    return replace(text, lit(","))


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinite doubles with null, and normalize -0.0 to 0.0."""
    # Modulo infinity preserves finite values and maps infinities to NaN, evaluating the input only once.
    return nanvl(number % math.inf, lit(None)) + 0.0


def parse_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    return non_finite_to_null(
        _extract_full_match(text, f"({_NUMBER})").try_cast("double")
    )


def parse_integer(text: Column) -> Column:
    """Parse a bigint from ASCII digits with an optional sign."""
    return _extract_full_match(text, f"({_INTEGER})").try_cast("bigint")


def parse_boolean(text: Column) -> Column:
    """Parse a boolean from ``true`` or ``false`` (case-insensitive)."""
    return _extract_full_match(text, f"({_BOOLEAN})").try_cast("boolean")


def parse_timestamp(text: Column, day_first: bool = False) -> Column:
    """Parse a UTC ``timestamp_ntz`` from ``yyyy-M-d``, ``yyyy/M/d`` or ``M/d/yyyy`` with an optional time.

    The first format is ISO 8601 and also accepts ``T``, fractional seconds and ``Z`` or a UTC offset.
    ``day_first`` switches the last format to ``d/M/yyyy``. Values are parsed independently, so a column may mix
    formats.
    """
    iso_text = _extract_full_match(text, rf"({_ISO_DATE}(?:{_ISO_TIME}|(?!Z)))Z?")
    slash_text = _extract_full_match(
        text, rf"((?:{_YEAR}/\d\d?/\d\d?|\d\d?/\d\d?/{_YEAR})(?:{_PLAIN_TIME})?)"
    )
    year_first_text = regexp_replace(
        slash_text, r"\A(\d\d?)/(\d\d?)/(\d+)", "$3/$2/$1" if day_first else "$3/$1/$2"
    )
    utc_text = coalesce(iso_text, translate(year_first_text, "/", "-"))

    local_text = _extract_full_match(text, f"({_ISO_DATE}{_ISO_TIME}){_UTC_OFFSET}")
    offset = _extract_full_match(text, f"{_ISO_DATE}{_ISO_TIME}({_UTC_OFFSET})")
    return coalesce(
        utc_text.try_cast("timestamp_ntz"),
        local_text.try_cast("timestamp_ntz")
        - offset.try_cast("interval hour to minute"),
    )


def infer_text_type(text: Column, day_first: bool = False) -> Column:
    """Classify a string as ``null``, ``blank``, ``integer``, ``fraction``, ``time``, ``boolean`` or ``text``."""
    # Fast path: most values are plain digits or words, which can be classified by regex without casting.
    is_word = (text >= "A") & (text < "{")
    has_date_separator = text.contains("-") | text.contains("/")
    is_plain_number = ~has_date_separator & text.rlike(r"\A\d{1,18}+(?:\.\d++)?\z")
    parsed_type = (
        when(is_plain_number, when(text.contains("."), "fraction").otherwise("integer"))
        .when(has_date_separator & parse_timestamp(text, day_first).isNotNull(), "time")
        .when(_parse_any_format(text, "bigint").isNotNull(), "integer")
        .when(_parse_any_format(text, "double").isNotNull(), "fraction")
    )
    fallback_type = (
        when(text.isNull(), "null")
        .when(text.rlike(_build_padded_pattern(_BOOLEAN)), "boolean")
        .when(text.rlike(_build_padded_pattern("|".join(BLANK_TOKENS))), "blank")
        .otherwise("text")
    )
    return coalesce(when(~is_word, parsed_type), fallback_type)


def parse_as(text: Column, data_type: str, day_first: bool = False) -> Column:
    """Parse a string into the Silver representation of ``data_type``. Numbers may have thousands separators."""
    parsed = _parse_any_format(text, data_type, day_first)
    if data_type not in _SIMPLE_NUMBER_PATTERNS:
        return parsed
    # Fast path: most values can be cast directly, without trimming or copying the string.
    direct_cast = text.try_cast(
        "timestamp_ntz" if data_type == "timestamp" else data_type
    )
    return when(
        text.rlike(rf"\A{_SIMPLE_NUMBER_PATTERNS[data_type]}\z"), direct_cast
    ).otherwise(parsed)


def _parse_any_format(text: Column, data_type: str, day_first: bool = False) -> Column:
    match data_type:
        case "bigint":
            return parse_integer(remove_commas(text))
        case "double":
            return parse_number(remove_commas(text))
        case "timestamp" | "timestamp_ntz":
            return parse_timestamp(text, day_first)
        case "boolean":
            return parse_boolean(text)
        case "string":
            return tidy(text)
    raise ValueError(f"Text cannot be parsed as {data_type}")
