"""String helpers for whitespace, blank values and column names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, nullif, translate, when

# Characters with the Unicode White_Space property. Spark's trim() only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Strings that upstream tools emit when serializing missing values.
BLANK_TOKENS = ("", "nan", "None")


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the string is null or matches a blank token after trimming (case-sensitive)."""
    return strip(coalesce(text, lit(""))).isin(*BLANK_TOKENS)


def blank_to_null(text: Column | str) -> Column:
    """Trim the string and replace blank values with null."""
    return when(~is_blank(text), strip(text))


def tidy(text: Column | str) -> Column:
    """Trim the string and replace ``"nan"`` with null. Empty strings and ``"None"`` are preserved."""
    return nullif(strip(text), lit("nan"))


def normal_name(header: Column | str) -> Column:
    """Normalize a header to a column name: trim, lowercase, replace spaces and slashes with ``_`` and drop dots."""
    return translate(lower(strip(header)), " /.", "__")


def normalize_name(header: str) -> str:
    """Normalize a schema field name in Python, using the same rules as :func:`normal_name`."""
    return header.strip(WHITE_SPACE).lower().translate(str.maketrans(" /", "__", "."))
