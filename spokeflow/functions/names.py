"""Parsing and normalization of station names, which usually have the form "Street, Area"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
_LATIN_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_WIDER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _LATIN_SPACES + _WIDER_SPACES))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's built-in `trim` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a name so that names in trip records can be compared with the station list."""
    return F.lower(trim_whitespace(name))


def full_area(name: Column | str) -> Column:
    """Return everything after the first comma ("a, b, c" gives "b, c"), or null if there is no comma."""
    return trim_whitespace(F.get(F.split(name, ",", 2), 1))


def local_area(name: Column | str) -> Column:
    """Return the second comma-separated field ("a, b, c" gives "b"), or null if there is no comma."""
    return trim_whitespace(F.get(F.split(name, ",", 3), 1))
