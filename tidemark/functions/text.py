"""Text cleaning shared by every typing rule.

Staged extracts hold text exactly as delivered. Before any rule reads a value
it is stripped of outer white space (Unicode white space, which includes tabs,
line breaks and no-break spaces, plus the information separators U+001C to
U+001F) and an empty result becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's (?U)\s) plus the separators U+001C..U+001F.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_SPACES = "".join(map(chr, [
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_SPACE_RUN = r"(?U)" + _SPACE_CLASS + r"+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: Column | str) -> Column:
    """Remove outer white space and separators; keep inner text, case and accents."""
    text = _col(c).cast("string")
    # Comparing with every kind of white space is slow, and most text begins and ends with a printed ASCII character.
    bare = F.ascii(text).between(33, 126) & F.ascii(F.substring(text, -1, 1)).between(33, 126)
    return F.when(bare, text).otherwise(F.btrim(text, F.lit(_SPACES)))


def clean_text(c: Column | str) -> Column:
    """Strip outer white space; NULL or empty after stripping gives NULL."""
    return F.nullif(strip_outer(c), F.lit(""))


def collapse_spaces(c: Column | str) -> Column:
    """Replace each inner run of white space by one space (input already cleaned)."""
    return F.regexp_replace(_col(c), _SPACE_RUN, " ")


def match_key(c: Column | str) -> Column:
    """Case-insensitive matching key used by lookups: cleaned, lower-cased."""
    return F.lower(clean_text(c))


def code_key(c: Column | str) -> Column:
    """Code key used by value maps: cleaned, upper-cased."""
    return F.upper(clean_text(c))


def is_blank(c: Column | str) -> Column:
    return clean_text(c).isNull()


# The same outer white space, as a regular expression for SQL engines whose
# \s is ASCII only (used by reference SQL that states what queries return).
SQL_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def sql_clean(expr: str) -> str:
    """SQL text (DuckDB dialect) that cleans ``expr`` like :func:`clean_text`."""
    return f"nullif(regexp_replace({expr}, '^{SQL_SPACE_CLASS}+|{SQL_SPACE_CLASS}+$', '', 'g'), '')"
