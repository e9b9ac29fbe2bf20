"""Typing of staged text, the way the migration casts each target column.

Every function takes a text column (raw staged text is fine; it is cleaned
first) and returns a :class:`Typed` pair: the typed value and a boolean that is
true when the text was present but could not be typed. NULL or blank text
gives a NULL value and no failure. All work is done with built-in expressions,
so ANSI mode never aborts a job on bad data: only ``try_*`` forms are used and
every pattern is guarded by an anchored regular expression first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import clean_text, collapse_spaces


class Typed(NamedTuple):
    value: Column
    failed: Column


# A decimal numeral: optional sign, digits with optional fraction (or a
# leading point), optional exponent.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_UNDERSCORE_BETWEEN_DIGITS = r"(?<=[0-9])_(?=[0-9])"
# Numbers whose size is beyond this power of ten are decided without asking the cast to expand them.
_MAX_EXPONENT = 400

TRUE_TOKENS = ("true", "t", "yes", "y", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "0")

# Accepted date layouts, tried in this order; day-first before month-first:
#   yyyy-M-d, d/M/yyyy, M/d/yyyy, d-M-yyyy, yyyy/M/d, d MMM yyyy, d MMMM yyyy
# Years have exactly four digits, other numeric fields one or two. The shapes
# below select the layouts that can apply; the first giving a real date wins.
DATE_NAMED_SHAPE = r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}$"
DATE_NAMED_PATTERNS = ("d MMM yyyy", "d MMMM yyyy")

# Accepted timestamp layouts, in order: yyyy-M-d H:m:s, yyyy-M-d'T'H:m:s,
# yyyy-M-d H:m, yyyy-M-d (midnight). Their shapes never overlap, so one
# anchored expression accepts exactly their union.
TIMESTAMP_SHAPE = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    r"( [0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2})?|T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$"
)
_PLAIN_INTEGER = r"^[+-]?[0-9]{1,18}$"
_NO_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _failed(clean: Column, value: Column) -> Column:
    return clean.isNotNull() & value.isNull()


def _without_underscores(t: Column) -> Column:
    return F.when(F.contains(t, F.lit("_")), F.regexp_replace(t, _UNDERSCORE_BETWEEN_DIGITS, "")).otherwise(t)


def _exponent_parts(n: Column) -> tuple[Column, Column, Column]:
    """For a numeral with an exponent: (mantissa digits, fraction digit count, exponent)."""
    int_digits = F.regexp_extract(n, r"^[+-]?([0-9]*)", 1)
    frac_digits = F.regexp_extract(n, r"^[+-]?[0-9]*\.([0-9]*)", 1)
    # No exponent is 0; one too long for a BIGINT stays NULL and is decided separately.
    exp_text = F.regexp_extract(n, r"[eE]([+-]?[0-9]+)$", 1)
    exponent = F.when(exp_text == "", F.lit(0).cast("bigint")).otherwise(exp_text.try_cast(T.LongType()))
    return F.concat(int_digits, frac_digits), F.length(frac_digits), exponent


def _is_zero(digits: Column) -> Column:
    return F.regexp_like(digits, F.lit(r"^0*$"))


def _bounded(n: Column, digits: Column, frac_len: Column, exponent: Column) -> Column:
    """A numeral whose exponent is within bounds, written anew if only its size is; else NULL."""
    significant = F.regexp_replace(digits, "^0+", "")
    size = F.length(significant) - frac_len + exponent
    anew = F.concat(F.regexp_extract(n, "^-?", 0), F.lit("."), F.regexp_replace(significant, "0+$", ""), F.lit("e"), size.cast("string"))
    return F.when(F.abs(exponent) <= F.lit(_MAX_EXPONENT), n).when(F.abs(size) <= F.lit(_MAX_EXPONENT), anew)


def whole_number_from_clean(t: Column, dtype: T.DataType = T.LongType(), n: Column | None = None) -> Typed:
    """Whole-number typing of cleaned text ``t`` (``n``: ``t`` without digit underscores)."""
    n = _without_underscores(t) if n is None else n
    digits, frac_len, exponent = _exponent_parts(n)
    trailing_zeros = F.length(digits) - F.length(F.regexp_replace(digits, "0+$", ""))
    scale_left = F.coalesce(exponent, F.lit(0)) - frac_len + trailing_zeros
    general = (
        F.when(_is_zero(digits), F.lit(0).cast(dtype))
        .when(
            exponent.isNotNull() & (scale_left >= 0),
            _bounded(n, digits, frac_len, exponent).try_cast(T.DecimalType(38, 0)).try_cast(dtype),
        )
    )
    value = (
        F.when(F.regexp_like(n, F.lit(_PLAIN_INTEGER)), n.try_cast(dtype))
        .when(F.regexp_like(n, F.lit(NUMERAL)), general)
    )
    return Typed(value, _failed(t, value))


def decimal_from_clean(t: Column, precision: int = 38, scale: int = 18, n: Column | None = None) -> Typed:
    """Decimal typing of cleaned text ``t`` (``n``: ``t`` without digit underscores)."""
    dtype = T.DecimalType(precision, scale)
    n = _without_underscores(t) if n is None else n
    # No exponent is expanded that a decimal cannot hold, and a number too small for any scale is zero.
    size = F.abs(n.try_cast(T.DoubleType()))
    with_exponent = F.when(size < F.lit(1e-40), F.lit(0).cast(dtype)).when(size < F.lit(1e40), n.try_cast(dtype))
    value = (
        F.when(F.regexp_like(n, F.lit(_NO_EXPONENT)), n.try_cast(dtype))
        .when(F.regexp_like(n, F.lit(NUMERAL)), with_exponent)
    )
    return Typed(value, _failed(t, value))


def double_from_clean(t: Column, dtype: T.DataType = T.DoubleType(), n: Column | None = None) -> Typed:
    n = _without_underscores(t) if n is None else n
    value = F.when(F.regexp_like(n, F.lit(NUMERAL)), n.try_cast(dtype))
    return Typed(value, _failed(t, value))


def boolean_from_clean(t: Column) -> Typed:
    token = F.lower(t)
    value = (
        F.when(token.isin(*TRUE_TOKENS), F.lit(True))
        .when(token.isin(*FALSE_TOKENS), F.lit(False))
    )
    return Typed(value, _failed(t, value))


# Shapes of numeric dates. They never overlap, and each has one separator.
_YEAR_FIRST = r"^[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}$"
_YEAR_LAST = r"^([0-9]{1,2})(?:-([0-9]{1,2})-|/([0-9]{1,2})/)([0-9]{4})$"


def date_from_normalised(t: Column, c: Column) -> Typed:
    """Date typing from cleaned text ``t`` and its space-collapsed form ``c``."""
    # Text is rewritten to yyyy-M-d and cast, which is much faster than a date pattern.
    day_first = F.regexp_replace(c, _YEAR_LAST, "$4-$2$3-$1").try_cast(T.DateType())
    month_first = F.when(F.contains(c, F.lit("/")), F.regexp_replace(c, _YEAR_LAST, "$4-$1-$3").try_cast(T.DateType()))
    value = (
        F.when(F.startswith(c, F.lit("0000")) | F.endswith(c, F.lit("0000")), F.lit(None))  # there is no year 0
        .when(F.regexp_like(c, F.lit(_YEAR_FIRST)), F.replace(c, F.lit("/"), F.lit("-")).try_cast(T.DateType()))
        .when(F.regexp_like(c, F.lit(_YEAR_LAST)), F.coalesce(day_first, month_first))
        .when(F.regexp_like(c, F.lit(DATE_NAMED_SHAPE)), F.coalesce(*[F.try_to_date(c, p) for p in DATE_NAMED_PATTERNS]))
    )
    return Typed(value, _failed(t, value))


def date_from_clean(t: Column) -> Typed:
    """Date typing of text that is already cleaned (see :func:`to_date`)."""
    return date_from_normalised(t, collapse_spaces(t))


def timestamp_from_normalised(t: Column, c: Column) -> Typed:
    """Timestamp typing from cleaned text ``t`` and its space-collapsed form ``c``."""
    parts = F.regexp_extract_all(c, F.lit(r"([0-9]+)"), 1)
    nums = [F.coalesce(F.get(parts, i).try_cast(T.IntegerType()), F.lit(0)) for i in range(6)]
    year, month, day, hour, minute, second = nums
    in_range = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    value = F.when(
        F.regexp_like(c, F.lit(TIMESTAMP_SHAPE)),
        F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast(T.DecimalType(8, 6)))),
    )
    return Typed(value, _failed(t, value))


def timestamp_from_clean(t: Column) -> Typed:
    """Timestamp typing of text that is already cleaned (see :func:`to_timestamp_ntz`)."""
    return timestamp_from_normalised(t, collapse_spaces(t))


def to_whole_number(c: Column | str, dtype: T.DataType = T.LongType()) -> Typed:
    """Type text as a whole number: ``1500.0``, ``1.5e3``, ``+1500`` and ``1_500`` give 1500.

    The exact value must have no fractional part and fit the integer type;
    ``12.5``, ``1,500``, ``(1500)``, ``NaN`` and other text fail.
    """
    return whole_number_from_clean(clean_text(c), dtype)


def to_decimal(c: Column | str, precision: int = 38, scale: int = 18) -> Typed:
    """Type text as DECIMAL(precision, scale), rounding half away from zero.

    A value whose rounded form needs more integer digits than the type allows
    fails, as do NaN, infinities, separators, parentheses and currency signs.
    """
    return decimal_from_clean(clean_text(c), precision, scale)


def to_double(c: Column | str, dtype: T.DataType = T.DoubleType()) -> Typed:
    return double_from_clean(clean_text(c), dtype)


def to_boolean(c: Column | str) -> Typed:
    """true, t, yes, y, 1 and false, f, no, n, 0 in any case; other text fails."""
    return boolean_from_clean(clean_text(c))


def to_date(c: Column | str) -> Typed:
    """Type text as a date with the ordered layouts; the first real date wins."""
    return date_from_clean(clean_text(c))


def to_timestamp_ntz(c: Column | str) -> Typed:
    """Type text as a timestamp without zone, whole seconds, with four layouts."""
    return timestamp_from_clean(clean_text(c))


def to_text(c: Column | str) -> Typed:
    """Text targets take the cleaned text; they never fail to type."""
    return Typed(clean_text(c), F.lit(False))


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TEMPORAL = (T.DateType, T.TimestampNTZType, T.TimestampType)


def normalise(t: Column, dtype: T.DataType) -> Column:
    """The form of cleaned text that parsing reads: digits' underscores removed for
    numbers, inner white space collapsed for dates and timestamps, else the text."""
    if isinstance(dtype, (*_INTEGRAL, T.DecimalType, T.FloatType, T.DoubleType)):
        return _without_underscores(t)
    if isinstance(dtype, _TEMPORAL):
        return collapse_spaces(t)
    return t


def typed_from_normalised(t: Column, n: Column, dtype: T.DataType) -> Typed:
    """Type cleaned text ``t`` whose normalised form is ``n`` (see :func:`normalise`).

    Computing ``t`` and ``n`` in an earlier projection keeps the parsing
    expressions small, so whole-stage code generation stays within its limits.
    """
    if isinstance(dtype, _INTEGRAL):
        return whole_number_from_clean(t, dtype, n)
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:  # counts: a fraction is an error, not rounded
        whole = whole_number_from_clean(t, T.LongType(), n)
        return Typed(whole.value.cast(dtype), whole.failed)
    if isinstance(dtype, T.DecimalType):
        return decimal_from_clean(t, dtype.precision, dtype.scale, n)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return double_from_clean(t, dtype, n)
    if isinstance(dtype, T.BooleanType):
        return boolean_from_clean(t)
    if isinstance(dtype, T.DateType):
        return date_from_normalised(t, n)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        typed = timestamp_from_normalised(t, n)
        if isinstance(dtype, T.TimestampType):
            return Typed(typed.value.cast(dtype), typed.failed)
        return typed
    return Typed(t, F.lit(False))


def typed_clean(t: Column, dtype: T.DataType) -> Typed:
    """Dispatch on the target type for text that is already cleaned."""
    return typed_from_normalised(t, normalise(t, dtype), dtype)


def typed_text(c: Column | str, dtype: T.DataType) -> Typed:
    """Dispatch on the target type; raw text is cleaned first."""
    return typed_clean(clean_text(c), dtype)
