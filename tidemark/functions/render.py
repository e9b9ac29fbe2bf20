"""Canonical report text for values and business keys.

Findings and evidence quote values the same way everywhere: NULL is
``(null)``, decimals lose trailing fractional zeros and a bare point, dates
are ``yyyy-MM-dd``, timestamps ``yyyy-MM-dd HH:mm:ss``, text is unchanged.
Keys render as ``column=value`` pairs joined by `` | ``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "(null)"
KEY_SEPARATOR = " | "


def render_decimal(c: Column) -> Column:
    text = c.cast("string")
    no_zeros = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


def render_value(c: Column, dtype: T.DataType) -> Column:
    """Render a typed column as report text, ``(null)`` for NULL."""
    if isinstance(dtype, T.DecimalType):
        text = render_decimal(c)
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = render_decimal(c.cast(T.DecimalType(38, 10)))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("true")).when(~c, F.lit("false"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def render_key(columns: Sequence[tuple[str, Column, T.DataType]]) -> Column:
    """``name=value`` pairs joined by `` | `` for (name, column, type) triples."""
    parts = [F.concat(F.lit(f"{name}="), render_value(c, dtype)) for name, c, dtype in columns]
    return F.concat_ws(KEY_SEPARATOR, *parts)
