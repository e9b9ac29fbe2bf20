"""Typing of staged text, checked against a plain-Python statement of the rules."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, getcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import casts
from tidemark.functions.text import clean_text

SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() or 0x1C <= c <= 0x1F)


def py_clean(v):
    if v is None:
        return None
    s = v.strip(SPACE)
    return s or None


NUMERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


getcontext().prec = 2000  # some of the numbers have hundreds of digits


def py_number(v):
    s = py_clean(v)
    if s is None:
        return None, False
    s = re.sub(r"(?<=[0-9])_(?=[0-9])", "", s)
    if not NUMERAL.fullmatch(s):
        return None, True
    return Decimal(s), False


def py_whole(v):
    d, bad = py_number(v)
    if d is None:
        return None, bad
    if d != d.to_integral_value() or not (-(2**63) <= int(d) < 2**63):
        return None, True
    return int(d), False


def py_decimal(v, p=20, s=4):
    d, bad = py_number(v)
    if d is None:
        return None, bad
    try:
        q = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, True
    if len(str(abs(q)).split(".")[0].lstrip("0")) > p - s:
        return None, True
    return q, False


DATE_FORMATS = ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d", "%d %b %Y", "%d %B %Y")
DATE_SHAPES = (
    r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", r"[0-9]{1,2} [A-Za-z]{3} [0-9]{4}",
    r"[0-9]{1,2} [A-Za-z]+ [0-9]{4}",
)


def py_date(v):
    s = py_clean(v)
    if s is None:
        return None, False
    s = re.sub(f"[{re.escape(SPACE)}]+", " ", s)
    for fmt, shape in zip(DATE_FORMATS, DATE_SHAPES):
        if not re.fullmatch(shape, s):
            continue
        try:
            return dt.datetime.strptime(s, fmt).date(), False
        except ValueError:
            continue
    return None, True


# Staged values as extracts deliver them, including deliberately malformed ones.
NUMBER_TEXT = [
    "1500", "1500.0", "1.5e3", "1.500000e+03", "+1500", "1_500", " 1500 ", "\t1500\xa0", "12.5", "1,500",
    "(1500)", "NaN", "n/a", "not-a-number", "", "   ", None, "-0", "-7.000000e+01", "0.00005", "-0.00005",
    "12345678901234567", "1234567890123456", "9223372036854775807", "9223372036854775808", "1e-400", "0e999",
    "1500e-2", "1.", ".5", "1__000", "_1", "$0.12", "1e400", "1" + "0" * 500 + "e-500", "-0." + "0" * 450 + "25e452", "1" + "0" * 30 + "e-900", "\x1c42\x1f", "0.000049999",
]

DATE_TEXT = [
    "2025-01-05", "2025-1-5", "03/04/2025", "12/31/2025", "31/12/2025", "5-1-2025", "2025/1/5", "5 Jan 2025",
    "5  jan 2025", "5 JANUARY 2025", "5 Sept 2025", "31/13/2025", "2025-02-30", "2025", "2025-01-05 10:00",
    "0000-01-05", "-2025-01-05", "2025-001-05", "29/02/2024", "29/02/2023", "", None, " 2025-01-05\t",
    "1 May 2025", "05/05/0000",
]


@pytest.fixture(scope="module")
def typed(spark):
    rows = [(i, v, d) for i, (v, d) in enumerate(zip(NUMBER_TEXT, DATE_TEXT + [None] * len(NUMBER_TEXT)))]
    rows += [(1000 + i, None, d) for i, d in enumerate(DATE_TEXT)]
    df = spark.createDataFrame(rows, "id int, num string, d string")
    whole = casts.to_whole_number(F.col("num"))
    dec = casts.to_decimal(F.col("num"), 20, 4)
    date = casts.to_date(F.col("d"))
    out = df.select(
        "id", "num", "d", whole.value.alias("w"), whole.failed.alias("wf"), dec.value.alias("dec"),
        dec.failed.alias("decf"), date.value.alias("date"), date.failed.alias("datef"),
        clean_text("num").alias("clean"),
    )
    return {r["id"]: r for r in out.collect()}


def test_whole_numbers_match_the_rules(typed):
    for r in typed.values():
        expected, failed = py_whole(r["num"])
        assert (r["w"], r["wf"]) == (expected, failed), r["num"]


def test_decimals_round_half_away_from_zero(typed):
    for r in typed.values():
        expected, failed = py_decimal(r["num"])
        assert (r["dec"], r["decf"]) == (expected, failed), r["num"]


def test_dates_try_layouts_in_order(typed):
    for r in typed.values():
        expected, failed = py_date(r["d"])
        assert (r["date"], r["datef"]) == (expected, failed), r["d"]


def test_day_first_before_month_first(typed):
    by_text = {r["d"]: r["date"] for r in typed.values()}
    assert by_text["03/04/2025"] == dt.date(2025, 4, 3)
    assert by_text["12/31/2025"] == dt.date(2025, 12, 31)


def test_clean_text_laws(typed):
    for r in typed.values():
        assert r["clean"] == py_clean(r["num"])
        if r["clean"] is not None:
            assert r["clean"] == r["clean"].strip(SPACE)


def test_timestamps_and_booleans(spark):
    # Invented timestamp and flag texts, some malformed on purpose.
    rows = [
        ("2025-01-05 10:11:12", "Y"), ("2025-1-5T1:2:3", "yes"), ("2025-01-05 10:11", "F"), ("2025-01-05", "0"),
        ("2025-01-05 24:00:00", "maybe"), ("2025-01-05 10:11:12.5", ""), ("05/01/2025 10:11:12", None),
        ("2025-02-30 00:00:00", " TRUE "), ("2025-01-05T10:11", "n"),
    ]
    df = spark.createDataFrame(rows, "t string, b string")
    ts, bo = casts.to_timestamp_ntz(F.col("t")), casts.to_boolean(F.col("b"))
    got = df.select(ts.value.alias("ts"), ts.failed.alias("tf"), bo.value.alias("bo"), bo.failed.alias("bf")).collect()
    assert [(r.ts, r.tf) for r in got] == [
        (dt.datetime(2025, 1, 5, 10, 11, 12), False), (dt.datetime(2025, 1, 5, 1, 2, 3), False),
        (dt.datetime(2025, 1, 5, 10, 11), False), (dt.datetime(2025, 1, 5), False), (None, True), (None, True),
        (None, True), (None, True), (None, True),
    ]
    assert [(r.bo, r.bf) for r in got] == [
        (True, False), (True, False), (False, False), (False, False), (None, True), (None, False), (None, False),
        (True, False), (False, False),
    ]
    assert df.select(ts.value.alias("v")).schema["v"].dataType == T.TimestampNTZType()


def test_counts_are_whole_numbers(spark):
    # Made-up share counts; the column is a decimal without a fraction.
    rows = spark.createDataFrame([("12.5",), ("1,500",), ("1500.0",), ("9223372036854775807",), ("9223372036854775808",), (None,)], "t string")
    typed = casts.typed_text("t", T.DecimalType(20, 0))
    got = [(None if r.v is None else int(r.v), r.f) for r in rows.select(typed.value.alias("v"), typed.failed.alias("f")).collect()]
    assert got == [(None, True), (None, True), (1500, False), (9223372036854775807, False), (None, True), (None, False)]


def test_cleaning_strips_all_unicode_white_space_without_a_regular_expression(spark):
    from tidemark.functions.text import clean_text

    spaces = "".join(map(chr, [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
    rows = spark.createDataFrame([(f"{spaces}a{spaces}b{spaces}",), (spaces,), ("​c",)], "t string").select(clean_text("t").alias("t"))
    assert [r.t for r in rows.collect()] == [f"a{spaces}b", None, "​c"]
    assert "regexp" not in rows._jdf.queryExecution().optimizedPlan().toString()
