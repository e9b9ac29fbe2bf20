"""Control totals and declared invariants."""

from decimal import Decimal

from tidemark.operators.totals import Invariant, Measure, control_totals, evaluate_invariants


def test_control_totals(spark):
    e = spark.createDataFrame([(1, "1.5"), (2, None)], "k int, u string").selectExpr("k", "cast(u as decimal(20,4)) u")
    a = spark.createDataFrame([(1, "1.5")], "k int, u string").selectExpr("k", "cast(u as decimal(20,4)) u")
    rows = {r.check_name: r for r in control_totals(e, a, ["u"]).collect()}
    assert (rows["row_count"].variance, rows["row_count"].passed) == (Decimal("1.0000"), False)
    assert (rows["sum_u"].variance, rows["sum_u"].passed) == (Decimal("0.0000"), True)
    empty = control_totals(e.limit(0), a.limit(0), ["u"]).collect()
    assert all(r.passed and r.expected_value == 0 for r in empty)


def test_invariants(spark):
    one = spark.createDataFrame([(5,)], "v int")
    two = spark.createDataFrame([(2,), (3,)], "v int")
    none = spark.createDataFrame([], "v int")
    checks = [
        Invariant("sum_vs_value", Measure("two", "SUM", "v"), Measure("one", "VALUE", "v")),
        Invariant("value_of_many", Measure("two", "VALUE", "v"), Measure("one", "SUM", "v")),
        Invariant("count_within", Measure("two", "COUNT"), Measure("one", "COUNT"), Decimal(1)),
        Invariant("empty_sum", Measure("none", "SUM", "v"), Measure("none", "COUNT")),
    ]
    rows = {r.check_label: r for r in evaluate_invariants(checks, {"one": one, "two": two, "none": none}).collect()}
    assert rows["sum_vs_value"].passed and rows["sum_vs_value"].variance == 0
    assert rows["value_of_many"].left_value is None and not rows["value_of_many"].passed
    assert rows["count_within"].passed  # |2 - 1| <= 1, inclusive
    assert rows["empty_sum"].variance is None and not rows["empty_sum"].passed
