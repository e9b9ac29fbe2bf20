"""Mapping rules, first-error reporting and the spec guard."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tidemark.operators.mapping import MappingSpecError, apply_mapping, check_mapping
from tidemark.plans.spec import (
    Constant, Direct, Expression, Lookup, Mapping, Null, TargetColumn, TargetContract, ValueMap,
)

CONTRACT = TargetContract("t", (
    TargetColumn("id", T.LongType(), generated=True),
    TargetColumn("name", T.StringType(), 8),
    TargetColumn("kind", T.StringType(), 1),
    TargetColumn("owner_id", T.LongType()),
    TargetColumn("amount", T.DecimalType(10, 2)),
    TargetColumn("day", T.DateType()),
    TargetColumn("code", T.StringType(), 6),
    TargetColumn("note", T.StringType()),
    TargetColumn("source", T.StringType()),
))

SPEC = Mapping("m", "s", "t", (
    Direct("name", "name"),
    ValueMap("kind", "kind", (("alpha", "A"), ("BETA", "B"), ("gamma", None))),
    Lookup("owner_id", "owner", "owners", "owner_name", "owner_id"),
    Direct("amount", "amount"),
    Direct("day", "day"),
    Expression("code", "C-{ref}"),
    Null("note"),
    Constant("source", "feed"),
), key=("name",))


@pytest.fixture(scope="module")
def mapped(spark):
    # Invented staged rows; several are broken on purpose.
    stage = spark.createDataFrame([
        ("f", 1, " Ann ", "alpha", "ACME ", "1.005", "2025-01-05", "1"),
        ("f", 2, "Bob", "Beta", "nobody", "x", "bad", "2"),
        ("f", 3, "Cy", "delta", "acme", "2", "2025-01-05", "3"),
        ("f", 4, "Dee", None, "  ", "", None, None),
        ("f", 5, "Eve-long-name", "GAMMA", "Acme", "3", "5 Jan 2025", "1234"),
        ("f", 6, "Fay", "alpha", "dup", "4", "2025-01-05", "5"),
    ], "_src_file string, _src_row long, name string, kind string, owner string, amount string, day string, ref string")
    owners = spark.createDataFrame(
        [("ACME", 7), ("acme ", 9), (None, 99), ("dup", 3), ("DUP", None)], "owner_name string, owner_id long"
    )
    return {r["_src_row"]: r for r in apply_mapping(stage, SPEC, CONTRACT, {"owners": owners}).collect()}


def test_clean_row_is_typed(mapped):
    r = mapped[1]
    assert (r.name, r.kind, r.owner_id, r.amount, r.day, r.code, r.note, r.source) == (
        "Ann", "A", 9, Decimal("1.01"), dt.date(2025, 1, 5), "C-1", None, "feed")
    assert r.error_kind is None


def test_first_error_in_rule_order(mapped):
    r = mapped[2]
    assert (r.error_column, r.error_kind, r.error_value) == ("owner_id", "lookup_miss", "nobody")
    assert r.name is None and r.kind is None


def test_unmapped_code(mapped):
    assert (mapped[3].error_column, mapped[3].error_kind, mapped[3].error_value) == ("kind", "unmapped", "delta")


def test_blank_inputs_give_null_without_error(mapped):
    r = mapped[4]
    assert r.error_kind is None
    assert (r.kind, r.owner_id, r.amount, r.day, r.code) == (None, None, None, None, "C-")


def test_constraints_come_after_rule_errors(mapped):
    r = mapped[5]
    assert (r.error_column, r.error_kind) == ("name", "constraint")


def test_lookup_hit_with_null_value_succeeds(mapped):
    r = mapped[6]
    assert r.error_kind is None and r.owner_id == 3  # greatest of (3, NULL)


def test_mapped_value_null_is_a_hit(spark):
    stage = spark.createDataFrame([("f", 1, "gamma")], "_src_file string, _src_row long, kind string")
    spec = Mapping("m", "s", "t", (ValueMap("kind", "kind", (("gamma", None),)),))
    r = apply_mapping(stage, spec, CONTRACT).first()
    assert r.kind is None and r.error_kind is None


def test_spec_guard_lists_every_problem():
    spec = Mapping("bad", "s", "t", (
        Direct("name", None),
        Direct("nope", "name"),
        Direct("id", "name"),
        Lookup("owner_id", "missing_col", "owners", "owner_key", "owner_id"),
        Expression("code", "{ref}-{other}"),
    ))
    problems = {(p.target_column, p.problem) for p in check_mapping(
        spec, ["name", "ref"], CONTRACT, {"owners": ["owner_name", "owner_id"]})}
    assert problems == {
        ("name", "source_column_unset"), ("nope", "unknown_target_column"), ("id", "unknown_target_column"),
        ("owner_id", "unknown_source_column"), ("owner_id", "unknown_lookup_column"),
        ("code", "unknown_template_token"),
    }


def test_apply_refuses_a_bad_spec(spark):
    stage = spark.createDataFrame([("f", 1, "x")], "_src_file string, _src_row long, name string")
    with pytest.raises(MappingSpecError):
        apply_mapping(stage, Mapping("bad", "s", "t", (Direct("name", "absent"),)), CONTRACT)


def test_specs_round_trip_through_json():
    from tidemark.plans import registry

    for spec in (*registry.CHAIN, SPEC, registry.DIVIDEND_EVENTS):
        assert Mapping.from_json(spec.to_json()) == spec


def test_each_value_is_typed_once(spark):
    contract = TargetContract("t", (TargetColumn("a", T.DateType()), TargetColumn("b", T.DateType())))
    stage = spark.createDataFrame([("x", 1, "1 May 2020", "2 June 2021")], "_src_file string, _src_row long, a string, b string")
    spec = Mapping("m", "s", "t", (Direct("a", "a"), Direct("b", "b")))
    plan = apply_mapping(stage, spec, contract)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("d MMMM yyyy") == 2
