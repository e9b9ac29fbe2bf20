"""Keyed diff: pairing by occurrence, findings and their laws, against a brute-force pairing."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.operators import diff as D

SPEC = D.DiffSpec(keys=("k",), compared=("v",), expected_order=("_src_file", "_src_row"),
                  actual_order=("id",), expected_carry=("_src_file", "_src_row"), actual_carry=("id",))
E_SCHEMA = "_src_file string, _src_row long, k string, v long"
A_SCHEMA = "id long, k string, v long"


def brute(expected, actual):
    """Pair the n-th expected row of a key with its n-th actual row."""
    by_e, by_a = defaultdict(list), defaultdict(list)
    for r in sorted(expected, key=lambda r: (r[0], r[1])):
        by_e[r[2]].append(r)
    for r in sorted(actual):
        by_a[r[1]].append(r)
    out = {"matched": 0, "missing": 0, "orphans": 0, "dups": 0, "mismatches": 0}
    for k in set(by_e) | set(by_a):
        e, a = by_e.get(k, []), by_a.get(k, [])
        for x, y in zip(e, a):
            out["matched" if x[3] == y[2] else "mismatches"] += 1
        out["missing"] += max(len(e) - len(a), 0)
        out["orphans"] += max(len(a) - len(e), 0)
        out["dups"] += int(len(a) > len(e) > 0)
    return out


def run(spark, expected, actual):
    e = spark.createDataFrame(expected, E_SCHEMA)
    a = spark.createDataFrame(actual, A_SCHEMA)
    paired = D.pair_rows(e, a, SPEC)
    counts = D.key_counts(e.select("k"), a.select("k"), ["k"])
    return D.summary(paired, counts, SPEC).first().asDict(), paired, counts


CASES = [
    # (expected rows, actual rows) -> matched, missing, orphans, duplicate keys, mismatches
    ([("f", 1, "K", 1)], [(1, "K", 1)], (1, 0, 0, 0, 0)),
    ([("f", 1, "K", 1)], [(1, "K", 2)], (0, 0, 0, 0, 1)),
    ([("f", 1, "K", 1)], [], (0, 1, 0, 0, 0)),
    ([("f", 1, "K", 1), ("f", 2, "K", 5)], [(1, "K", 1)], (1, 1, 0, 0, 0)),
    ([("f", 1, "K", 1)], [(1, "K", 1), (2, "K", 1)], (1, 0, 1, 1, 0)),
    ([], [(1, "K", 1), (2, "K", 1)], (0, 0, 2, 0, 0)),
    ([("f", 1, None, 1), ("f", 2, None, 2)], [(1, None, 1), (2, None, 3)], (1, 0, 0, 0, 1)),
]


@pytest.mark.parametrize("expected,actual,want", CASES)
def test_worked_cases(spark, expected, actual, want):
    s, _, _ = run(spark, expected, actual)
    assert (s["matched"], s["missing"], s["orphans"], s["duplicate_keys"], s["mismatches"]) == want


def test_findings_and_rendering(spark):
    expected = [("f", 1, "A", 1), ("f", 2, "A", 2), ("g", 1, "B", None)]
    actual = [(10, "A", 1), (11, "B", 7), (12, "C", 1)]
    _, paired, counts = run(spark, expected, actual)
    schema = spark.createDataFrame([], A_SCHEMA).schema
    mm = [tuple(r) for r in D.mismatches(paired, SPEC, schema).collect()]
    assert mm == [("g", 1, 11, "k=B", "v", "(null)", "7")]
    assert [tuple(r) for r in D.missing_rows(paired, SPEC, schema).collect()] == [("f", 2, "k=A")]
    assert [tuple(r) for r in D.orphan_rows(paired, SPEC, schema).collect()] == [(12, "k=C")]
    laws = counts.collect()
    assert all(r.pairs + r.missing == r.expected_count and r.pairs + r.orphans == r.actual_count for r in laws)


rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2)), max_size=12)


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_against_brute_force(spark, exp, act):
    expected = [("f", i, k, v) for i, (k, v) in enumerate(exp)]
    actual = [(i, k, v) for i, (k, v) in enumerate(act)]
    s, _, _ = run(spark, expected, actual)
    b = brute(expected, actual)
    assert (s["matched"], s["missing"], s["orphans"], s["duplicate_keys"], s["mismatches"]) == (
        b["matched"], b["missing"], b["orphans"], b["dups"], b["mismatches"])


def test_one_shuffle_numbers_and_pairs(spark):
    _, paired, _ = run(spark, [("f", 1, "A", 1)], [(1, "A", 1)])
    plan = paired._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_hot_keys_pair_like_others(spark, monkeypatch):
    expected = [("f", i, k, i % 3) for i, k in enumerate(["a", None, "b", "a", None, "a"])]
    actual = [(i, k, i % 2) for i, k in enumerate([None, "a", "a", "c", None, None])]
    plain = sorted(map(str, run(spark, expected, actual)[1].collect()))
    monkeypatch.setattr(D, "hot_keys", lambda *_, **__: [("a",), (None,)])
    assert sorted(map(str, run(spark, expected, actual)[1].collect())) == plain


def test_repeated_loads_equal_the_duplicate_keys(spark):
    expected = [("f", 1, "a", 1), ("f", 2, "b", 1), ("f", 3, None, 1)]
    actual = [(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "c", 1), (5, "c", 1), (6, None, 1), (7, None, 1)]
    _, paired, counts = run(spark, expected, actual)
    columns = ["k", "expected_count", "actual_count"]
    got = {tuple(r) for r in D.repeated_loads(paired, ["k"]).select(columns).collect()}
    assert got == {tuple(r) for r in counts.where("is_duplicate").select(columns).collect()} == {("a", 1, 2), (None, 1, 2)}


def test_mismatch_counts_equal_listed_mismatches(spark):
    expected = [("f", 1, "x", 1), ("f", 2, "x", None), ("f", 3, None, 5), ("f", 4, "y", 7), ("f", 5, "z", 8)]
    actual = [(1, "x", 2), (2, "x", 4), (3, None, 5), (4, "y", None)]
    _, paired, _ = run(spark, expected, actual)
    listed = D.mismatches(paired, SPEC, spark.createDataFrame(actual, A_SCHEMA).schema).count()
    assert [tuple(r) for r in D.mismatch_counts(paired, SPEC).collect()] == [("v", listed)] == [("v", 3)]


def test_validation_stores_paired_rows_by_column(spark):
    from tidemark.operators.mapping import apply_mapping
    from tidemark.operators.validate import validate
    from tidemark.plans.spec import Direct, Mapping, TargetColumn, TargetContract

    text = spark.createDataFrame([("f", 1, "x", "1"), ("f", 2, "y", "2")], "_src_file string, _src_row long, k string, v string")
    actual = spark.createDataFrame([(1, "x", 1), (2, "y", 3)], A_SCHEMA)
    schema = actual.schema
    contract = TargetContract("t", tuple(TargetColumn(f.name, f.dataType, generated=f.name == "id") for f in schema))
    spec = Mapping("s_to_t", "s", "t", (Direct("k", "k"), Direct("v", "v")), key=("k",))
    verdict = validate(apply_mapping(text, spec, contract), actual, spec, contract, ["v"])
    assert verdict.paired.inputFiles()
    assert {r["column_name"]: r["mismatch_count"] for r in verdict.coverage.collect()} == {"id": 0, "k": 0, "v": 1}
