"""All-or-nothing loads, surrogate ids and the run log."""

import uuid

from pyspark.sql import types as T

from tidemark.operators import load as load_module
from tidemark.operators.load import RunLog, load, load_files
from tidemark.operators.store import TargetTable
from tidemark.plans.spec import Direct, Mapping, TargetColumn, TargetContract
from tidemark.session import new_workspace

CONTRACT = TargetContract("t", (
    TargetColumn("id", T.LongType(), generated=True),
    TargetColumn("name", T.StringType(), 5),
    TargetColumn("qty", T.LongType()),
))
SPEC = Mapping("names_to_t", "s", "t", (Direct("name", "name"), Direct("qty", "qty")))
SCHEMA = "_src_file string, _src_row long, name string, qty string"


def test_failed_run_writes_nothing_and_passing_run_appends(spark):
    ws = new_workspace(spark, "test-load")
    target = TargetTable(spark, f"{ws}/t", CONTRACT)
    target.seed(spark.createDataFrame([(41, "old", 1)], "id long, name string, qty long"))
    bad = spark.createDataFrame([("b", 2, "x", "1"), ("a", 1, "y", "nope"), ("a", 2, "toolong", "1")], SCHEMA)
    r = load(spark, bad, SPEC, CONTRACT, {}, target, ws)
    assert (r.status, r.exit_code, r.source_rows, r.failed_rows, r.would_load, r.loaded_rows) == ("FAIL", 1, 3, 2, 1, 0)
    assert target.read().count() == 1

    good = spark.createDataFrame([("b", 1, "p", "3"), ("a", 2, "q", "2"), ("a", 1, "r", "1.0")], SCHEMA)
    r = load(spark, good, SPEC, CONTRACT, {}, target, ws)
    assert (r.status, r.loaded_rows) == ("PASS", 3)
    rows = sorted((x.id, x.name) for x in target.read().collect())
    assert rows == [(41, "old"), (42, "r"), (43, "q"), (44, "p")]  # ids follow (_src_file, _src_row)

    load(spark, good, SPEC, CONTRACT, {}, target, ws)  # loading twice appends twice
    assert target.read().count() == 7
    log = RunLog(spark, f"{ws}/load_runs").read().orderBy("run_id").collect()
    assert [(x.run_id, x.status, x.inserted_rows, x.failed_rows) for x in log] == [
        (1, "FAIL", 0, 2), (2, "PASS", 3, 0), (3, "PASS", 3, 0)]
    assert log[0].message.startswith("2 row(s) failed; first at a row 1")


def test_empty_source_passes(spark):
    ws = new_workspace(spark, "test-load")
    target = TargetTable(spark, f"{ws}/t", CONTRACT)
    target.create_empty()
    r = load(spark, spark.createDataFrame([], SCHEMA), SPEC, CONTRACT, {}, target, ws)
    assert (r.status, r.source_rows, r.loaded_rows) == ("PASS", 0, 0)


def test_replayed_run_writes_nothing_twice(spark):
    ws = new_workspace(spark, "test-load")
    target = TargetTable(spark, f"{ws}/t", CONTRACT)
    target.create_empty()
    good = spark.createDataFrame([("a", 1, "p", "3")], SCHEMA)
    key = uuid.uuid4().hex
    load(spark, good, SPEC, CONTRACT, {}, target, ws, run_key=key)
    load(spark, good, SPEC, CONTRACT, {}, target, ws, run_key=key)
    assert target.read().count() == 1
    assert RunLog(spark, f"{ws}/load_runs").read().count() == 1


def test_unique_columns_are_checked_in_batch_and_against_target(spark):
    contract = TargetContract("u", (
        TargetColumn("id", T.LongType(), generated=True),
        TargetColumn("name", T.StringType(), 5, unique=True),
        TargetColumn("qty", T.LongType()),
    ))
    ws = new_workspace(spark, "test-load")
    target = TargetTable(spark, f"{ws}/u", contract)
    target.seed(spark.createDataFrame([(1, "old", 1)], "id long, name string, qty long"))
    batch = spark.createDataFrame(
        [("a", 1, "old", "1"), ("a", 2, "dup", "2"), ("a", 3, "dup", "3"), ("a", 4, "new", "4"), ("a", 5, None, "x")],
        SCHEMA)
    r = load(spark, batch, SPEC, contract, {}, target, ws)
    assert (r.status, r.failed_rows) == ("FAIL", 4)
    rejects = spark.read.parquet(f"{ws}/rejects/{SPEC.name}").select("_src_row", "error_column", "error_kind")
    assert sorted(tuple(x) for x in rejects.collect()) == [
        (1, "name", "constraint"), (2, "name", "constraint"), (3, "name", "constraint"), (5, "qty", "cast")]


def test_mapped_rows_are_stored_by_column(spark):
    ws = new_workspace(spark, "test-load")
    rows = spark.createDataFrame([("a", 1, "x", "1"), ("a", 2, "y", "nope")], SCHEMA)
    result = load(spark, rows, SPEC, CONTRACT, {}, TargetTable(spark, f"{ws}/t", CONTRACT), ws)
    assert result.mapped.inputFiles() and all(f.endswith(".parquet") for f in result.mapped.inputFiles())
    assert result.mapped.where("error_kind is null").count() == 1


def test_replayed_files_are_not_mapped_again(spark, monkeypatch):
    ws = new_workspace(spark, "test-load")
    target = TargetTable(spark, f"{ws}/t", CONTRACT)
    target.create_empty()
    rows = spark.createDataFrame([("a", 1, "x", "1"), ("b", 1, "y", "nope"), ("a", 2, "z", "2")], SCHEMA)
    first = load_files(spark, rows, SPEC, CONTRACT, {}, target, ws, run_key="batch-0")

    def mapped_again(*_, **__):
        raise AssertionError("mapped again")

    monkeypatch.setattr(load_module, "apply_mapping", mapped_again)
    assert load_files(spark, rows, SPEC, CONTRACT, {}, target, ws, run_key="batch-0") == first
    assert [(r.file_name, r.status, r.loaded_rows) for r in first] == [("a", "PASS", 2), ("b", "FAIL", 0)]
    assert sorted(r["name"] for r in target.read().collect()) == ["x", "z"]
