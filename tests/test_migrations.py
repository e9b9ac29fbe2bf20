"""Versions of a target, what a unique column refuses, merges, and migrations that validate what they loaded.

All companies, holders and transactions here are made up.
"""

import random

from pyspark.sql import types as T

from tidemark.jobs import loading, migrations, reconcile
from tidemark.jobs.loading import merge_rows, newest_versions
from tidemark.operators.load import refused_rows
from tidemark.operators.store import TargetTable, write_new_text
from tidemark.plans import registry as reg
from tidemark.plans.spec import TargetColumn, TargetContract
from tidemark.session import new_workspace, table_store

CONTRACT = TargetContract("t", (TargetColumn("id", T.LongType(), generated=True), TargetColumn("name", T.StringType())))


def test_versions_of_a_target(spark):
    frame = lambda *rows: spark.createDataFrame(list(rows), "id long, name string")
    ids = lambda df: sorted(r.id for r in df.collect())
    target = TargetTable(spark, new_workspace(spark, "test-versions"), CONTRACT, frame((1, "base")))
    target.commit(frame((2, "b")), "first")
    target.commit(frame((9, "again")), "first")  # a replayed run writes nothing
    assert ids(target.read()) == [1, 2]
    target.replace(target.read().where("id > 1").unionByName(frame((3, "c"))), "merge")
    target.commit(frame((4, "d")), "last")
    assert ids(target.read()) == [2, 3, 4] and ids(target.read(1)) == [1, 2] and target.committed_runs() == ["merge", "last"]
    assert target.has("first") and ids(target.read_runs(["last"])) == [4]
    # A version whose writer was stopped half way does not count.
    assert write_new_text(spark, f"{target.root}/versions/000000000004.json", '{"folders": [')
    assert ids(target.read()) == [2, 3, 4]
    target.commit(frame((5, "e")), "after")
    assert ids(target.read()) == [2, 3, 4, 5] and target.versions() == [1, 2, 3, 4, 5]


def test_rows_that_a_unique_column_refuses(spark):
    rng = random.Random(2)
    rows = [(rng.choice("ab"), rng.randint(1, 30), rng.choice(["x", "X", "y", "z", "v", None])) for _ in range(120)]
    held = [(7, "y"), (5, "y"), (3, None), (2, "v")]
    got = refused_rows(spark.createDataFrame(rows, "_src_file string, _src_row long, name string"),
                       spark.createDataFrame(held, "id long, name string"), "name", "id").collect()
    expected, seen = [], set()
    for file, row, name in sorted(rows, key=lambda r: r[:2]):
        ids = [i for i, n in held if n == name]
        if name is None:
            expected.append((file, row, name, "not_null", None))
        elif ids:
            expected.append((file, row, name, "in_target", min(ids)))
        elif name in seen:
            expected.append((file, row, name, "in_batch", None))
        seen.add(name)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_merged_ledger(spark):
    stage = spark.createDataFrame([("a", 1, " k1 ", "old"), ("b", 1, "k1", "new"), ("b", 1, "k1", "new"), ("b", 2, "k3", "z"), ("a", 2, " ", "lost")],
                                  "_src_file string, _src_row long, key string, name string")
    newest = newest_versions(stage, "key")
    assert sorted((r.key, r.name) for r in newest.collect()) == [("k1", "new"), ("k3", "z")]
    ledger = spark.createDataFrame([(4, "k1", "a"), (2, "k1", "b"), (7, "k2", "c"), (8, None, "d")], "id long, key string, name string")
    merged = merge_rows(ledger, newest, "key", "id")
    want = [(2, "k1", "new"), (7, "k2", "c"), (8, None, "d"), (9, "k3", "z")]
    assert sorted(map(tuple, merged.collect())) == want
    assert sorted(map(tuple, merge_rows(merged, newest, "key", "id").collect())) == want


def made_up_tables(spark, files):
    folder = new_workspace(spark, "test-tables")
    lines = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    tables = {
        "landing_lines": spark.createDataFrame(lines, "file_name string, line_no long, line string"),
        "ref_currency": spark.createDataFrame([("AUD", 3)], "currency_code string, currency_id int"),
        "ref_country": spark.createDataFrame([("AU", 1)], "country_code string, country_id int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_landed_files_to_validated_targets(spark):
    companies = "Company_name,Currency,Ticker,Exchange,ISIN,Shares Outstanding,Status,Listing_Date"
    folder = made_up_tables(spark, {
        "COMPANY_STATIC_A.csv": f'{companies}\nAcme 5" pipes,AUD,ACM,ASX,ZX1,100,Active,2020-01-01\nB,AUD,B,ASX,ZX2,5,Active,2020-01-02\nragged',
        "CORPORATE_ACTIONS_A.csv": "Action ID,Type,Ex Date,Record Date,Payment Date,Effective Date,DRP Price,$ per unit,stock split ratio\n"
                                   "1,DIVIDEND,2020-01-01,,,,,0.5,\n2,DIVIDEND,never,,,,,0.5,",
    })
    rows = [tuple(r) for r in migrations.migrate_landed_files(spark, folder).orderBy("step").collect()]
    assert rows == [
        (1, "companies_to_prod", 1, 2, 1, 0, "PASS", 2, 0, "PASS"),
        (2, "holders_to_prod", 0, 0, 0, 0, "PASS", 0, 0, "PASS"),
        (3, "corporate_actions_to_prod", 1, 2, 0, 1, "FAIL", 0, 1, "FAIL"),
    ]
    assert reconcile.read_validation_log(spark, table_store(spark, folder)).count() == 3


def test_a_double_load_validates_as_duplicates(spark):
    columns = [*sorted(reg.COMPANIES_TO_PROD.source_columns_read())]
    values = {"isin": "ZX1", "company_name": "Acme", "currency": "AUD", "status": "Active", "shares_outstanding": "5"}
    stage = spark.createDataFrame([("a", 1, *[values.get(c) for c in columns])], "_src_file string, _src_row long, " + ", ".join(f"{c} string" for c in columns))
    targets = migrations.NewTargets(spark, made_up_tables(spark, {"x": ""}), "test-double-load")
    result, summary = targets.load(stage, reg.COMPANIES_TO_PROD)
    assert (result.status, summary.first().status) == ("PASS", "PASS")
    _, summary = targets.load(stage, reg.COMPANIES_TO_PROD)
    found = summary.first()
    assert (found.status, found.matched, found.orphans, found.duplicate_keys) == ("FAIL", 1, 1, 1)


def made_up_ledger(spark):
    """Two versions of one transaction that the ledger holds twice, and a new one; their company and holder."""
    folder = new_workspace(spark, "test-ledger")
    row = lambda name, *given: spark.createDataFrame(
        [tuple(r.get(c) for c in reg.CONTRACTS[name].schema().names) for r in given], reg.CONTRACTS[name].schema())
    staged = [("T1", "5", "a", 1), ("T1", "7", "b", 1), ("T2", "9", "b", 2)]
    tables = {
        "company_target": row("company_target", {"company_id": 1, "isin": "ZX1"}),
        "holder_target": row("holder_target", {"shareholder_id": 1, "shareholder_name": "Ann Lee"}),
        "txn_target": row("txn_target", *({"transaction_id": i, "source_transaction_id": "T1"} for i in (3, 4))),
        "txn_stage": spark.createDataFrame(
            [(t, "ZX1", "Ann Lee", "ALLOT", units, "2020-01-01", "made up", file, n) for t, units, file, n in staged],
            "txn_id string, issuer string, holder string, type string, units string, date string, description string,"
            " _src_file string, _src_row long"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refused_transactions_are_mapped_once(spark):
    refused = loading.unique_source_id_check(spark, made_up_ledger(spark))
    assert not [f for f in refused.inputFiles() if "txn_stage" in f]
    assert sorted((r._src_file, r.reason, r.existing_id) for r in refused.collect()) == [("a", "in_target", 3), ("b", "in_target", 3)]


def test_preview_compares_the_ledger_once(spark):
    preview = reconcile.capped_mismatch_preview(spark, made_up_ledger(spark))
    assert preview.inputFiles() == [] and {r.transaction_id for r in preview.collect()} == {3, 4}


def test_newest_transactions_replace_double_loads(spark):
    merged = loading.merge_transaction_extracts(spark, made_up_ledger(spark))
    assert sorted((r.transaction_id, r.source_transaction_id, int(r.units)) for r in merged.collect()) == [(3, "T1", 7), (5, "T2", 9)]
