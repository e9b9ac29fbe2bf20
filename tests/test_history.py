"""Loads, validations and ingests over the same tables go on from each other."""

import pytest
from pyspark.sql import functions as F

from tidemark.jobs import loading, reconcile
from tidemark.plans import registry as reg
from tidemark.session import Tables, new_workspace, table_store

COMPANY_COLUMNS = ["company_name", "ticker", "exchange", "isin", "currency", "shares_outstanding", "status",
                   "listing_date"]


@pytest.fixture
def company_tables(spark):
    """Makes a folder with made-up companies, one company loaded earlier and one earlier run."""
    def build(shares):
        folder = new_workspace(spark, "test-tables")
        rows = [("a.csv", i, f"Company {i}", f"C{i}", "ASX", f"AU{i}", "aud", s, "Active", "2020-01-0" + str(i))
                for i, s in enumerate(shares, start=1)]
        stage = spark.createDataFrame(rows, "_src_file string, _src_row long, " + ", ".join(
            f"{c} string" for c in COMPANY_COLUMNS))
        loaded = spark.createDataFrame([(7, "Old")], "company_id long, company_name string")
        for column in reg.COMPANY_TARGET.columns[2:]:
            loaded = loaded.withColumn(column.name, F.lit(None).cast(column.dtype))
        tables = {
            "company_stage": stage,
            "ref_currency": spark.createDataFrame([("AUD", 3)], "currency_code string, currency_id int"),
            "company_target": loaded,
            "load_runs": spark.sql("""
                SELECT 40L AS run_id, 'companies_to_prod' AS mapping_name, 1L AS source_rows, 1L AS inserted_rows,
                       0L AS failed_rows, 'PASS' AS status, TIMESTAMP_NTZ '2024-01-01 00:00:00' AS started_at,
                       TIMESTAMP_NTZ '2024-01-01 00:00:01' AS finished_at, CAST(NULL AS STRING) AS message"""),
        }
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return folder
    return build


def test_second_load_appends_again_and_log_goes_on(spark, company_tables):
    folder = company_tables(["100", "1.5e3"])
    for _ in range(2):
        assert loading.load_companies(spark, folder).first()["loaded_rows"] == 2
    tables, store = Tables(spark, folder), table_store(spark, folder)
    target = loading.open_target(spark, tables, store, "company_target")
    rows = target.read().orderBy("company_id").select("company_id", "company_name", "shares_outstanding").collect()
    assert [(r[0], r[1], r[2] and int(r[2])) for r in rows] == [
        (7, "Old", None), (8, "Company 1", 100), (9, "Company 2", 1500), (10, "Company 1", 100),
        (11, "Company 2", 1500)]
    assert len(target.committed_runs()) == 2  # the earlier content is not copied
    log = loading.open_run_log(spark, tables, store).read().orderBy("run_id").collect()
    assert [(r["run_id"], r["inserted_rows"]) for r in log] == [(40, 1), (41, 2), (42, 2)]


@pytest.mark.parametrize("shares", ["12.5", "9223372036854775808", "many"])
def test_failed_load_writes_no_rows_and_logs_first_error(spark, company_tables, shares):
    folder = company_tables(["100", shares, "x"])
    assert loading.load_companies(spark, folder).first()["status"] == "FAIL"
    tables, store = Tables(spark, folder), table_store(spark, folder)
    assert loading.open_target(spark, tables, store, "company_target").committed_runs() == []
    last = loading.open_run_log(spark, tables, store).read().orderBy(F.desc("run_id")).first()
    assert (last["run_id"], last["failed_rows"], last["first_error_file"], last["first_error_row"]) == (41, 2, "a.csv", 2)
    assert (last["first_error_column"], last["first_error_kind"], last["first_error_value"]) == (
        "shares_outstanding", "cast", shares)


def test_migration_steps_equal_their_log_rows(spark, small_tables):
    steps = {r["mapping_name"]: r for r in loading.migrate_chain(spark, small_tables).collect()}
    log = loading.migration_run_log(spark, small_tables).orderBy("run_id").collect()
    assert [r["mapping_name"] for r in log] == [m.name for m in reg.CHAIN]
    for row in log:
        step = steps[row["mapping_name"]]
        assert (row["source_rows"], row["inserted_rows"], row["failed_rows"], row["status"]) == (
            step["source_rows"], step["loaded_rows"], step["failed_rows"], step["status"])
        assert (row["first_error_kind"] is None) == (row["status"] == "PASS")
        assert row["started_at"] <= row["finished_at"]


def test_revised_mapping_loads_all_rows_or_none(spark, small_tables):
    before = Tables(spark, small_tables)("holder_target").agg(F.max("shareholder_id")).first()[0]
    rows = loading.revise_and_reload_holders(spark, small_tables)
    ids = [r[0] for r in rows.select("shareholder_id").orderBy("shareholder_id").collect()]
    assert len(ids) in (0, Tables(spark, small_tables)("holder_stage").count())
    assert ids == list(range(before + 1, before + 1 + len(ids)))


def test_validations_share_one_history(spark, small_tables):
    earlier = reconcile.validation_log(spark, small_tables).count()
    rows = reconcile.validate_migration(spark, small_tables).orderBy("step").collect()
    assert [r["mapping_name"] for r in rows] == [m.name for m in reg.CHAIN]
    assert [r["failed_aggregates"] is None for r in rows] == [True, True, False, False, False]
    tables = Tables(spark, small_tables)
    for row, mapping in zip(rows, reg.CHAIN, strict=True):
        assert row["expected_rows"] + row["derivation_errors"] == tables(mapping.source).count()
        assert row["expected_rows"] - row["missing"] == row["actual_rows"] - row["orphans"]
    log = reconcile.validation_log(spark, small_tables).orderBy("validation_id").collect()
    assert [r["validation_id"] for r in log] == list(range(1, earlier + 6))
    assert spark.read.parquet(f"{log[-1]['evidence_path']}/missing").count() == rows[-1]["missing"]
