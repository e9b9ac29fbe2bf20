"""Plan checks: mapping stays JVM-side and code-generated; reads prune columns and push filters."""

import os

from pyspark.sql import functions as F

from tidemark.jobs import mapping, profiles


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_mapping_runs_without_python_and_with_codegen(spark, small_tables):
    df = mapping.map_transactions(spark, small_tables)
    df.collect()
    text = plan(df)
    assert "isFinalPlan=true" in text
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "*(" in text  # whole-stage code-generated operators


def test_scans_prune_columns_and_push_filters(spark, small_tables):
    df = spark.read.parquet(os.path.join(small_tables, "txn_target.parquet"))
    text = plan(df.where(F.col("transaction_date") <= "2020-12-31").select("units"))
    assert "PushedFilters: [IsNotNull(transaction_date), LessThanOrEqual(transaction_date" in text
    assert "ReadSchema: struct<units:decimal(20,4),transaction_date:date>" in text
    audit = plan(profiles.unresolved_key_audit(spark, small_tables))
    assert "ReadSchema: struct<company_id:bigint,shareholder_id:bigint>" in audit
