"""Column typing jobs over staged extracts: one output row per staged value.

Each job shows, for every staged row, the raw text and what the migration's
typing makes of it, so a data team can see bad values before a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import casts
from tidemark.functions.text import clean_text, sql_clean
from tidemark.operators.ordinals import spread
from tidemark.session import Tables

TXN_TEXT_COLUMNS = ("txn_id", "issuer", "holder", "type", "units", "date", "description")


def typed_column(stage: DataFrame, column: str, dtype: T.DataType) -> DataFrame:
    """Raw text of one staged column, its typed value and ``cast`` where typing fails."""
    cleaned = spread(stage).select(
        "_src_file", "_src_row", F.col(column).alias("raw"), clean_text(column).alias("_clean")
    )
    normalised = cleaned.select("*", casts.normalise(F.col("_clean"), dtype).alias("_norm"))
    typed = casts.typed_from_normalised(F.col("_clean"), F.col("_norm"), dtype)
    return normalised.select(
        "_src_file",
        "_src_row",
        "raw",
        typed.value.cast(dtype).alias("value"),
        F.when(typed.failed, F.lit("cast")).alias("error"),
    )


def clean_text_values(stage: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per staged row and column: the raw value and its cleaned text."""
    stacked = stage.select(
        "_src_file",
        "_src_row",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"))
                    for c in columns
                ]
            )
        ),
    )
    return stacked.select("_src_file", "_src_row", "column_name", "raw", clean_text("raw").alias("clean"))


def clean_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of every staged transaction value."""
    return clean_text_values(Tables(spark, tables_dir)("txn_stage"), TXN_TEXT_COLUMNS)


def type_whole_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings units typed as whole numbers, with a cast error where they fail."""
    stage = Tables(spark, tables_dir)("holding_stage")
    return typed_column(stage, "units", T.LongType())


def type_decimals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction units typed as DECIMAL(20,4)."""
    stage = Tables(spark, tables_dir)("txn_stage")
    return typed_column(stage, "units", T.DecimalType(20, 4))


def type_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction dates typed with the ordered date layouts."""
    stage = Tables(spark, tables_dir)("txn_stage")
    return typed_column(stage, "date", T.DateType())


def type_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction dates typed as timestamps without zone."""
    stage = Tables(spark, tables_dir)("txn_stage")
    return typed_column(stage, "date", T.TimestampNTZType())


def type_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shareholders' DRP flag typed as a boolean."""
    stage = Tables(spark, tables_dir)("holder_stage")
    return typed_column(stage, "drp_flag", T.BooleanType())


# Reference SQL (DuckDB dialect) stating what clean_text returns.
CLEAN_TEXT_SQL = " UNION ALL ".join(
    f"SELECT _src_file, _src_row, '{c}' AS column_name, {c} AS raw, {sql_clean(c)} AS clean FROM txn_stage"
    for c in TXN_TEXT_COLUMNS
)
