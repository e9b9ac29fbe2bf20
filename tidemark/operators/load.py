"""All-or-nothing loads with surrogate ids, reject reports and a run log.

A load maps the staged rows once and stores the result, so the gate
(does any row fail?) and the write read the same materialised rows. If no row
failed, every row is appended to the target in one atomically committed run,
with new ids after the target's greatest id in ``_src_file, _src_row`` order;
otherwise nothing is written and no id is used. Either way the rejects are
kept and one run-log row is appended. Loading the same extract twice appends
it twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping as MappingABC
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.mapping import apply_mapping, clean_rows, reject_rows
from tidemark.operators.ordinals import positions
from tidemark.operators.skew import salted_join
from tidemark.operators.store import TargetTable, commit_folder, list_children, path_exists
from tidemark.plans.spec import Mapping, TargetContract
from tidemark.session import stored

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("mapping_name", T.StringType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("inserted_rows", T.LongType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("first_error_file", T.StringType()),
        T.StructField("first_error_row", T.LongType()),
        T.StructField("first_error_column", T.StringType()),
        T.StructField("first_error_kind", T.StringType()),
        T.StructField("first_error_value", T.StringType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("mapping_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("exit_code", T.IntegerType()),
        T.StructField("source_rows", T.LongType()),
        T.StructField("would_load", T.LongType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
    ]
)


@dataclass
class RunResult:
    mapping_name: str
    status: str
    exit_code: int
    source_rows: int
    would_load: int
    failed_rows: int
    loaded_rows: int
    run_key: str = ""
    first_error: str | None = None
    mapped: DataFrame | None = None  # every staged row as the run judged it

    def row(self) -> tuple:
        return tuple(getattr(self, f.name) for f in RESULT_SCHEMA.fields)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


def greatest_id(table: DataFrame, id_column: str) -> int:
    """The greatest id of a table, 0 when it is empty (one aggregate value)."""
    value = table.agg(F.max(id_column)).first()[0]
    return int(value or 0)


def with_surrogate_ids(rows: DataFrame, id_column: str, after: int,
                       order: tuple[str, ...] = ("_src_file", "_src_row"), materialize: bool = True) -> DataFrame:
    """Number rows ``after + 1, after + 2, ...`` in ``order``, with no gaps.

    Uses distributed positions (range partitions plus per-partition offsets),
    never a single-partition window. Pass ``materialize=False`` for rows that are
    stored already.
    """
    positioned = positions(rows, list(order), "__pos", materialize)
    return positioned.select(
        (F.col("__pos") + F.lit(after + 1)).cast("bigint").alias(id_column),
        *[F.col(c) for c in rows.columns],
    )


def unique_violations(mapped: DataFrame, contract: TargetContract, target: DataFrame) -> DataFrame:
    """Flag rows that break a UNIQUE target column, as ``constraint`` errors.

    A clean row fails when its value of a unique column occurs on another row
    of the batch or already in the target (NULL never conflicts). Rules'
    errors keep priority. Each unique column costs one aggregate and one
    semi-join; hot values are pre-aggregated before the shuffle.
    """
    result = mapped
    for column in [c for c in contract.mapped_columns if c.unique]:
        name = column.name
        clean = result.where(F.col("error_kind").isNull() & F.col(name).isNotNull())
        repeated = clean.groupBy(name).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(name)
        existing = target.select(name).where(F.col(name).isNotNull()).distinct()
        taken = repeated.unionByName(existing).distinct().withColumn("__taken", F.lit(True))
        flagged = result.join(taken, name, "left")
        hit = F.col("error_kind").isNull() & F.col("__taken").isNotNull()
        result = flagged.select(
            *[F.when(hit, F.lit(None)).otherwise(F.col(c.name)).cast(c.dtype).alias(c.name)
              if c.name in mapped.columns else F.col(c.name) for c in contract.mapped_columns],
            *[F.col(c) for c in mapped.columns if c not in {x.name for x in contract.mapped_columns}
              and c not in ("error_column", "error_kind", "error_value")],
            F.when(hit, F.lit(name)).otherwise(F.col("error_column")).alias("error_column"),
            F.when(hit, F.lit("constraint")).otherwise(F.col("error_kind")).alias("error_kind"),
            F.when(hit, F.col(name).cast("string")).otherwise(F.col("error_value")).alias("error_value"),
        ).select(*mapped.columns)
    return result


def refused_rows(rows: DataFrame, target: DataFrame, column: str, id_column: str) -> DataFrame:
    """Rows that a target with a required, unique ``column`` would refuse, offered one after another.

    ``rows`` (with ``_src_file`` and ``_src_row``) are offered in staged order. Returns them with the ``reason``:
    ``not_null``, ``in_target`` (then ``existing_id`` is the smallest id that holds the value there) or
    ``in_batch``, an earlier row has it. Repeated rows are counted before the joins, so neither they nor a
    value on many rows pile up in one task.
    """
    offered = rows.groupBy(column, "_src_file", "_src_row").agg(F.count(F.lit(1)).alias("__copies"))
    first = offered.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(F.struct("_src_file", "_src_row")).alias("__first"))
    held = target.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(id_column).alias("existing_id"))
    values = first.join(held, column, "left").withColumnRenamed(column, "__value")
    known = salted_join(offered, values, [column], ["__value"])
    is_first = F.struct("_src_file", "_src_row") == F.col("__first")
    reason = F.when(F.col(column).isNull(), "not_null").when(F.col("existing_id").isNotNull(), "in_target").otherwise("in_batch")
    refused = F.col("__copies") - F.when((reason == "in_batch") & is_first, 1).otherwise(0)
    return known.select(
        "_src_file", "_src_row", column, reason.alias("reason"), "existing_id",
        F.explode(F.array_repeat(F.lit(0), refused.cast("int"))).alias("__copy"),
    ).drop("__copy")


def _outcome() -> list[Column]:
    """Aggregates of mapped rows: how many there are, how many failed, and the first failure."""
    failed = F.col("error_kind").isNotNull()
    position_and_error = F.struct("_src_file", "_src_row", "error_column", "error_kind", "error_value")
    return [
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(failed).alias("failed_rows"),
        F.min(F.when(failed, position_and_error)).alias("first_error"),
    ]


def _error_message(failed_rows: int, error: Row | None) -> str | None:
    if error is None:
        return None
    return (f"{failed_rows} row(s) failed; first at {error['_src_file']} row {error['_src_row']}: "
            f"{error['error_column']} {error['error_kind']} ({error['error_value']!r})")


def _error_columns(error: Row | None) -> dict:
    """The run log's columns on the first failure, all None where nothing failed."""
    parts = tuple(error) if error is not None else (None,) * 5
    return dict(zip(RUN_LOG_SCHEMA.names[-5:], parts, strict=True))


class RunLog:
    """An append-only Parquet log of load runs, one committed folder per run key,
    so a replayed run (a retried stream batch) never logs twice.

    ``base`` is an earlier log that this one carries on; it is read where it lies."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    def read(self) -> DataFrame:
        if list_children(self.spark, self.path):
            own = self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path).select(*RUN_LOG_SCHEMA.names)
        else:
            own = self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        if self.base is None:
            return own
        known = [f for f in RUN_LOG_SCHEMA.fields if f.name in self.base.columns]
        earlier = self.base.select(*[F.col(f.name).cast(f.dataType) for f in known])
        return earlier.unionByName(own, allowMissingColumns=True).select(*RUN_LOG_SCHEMA.names)

    def read_runs(self, run_keys: Sequence[str]) -> DataFrame:
        """The log rows of the given runs."""
        folders = [f"{self.path}/run_key={key}" for key in run_keys]
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(*folders).select(*RUN_LOG_SCHEMA.names)

    def has(self, run_key: str) -> bool:
        return path_exists(self.spark, f"{self.path}/run_key={run_key}")

    def next_run_id(self) -> int:
        return greatest_id(self.read(), "run_id") + 1

    def append(self, row: dict, run_key: str) -> None:
        frame = self.spark.createDataFrame([tuple(row.get(f.name) for f in RUN_LOG_SCHEMA.fields)], RUN_LOG_SCHEMA)
        commit_folder(self.spark, frame, f"{self.path}/run_key={run_key}")


def load(
    spark: SparkSession,
    stage: DataFrame,
    mapping: Mapping,
    contract: TargetContract,
    lookups: MappingABC[str, DataFrame],
    target: TargetTable,
    workspace: str,
    run_key: str | None = None,
    log: RunLog | None = None,
    set_aside: bool = False,
) -> RunResult:
    """Map, gate and (only if every row is clean) append; see the module docstring.

    Rejects go under ``workspace``, and so does the run log unless ``log`` names another. With ``set_aside``,
    rows that fail do not stop the others: the run is PARTIAL, and its clean rows are appended.
    """
    started = _now()
    run_key = run_key or uuid.uuid4().hex[:12]
    mapped = apply_mapping(stage, mapping, contract, lookups)
    if any(c.unique for c in contract.columns):
        mapped = unique_violations(mapped, contract, target.read())
    mapped = stored(mapped)
    counts = mapped.agg(*_outcome()).first()
    source_rows, failed_rows = int(counts["source_rows"]), int(counts["failed_rows"])
    would_load = source_rows - failed_rows
    error = counts["first_error"]
    first_error = _error_message(failed_rows, error)
    if failed_rows:
        commit_folder(spark, reject_rows(mapped), f"{workspace}/rejects/{mapping.name}/run_key={run_key}")
    if failed_rows == 0 or set_aside:
        generated = contract.generated
        rows = clean_rows(mapped).drop("error_column", "error_kind", "error_value")
        if generated is not None:
            start = greatest_id(target.read(), generated.name)
            rows = with_surrogate_ids(rows, generated.name, start, materialize=False)
        target.commit(rows, run_key)
        status, exit_code, loaded = ("PARTIAL", 1, would_load) if failed_rows else ("PASS", 0, would_load)
    else:
        status, exit_code, loaded = "FAIL", 1, 0
    log = log or RunLog(spark, f"{workspace}/load_runs")
    result = RunResult(mapping.name, status, exit_code, source_rows, would_load, failed_rows, loaded, run_key,
                       first_error, mapped)
    if log.has(run_key):
        return result
    log.append(
        {
            "run_id": log.next_run_id(),
            "mapping_name": mapping.name,
            "source_rows": source_rows,
            "inserted_rows": loaded,
            "failed_rows": failed_rows,
            "status": status,
            "started_at": started,
            "finished_at": _now(),
            "message": first_error,
            **_error_columns(error),
        },
        run_key,
    )
    return result


def results_frame(spark: SparkSession, results: list[RunResult]) -> DataFrame:
    return spark.createDataFrame([r.row() for r in results], RESULT_SCHEMA)


@dataclass
class FileResult:
    file_name: str
    source_rows: int
    failed_rows: int
    status: str
    loaded_rows: int


def load_files(
    spark: SparkSession,
    stage: DataFrame,
    mapping: Mapping,
    contract: TargetContract,
    lookups: MappingABC[str, DataFrame],
    target: TargetTable,
    workspace: str,
    run_key: str,
    file_column: str = "_src_file",
) -> list[FileResult]:
    """Load several extract files at once, each all or nothing on its own.

    One mapping pass and one aggregate decide every file; the rows of passing
    files are appended in one committed run (ids follow ``_src_file,
    _src_row``, as if the files were loaded one after another in name order),
    rejects of failing files are kept, and one run-log row per file is written,
    all keyed by ``run_key`` so a replay writes nothing twice. The mapped rows are kept too: a replay
    judges the files by them instead of mapping again.
    """
    started = _now()
    judged = f"{workspace}/mapped/{mapping.name}/run_key={run_key}"
    if not path_exists(spark, judged):
        commit_folder(spark, apply_mapping(stage, mapping, contract, lookups), judged)
    mapped = spark.read.parquet(judged)
    per_file = mapped.groupBy(file_column).agg(*_outcome()).collect()  # one row per file of this batch
    failing = [(r[file_column],) for r in per_file if r["failed_rows"]]
    if len(failing) < len(per_file) and not target.has(run_key):
        rows = clean_rows(mapped).drop("error_column", "error_kind", "error_value")
        if failing:
            names = spark.createDataFrame(failing, "__failing string")
            rows = rows.join(F.broadcast(names), F.col(file_column) == F.col("__failing"), "left_anti")
        generated = contract.generated
        if generated is not None:
            rows = with_surrogate_ids(rows, generated.name, greatest_id(target.read(), generated.name), materialize=False)
        target.commit(rows, run_key)
    if failing:
        commit_folder(spark, reject_rows(mapped), f"{workspace}/rejects/{mapping.name}/run_key={run_key}")
    results = [
        FileResult(r[file_column], int(r["source_rows"]), int(r["failed_rows"]),
                   "PASS" if r["failed_rows"] == 0 else "FAIL",
                   int(r["source_rows"]) if r["failed_rows"] == 0 else 0)
        for r in sorted(per_file, key=lambda r: r[file_column])
    ]
    log = RunLog(spark, f"{workspace}/load_runs")
    if not log.has(run_key):
        first_id = log.next_run_id()
        now = _now()
        errors = {r[file_column]: r["first_error"] for r in per_file}
        frame = spark.createDataFrame(
            [(first_id + i, mapping.name, r.source_rows, r.loaded_rows, r.failed_rows, r.status, started, now,
              _error_message(r.failed_rows, errors[r.file_name]), *_error_columns(errors[r.file_name]).values())
             for i, r in enumerate(results)],
            RUN_LOG_SCHEMA,
        )
        commit_folder(spark, frame, f"{log.path}/run_key={run_key}")
    return results
