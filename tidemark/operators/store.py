"""Target tables, run logs and evidence as folders of Parquet files.

A target table is a folder of data and of numbered versions. A load writes its rows to a new data
folder and then publishes a version: one small file that lists every folder of the table from
then on. Readers take the newest version whole, so they see all of a load or none of it, and a version that
replaces rows shows them either before or after. Only the appearance of one file has to be atomic, which object stores
offer too. Where two writers publish at once, one of them takes the next number.

Logs are append-only Parquet folders. Nothing here deletes files.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.spec import TargetContract


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of a path, encoded as Spark's file metadata has it."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toUri().toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _hadoop_path(spark, src)
    d, _ = _hadoop_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


@dataclass(frozen=True)
class Version:
    """What a target consists of: the data folder of each run in it, and whether its base belongs to it.

    ``applied`` names all runs up to now, those whose rows were replaced since included.
    """

    number: int = 0
    folders: tuple[tuple[str, str], ...] = ()
    with_base: bool = True
    applied: tuple[str, ...] = ()


class TargetTable:
    """A typed target table in versions, each published as a whole.

    ``base`` holds rows that the table had before its first run; they are read where they lie.
    """

    def __init__(self, spark: SparkSession, root: str, contract: TargetContract, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.contract = contract
        self.base = base

    def versions(self) -> list[int]:
        names = list_children(self.spark, f"{self.root}/versions")
        return sorted(int(n[: -len(".json")]) for n in names if n.endswith(".json") and n[: -len(".json")].isdigit())

    def version(self, number: int | None = None) -> Version:
        """The newest version, or the one of the given number."""
        for found in reversed(self.versions()) if number is None else [number]:
            text = read_text(self.spark, f"{self.root}/versions/{found:012d}.json")
            if text.endswith("\n"):  # else its writer was stopped, or is still at it
                fields = json.loads(text)
                return Version(found, tuple(map(tuple, fields["folders"])), fields["with_base"], tuple(fields["applied"]))
        return Version()

    def committed_runs(self) -> list[str]:
        """Runs whose rows are in the table."""
        return [run for run, _ in self.version().folders]

    def has(self, run_id: str) -> bool:
        """Whether a run was ever applied to the table."""
        return run_id in self.version().applied

    def create_empty(self) -> None:
        """Create the table with no rows (its contract's schema only)."""
        empty = self.spark.createDataFrame([], self.contract.schema())
        self.commit(empty, "0")

    def seed(self, rows: DataFrame) -> None:
        """Start the table from existing rows (an earlier migration's content)."""
        self.commit(rows, "0")

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(c.name).cast(c.dtype) for c in self.contract.columns])

    def _folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.contract.schema())
        df = self.spark.read.schema(self.contract.schema()).parquet(*[f"{self.root}/{f}" for f in folders])
        return df.select(*[c.name for c in self.contract.columns])

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of the newest version, or of an earlier one."""
        state = self.version(version)
        own = self._folders([folder for _, folder in state.folders])
        if self.base is None or not state.with_base:
            return own
        return self._typed(self.base).unionByName(own) if state.folders else self._typed(self.base)

    def read_runs(self, run_ids: Sequence[str]) -> DataFrame:
        """The rows that the given runs brought into the table."""
        return self._folders([folder for run, folder in self.version().folders if run in set(run_ids)])

    def commit(self, rows: DataFrame, run_id: str) -> None:
        """Append ``rows`` as run ``run_id``, unless that run was applied before."""
        self._publish(rows, run_id, replace=False)

    def replace(self, rows: DataFrame, run_id: str) -> None:
        """Make ``rows`` the whole content of the table, unless that run was applied before.

        ``rows`` may come from the table itself: earlier versions keep their files.
        """
        self._publish(rows, run_id, replace=True)

    def _publish(self, rows: DataFrame, run_id: str, replace: bool) -> None:
        before = self.version()
        if run_id in before.applied:
            return
        folder = f"data/{run_id}-{uuid.uuid4().hex[:8]}"
        self._typed(rows).write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        own = ((run_id, folder),)
        while True:
            now = self.version()
            if run_id in now.applied:
                return
            if replace and now.number != before.number:
                raise RuntimeError(f"{self.root} changed while its replacement was written")
            after = Version(max([0, *self.versions()]) + 1, own if replace else now.folders + own, now.with_base and not replace, (*now.applied, run_id))
            if write_new_text(self.spark, f"{self.root}/versions/{after.number:012d}.json", json.dumps(asdict(after)) + "\n"):
                return


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small text file; False if there is one of that name already."""
    p, fs = _hadoop_path(spark, path)
    try:
        stream = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return True


def commit_folder(spark: SparkSession, rows: DataFrame, final: str) -> str:
    """Write ``rows`` to ``final`` exactly once: into a fresh hidden folder, then renamed.

    If ``final`` already exists (a retried batch or run), nothing is written. A
    write interrupted before the rename leaves only a hidden folder that
    readers never list.
    """
    if path_exists(spark, final):
        return final
    parent, name = final.rstrip("/").rsplit("/", 1)
    pending = f"{parent}/_pending-{name}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").parquet(pending)
    if path_exists(spark, final):
        return final
    rename(spark, pending, final)
    return final


def append_rows(spark: SparkSession, path: str, rows: Sequence[dict], schema: T.StructType) -> None:
    """Append a few log rows (one per job or batch) to a Parquet folder."""
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).write.mode(
        "append"
    ).parquet(path)


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each DataFrame as ``folder/<name>``, side by side; returns the paths."""
    paths = {name: f"{folder.rstrip('/')}/{name}" for name in tables}
    # Most of the tables are small, so that one at a time would leave a cluster idle.
    with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
        list(pool.map(lambda name: tables[name].write.mode("errorifexists").parquet(paths[name]), tables))
    return paths
