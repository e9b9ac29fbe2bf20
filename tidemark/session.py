"""Session settings, table access and the shared work folder.

Jobs write targets, run logs, evidence and stream progress under a work
folder. On a cluster that folder must be shared storage, so it is derived
from ``spark.checkpoint.dir``, which the cluster names; nothing falls back to
a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: ANSI typing is done with try_* forms, adaptive
# execution coalesces small shuffles and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "tidemark", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store or a "
            "shared mount) so jobs can write targets, logs and checkpoints"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once: write them as Parquet under the shared checkpoint folder and read them there.

    Steps that follow read only the columns they need, and the files are smaller than those of a checkpoint.
    """
    path = new_workspace(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table_store(spark: SparkSession, tables_dir: str) -> str:
    """The lasting folder for what jobs add to the tables in ``tables_dir``: target runs,
    staging tables, logs and evidence.

    Every run over the same tables uses the same folder, so histories go on from run to run. It
    lies under ``spark.tidemark.store`` if that is set, else under the shared checkpoint folder.
    """
    shared = checkpoint_root(spark)
    root = spark.conf.get("spark.tidemark.store", None) or f"{shared}/tidemark/store"
    return f"{root.rstrip('/')}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


class Tables:
    """Named Parquet tables in one folder: ``Tables(spark, root)("txn_stage")``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
