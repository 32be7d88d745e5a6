"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clocks, ANSI semantics, adaptive execution
# with skew handling so hot keys are split at run time.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "sightline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in BASE_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the column logic depends on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). On a cluster that setting must name shared storage; only a
    local-mode session without one gets a private folder under the system
    temporary directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so state and checkpoints survive executor loss")
    root = tempfile.mkdtemp(prefix="sightline-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/") if sc.getCheckpointDir() else root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Cuts the lineage of a result that is read several times, so it is
    computed once and survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """As ``materialize``, in compressed columns: for results with a row for each source row."""
    path = f"{new_work_dir(df.sparkSession, 'stored')}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df):
    """A stored copy of ``df`` for a step that reads it several times; it is deleted after the step."""
    from sightline.sources.files import remove_made
    folder = new_work_dir(df.sparkSession, "meanwhile")
    try:
        df.write.option("compression", "zstd").parquet(f"{folder}/rows")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    finally:
        remove_made(df.sparkSession, folder)
