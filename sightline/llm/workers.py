"""Arrow tasks whose Python workers can import this package."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import sightline

BATCH_ROWS = 1000
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send the package's modules to the executors, once per application."""
    context = spark.sparkContext
    root = Path(sightline.__file__).parent
    if context.applicationId in _sent or not root.is_dir():
        return
    target = Path(tempfile.mkdtemp(prefix="sightline-modules-")) / "sightline.zip"
    with zipfile.ZipFile(target, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(str(target))
    _sent.add(context.applicationId)


def map_batches(df: DataFrame, run, schema) -> DataFrame:
    """``df.mapInArrow`` with this package's modules at hand on every executor.

    Rows hold long texts, so the session hands over ``BATCH_ROWS`` at once at most from here on.
    """
    send_package(df.sparkSession)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(key)) <= BATCH_ROWS:
        df.sparkSession.conf.set(key, str(BATCH_ROWS))
    return df.mapInArrow(run, schema)
