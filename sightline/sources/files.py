"""Small files and folders in any store that Spark reads: local paths directly, others through Hadoop."""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import SparkSession


def local_path(path: str) -> str | None:
    """``path`` as a plain local path, or None if it lies in another store."""
    plain = path[len("file:"):] if path.startswith("file:") else path
    return None if "://" in plain else plain


def _hadoop(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if there is no such folder."""
    plain = local_path(folder)
    if plain is not None:
        return sorted(os.listdir(plain)) if os.path.isdir(plain) else []
    p, fs = _hadoop(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def is_file(spark: SparkSession, path: str) -> bool:
    plain = local_path(path)
    if plain is not None:
        return os.path.isfile(plain)
    p, fs = _hadoop(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_text(spark: SparkSession, path: str) -> str:
    plain = local_path(path)
    if plain is not None:
        with open(plain, encoding="utf-8") as f:
            return f.read()
    p, fs = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole content at once; False if there is one of that name already.

    Of several writers only one succeeds, given a store that refuses to rename onto an existing file.
    """
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    plain = local_path(path)
    if plain is not None:
        os.makedirs(local_path(folder), exist_ok=True)
        with open(local_path(draft), "w", encoding="utf-8") as f:
            f.write(text)
        try:
            os.link(local_path(draft), plain)
            return True
        except FileExistsError:
            return False
        finally:
            os.remove(local_path(draft))
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    p, fs = _hadoop(spark, path)
    source, _ = _hadoop(spark, draft)
    stream = fs.create(source, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(source, p, gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0))
        return True
    except Exception:
        if fs.exists(p):
            return False
        raise
    finally:
        fs.delete(source, False)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller made in this run."""
    plain = local_path(path)
    if plain is None:
        p, fs = _hadoop(spark, path)
        fs.delete(p, True)
    elif os.path.isdir(plain):
        shutil.rmtree(plain, ignore_errors=True)
    elif os.path.exists(plain):
        os.remove(plain)
