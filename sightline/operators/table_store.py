"""Stored tables whose versions change together.

A store is a folder with ``data`` and ``versions``. Rows are written to new folders
under ``data``, one for each partition of a table, and never changed. A version is a
small file that names the folders of every table; creating the next one switches all
changed tables at once. So readers see one whole version, a stop at any point leaves
the last version as it was, and a version shares the partitions that didn't change
with the one before.

Writers work side by side. A change notes what it read; if another writer has
replaced any of that in the meantime, the change fails, and otherwise it is carried
over to the newest version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sightline.operators.incremental import merge_upsert, schema_guard
from sightline.sources import files

PART, SHARE = "__part", "__share"
# Tasks that share the writing of one partition.
FILES_PER_PART = 4


class ConcurrentChangeError(RuntimeError):
    """Another writer replaced what this change is based on; run it again."""


class Snapshot:
    """One version of all tables, or the empty start (version 0)."""

    def __init__(self, store: "TableStore", version: int, tables: dict):
        self.store, self.version, self.tables = store, version, tables

    def parts(self, name: str, only: list[int] | None = None) -> dict[str, dict]:
        held = self.tables.get(name, {"parts": {}})["parts"]
        return held if only is None else {k: held[k] for k in map(str, only) if k in held}

    def read(self, name: str, only: list[int] | None = None) -> DataFrame | None:
        """The table, or those of its partitions; None if it isn't stored."""
        if name not in self.tables:
            return None
        schema = StructType.fromJson(self.tables[name]["schema"])
        paths = [f"{self.store.root}/{p['path']}" for p in self.parts(name, only).values()]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def mark(self, name: str) -> str | None:
        """The greatest value of the column that the table's partitions are marked by, as text."""
        return max((p["mark"] for p in self.parts(name).values() if p.get("mark")), default=None)


class Change:
    """The next version in the making. Use it as a context: it is committed at the end, and dropped after an error."""

    def __init__(self, store: "TableStore"):
        self.store, self.spark, self.base = store, store.spark, store.snapshot()
        self.now = Snapshot(store, self.base.version, dict(self.base.tables))
        self._seen: dict[str, set[str] | None] = {}
        self._written: dict[str, set[str] | None] = {}
        self._folders: list[str] = []

    def __enter__(self) -> "Change":
        return self

    def __exit__(self, error, *_) -> None:
        if error is None:
            self.commit()
        else:
            self.drop()

    def _note(self, notes: dict[str, set[str] | None], name: str, only: list[int] | None) -> None:
        if only is None or notes.get(name, set()) is None:
            notes[name] = None
        else:
            notes[name] = notes.get(name, set()) | set(map(str, only))

    def read(self, name: str, only: list[int] | None = None) -> DataFrame | None:
        """The table as it stands in this change; the change then depends on it."""
        self._note(self._seen, name, only)
        return self.now.read(name, only)

    def mark(self, name: str) -> str | None:
        self._note(self._seen, name, None)
        return self.now.mark(name)

    def folder(self, name: str) -> str:
        """Where the rows of the table that were written last lie."""
        return next((f for f in reversed(self._folders) if f.rsplit("/", 1)[1].rsplit("-", 1)[0] == name), self.store.root)

    def _write(self, name: str, rows: DataFrame, part: str | None, mark: str | None) -> dict[str, dict]:
        folder = f"data/{name}-{uuid.uuid4().hex[:12]}"
        path = f"{self.store.root}/{folder}"
        self._folders.append(path)
        if part is None:
            rows.write.option("compression", "zstd").parquet(path)
            return {"": {"path": folder}}
        if PART not in rows.columns:
            rows = with_place(rows, part).repartition(PART, SHARE)
        rows.drop(SHARE).write.partitionBy(PART).option("compression", "zstd").parquet(path)
        found = {n.split("=", 1)[1]: {"path": f"{folder}/{n}"} for n in files.names(self.spark, path) if n.startswith(PART)}
        if mark and found:
            marks = self.spark.read.parquet(path).groupBy(PART).agg(F.max(mark).cast("string")).collect()
            for value, greatest in marks:
                found[str(value)]["mark"] = greatest
        return found

    def put(self, name: str, rows: DataFrame, part: str | None = None, mark: str | None = None) -> DataFrame:
        """Replace the whole table. ``part`` is SQL for the whole number of a row's partition; partitions are marked
        by the greatest ``mark``. Rows are shuffled or written where they are, as in ``put_parts``."""
        parts = self._write(name, rows, part, mark)
        self.now.tables[name] = {"schema": _columns(rows), "parts": parts}
        self._note(self._written, name, None)
        return self.now.read(name)

    def put_parts(self, name: str, rows: DataFrame, part: str, only: list[int], mark: str | None = None) -> DataFrame:
        """Replace the partitions ``only`` by ``rows``, which must lie in them; return what is there now.

        Rows are shuffled by partition first. Those that have the columns of ``with_place`` are written where they are:
        rows dealt by these columns, or that come one by one from a stored table with the same partitions.
        """
        parts = self._write(name, rows, part, mark)
        kept = {k: v for k, v in self.now.parts(name).items() if k not in map(str, only)}
        self.now.tables[name] = {"schema": _columns(rows), "parts": kept | parts}
        self._note(self._written, name, only)
        return self.now.read(name, only)

    def cut(self, name: str, part: str, mark: str | None = None) -> None:
        """Store a table in partitions if it lies in one piece so far."""
        if "" in self.now.parts(name):
            self.put(name, self.read(name), part, mark)

    def merge(self, name: str, batch: DataFrame, keys: list[str], part: str, mark: str | None = None) -> DataFrame:
        """Replace the rows whose key is in ``batch`` and add the others; only their partitions are written.

        ``part`` must depend on the keys alone. Stops if the columns differ from the table's.
        """
        self.cut(name, part, mark)
        touched = part_numbers(batch, part)
        old = self.read(name, touched)
        schema_guard(old, batch)
        if touched:
            rows = merge_upsert(with_place(old, part, keys), with_place(batch, part, keys), keys, [PART, SHARE])
            self.put_parts(name, rows, part, touched, mark)
        return self.now.read(name)

    def commit(self) -> Snapshot:
        """Create the next version. Fails, and drops what was written, if another writer replaced what was read here."""
        while self._written:
            newest = self.store.snapshot()
            for name, only in self._seen.items():
                before, after = (s.parts(name, only and sorted(only)) for s in (self.base, newest))
                if before != after:
                    self.drop()
                    raise ConcurrentChangeError(f"{name} changed since version {self.base.version}")
            tables = dict(newest.tables)
            for name, only in self._written.items():
                mine = self.now.tables[name]
                if only is not None and name in tables:
                    if tables[name]["schema"] != mine["schema"]:
                        self.drop()
                        raise ConcurrentChangeError(f"the columns of {name} changed since version {self.base.version}")
                    kept = {k: v for k, v in tables[name]["parts"].items() if k not in only}
                    mine = mine | {"parts": kept | {k: v for k, v in mine["parts"].items() if k in only}}
                tables[name] = mine
            if self.store._claim(newest.version + 1, tables, self._folders):
                return Snapshot(self.store, newest.version + 1, tables)
        return self.base

    def drop(self) -> None:
        """Delete what this change wrote."""
        for path in self._folders:
            files.remove_made(self.spark, path)
        self._folders, self._written = [], {}


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: list[tuple[int, list[str]]] = []

    def _path(self, version: int) -> str:
        return f"{self.root}/versions/{version:09d}.json"

    def versions(self) -> list[int]:
        return [int(n[:-5]) for n in files.names(self.spark, f"{self.root}/versions") if n.endswith(".json") and n[0] != "."]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """A version of all tables, by default the newest."""
        version = version or max(self.versions(), default=0)
        return Snapshot(self, version, json.loads(files.read_text(self.spark, self._path(version))) if version else {})

    def current(self, name: str) -> DataFrame | None:
        return self.snapshot().read(name)

    def change(self) -> Change:
        return Change(self)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table and return the stored one."""
        with self.change() as change:
            return change.put(name, rows)

    def _claim(self, version: int, tables: dict, folders: list[str]) -> bool:
        if not files.create_text(self.spark, self._path(version), json.dumps(tables)):
            return False
        self._made.append((version, folders))
        return True

    def _used(self, keep: int) -> set[str]:
        """Folders of the ``keep`` newest versions."""
        return {f"{self.root}/{p['path'].split('/' + PART)[0]}" for v in self.versions()[-keep:]
                for t in self.snapshot(v).tables.values() for p in t["parts"].values()}

    def unused(self, keep: int = 1) -> list[str]:
        """Folders under ``data`` that none of the ``keep`` newest versions needs.

        They are left for the owner of the store to remove, while no writer is at work.
        """
        used = self._used(keep)
        return [p for n in files.names(self.spark, f"{self.root}/data") if (p := f"{self.root}/data/{n}") not in used]

    def forget(self, keep: int) -> None:
        """Remove what this object itself wrote and none of the ``keep`` newest versions needs, for tables that change often."""
        newest = max(self.versions(), default=0)
        old = [made for made in self._made if made[0] <= newest - keep]
        used = self._used(keep) if old else set()
        still = []
        for version, folders in old:
            files.remove_made(self.spark, self._path(version))
            left = [p for p in folders if p in used]
            for path in set(folders) - set(left):
                files.remove_made(self.spark, path)
            still += [(version, left)] if left else []
        self._made = still + [made for made in self._made if made not in old]


def _columns(rows: DataFrame) -> dict:
    """The schema of stored rows; any stored column can be null."""
    return StructType([StructField(f.name, f.dataType) for f in rows.schema.fields if f.name not in (PART, SHARE)]).jsonValue()


def _number(part: str) -> Column:
    """The partition of a row; those without one share a partition."""
    return F.coalesce(F.expr(part).cast("long"), F.lit(-1).cast("long"))


def with_place(rows: DataFrame, part: str, keys: list[str] | None = None) -> DataFrame:
    """``rows`` with their partition and the share of it that one task writes, which follows from the keys (the first column)."""
    share = F.pmod(F.xxhash64(*(keys or rows.columns[:1])), F.lit(FILES_PER_PART))
    return rows.withColumn(SHARE, share).withColumn(PART, _number(part))


def part_numbers(rows: DataFrame, part: str) -> list[int]:
    """The partitions that ``rows`` lie in."""
    return sorted(r[0] for r in rows.select(_number(part)).distinct().collect())
