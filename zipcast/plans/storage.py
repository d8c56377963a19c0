"""Stored tables: write-once results, versioned tables, appends and upserts.

Nothing here deletes or overwrites files. Every write goes to a new
``attempt=<id>`` folder and counts only once Spark has committed it (its
``_SUCCESS`` marker exists), so a job lost mid-write is simply written again
next to the partial attempt, and readers never see half a table. Paths go
through Hadoop's FileSystem API, so the same code works on a local disk and
on the shared storage of a cluster.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.functions.columns import rows_digest
from zipcast.session import fingerprint


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def modified_at(spark: SparkSession, path: str) -> int:
    fs, jpath = _fs(spark, path)
    return int(fs.getFileStatus(jpath).getModificationTime())


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the child folders of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def source_stamps(spark: SparkSession, base: str, names: list[str]) -> dict[str, str]:
    """For each landed table, a hash of the path, size and time of its files.

    Stored results are keyed by the stamps of the tables they read, so a changed
    input never reuses an old result, and leaves the results of other inputs
    alone. Spark lists the files of all tables that are folders in one job; only
    one row per table reaches the driver. An absent table has an empty stamp.
    """
    stamps, folders = dict.fromkeys(names, ""), []
    for name in names:
        fs, jpath = _fs(spark, f"{base.rstrip('/')}/{name}.parquet")
        if fs.exists(jpath):
            status = fs.getFileStatus(jpath)
            stamps[name] = fingerprint(base.rstrip("/"), name, status.getLen(), status.getModificationTime())
            if status.isDirectory():
                folders.append(f"{base.rstrip('/')}/{name}.parquet")
    if folders:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders).select(
            F.regexp_extract("path", r"/([^/]+)\.parquet/", 1).alias("name"), "path", "length", "modificationTime")
        for row in files.groupBy("name").agg(rows_digest(["path", "length", "modificationTime"]).alias("files")).collect():
            stamps[row["name"]] = fingerprint(base.rstrip("/"), row["name"], row["files"])
    return stamps


def new_attempt(folder: str) -> str:
    """A fresh attempt folder under ``folder`` (the id always starts with a letter)."""
    return f"{folder.rstrip('/')}/attempt=a{uuid.uuid4().hex[:16]}"


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first committed attempt under ``folder``, or None."""
    for name in list_dirs(spark, folder):
        path = f"{folder.rstrip('/')}/{name}"
        if name.startswith("attempt=") and is_committed(spark, path):
            return path
    return None


def write_attempt(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new attempt under ``folder``; returns the attempt path."""
    path = new_attempt(folder)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                partition_by: list[str] | None = None, schema: str | None = None) -> DataFrame:
    """The table stored under ``path``, writing it from ``build()`` first if needed.

    Reading back the written table cuts the lineage, so later jobs start from
    stored files instead of recomputing the plan. A partitioned table needs its
    ``schema``, as one without rows has no files.
    """
    found = committed_attempt(spark, path)
    if found is None:
        found = write_attempt(build(), path, partition_by)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(found)


class VersionedTable:
    """A table whose every change is written as a new version folder.

    ``root/v=000000000001/attempt=...``; a version counts once one of its
    attempts is committed, and the current version is the highest such. A
    new version is written next to the old one and only then becomes
    current, so a merge never overwrites its own input. Writing a version
    that is already committed (a replayed batch) does nothing.
    """

    VERSION = re.compile(r"^v=(\d+)$")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_folder(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def version_path(self, version: int) -> str | None:
        return committed_attempt(self.spark, self.version_folder(version))

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.spark, self.root):
            m = self.VERSION.match(name)
            if m and self.version_path(int(m[1])) is not None:
                found.append(int(m[1]))
        return sorted(found)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read_version(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.version_path(version))

    def read(self, schema: str | None = None) -> DataFrame | None:
        """The current version; an empty table of ``schema`` (or None) when there is none."""
        v = self.current_version()
        if v is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        return self.read_version(v)

    def write(self, df: DataFrame, version: int | None = None) -> int:
        if version is None:
            current = self.current_version()
            version = 1 if current is None else current + 1
        if self.version_path(version) is None:
            write_attempt(df, self.version_folder(version))
        return version


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail when any key occurs more than once (one aggregation, no collect of rows)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"{what}: repeated key in {keys}")


def upsert(table: VersionedTable, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-or-replace ``batch`` into ``table`` by ``keys``; returns the new table.

    The batch must have unique keys, checked before a new version is written. The
    merge is an anti-join of the stored rows against the batch keys plus the
    batch, written as a new version; the stored version is left as it was.
    Applying the same batch twice gives the same table.
    """
    # Written once: the check, the anti-join and the union all read the stored batch.
    batch = table.spark.read.parquet(write_attempt(batch, f"{table.root}/batches"))
    assert_unique(batch, keys, "upsert batch")
    current = table.read()
    if current is None:
        merged = batch
    else:
        kept = current.join(batch.select(*keys), keys, "left_anti")
        merged = kept.unionByName(batch.select(*current.columns))
    return table.read_version(table.write(merged))


def append_missing_partitions(
    spark: SparkSession,
    path: str,
    partition_col: str,
    candidates: list[int],
    build: Callable[[list[int]], DataFrame],
) -> DataFrame | None:
    """Append one partition for each candidate value that has rows but none stored yet.

    All missing values are built and written together, as
    ``path/attempt=.../<col>=<value>``. A value without rows leaves no folder, so
    the next run tries it again; so does one whose write stopped midway. A stored
    partition is never touched, even when incomplete, and a run without new rows
    writes nothing. Returns the stored table, or None when it has no partitions.
    """
    root = path.rstrip("/")

    def stored() -> dict[int, str]:
        found: dict[int, str] = {}
        for attempt in list_dirs(spark, root):
            if attempt.startswith("attempt=") and is_committed(spark, f"{root}/{attempt}"):
                for name in list_dirs(spark, f"{root}/{attempt}"):
                    if name.startswith(f"{partition_col}="):
                        found.setdefault(int(name.split("=", 1)[1]), f"{root}/{attempt}/{name}")
        return found

    missing = sorted(set(candidates) - set(stored()))
    if missing:
        new = build(missing)
        if not new.isEmpty():
            write_attempt(new, root, partition_by=[partition_col])
    partitions = stored()
    if not partitions:
        return None
    table = spark.read.option("basePath", root).parquet(*[partitions[v] for v in sorted(partitions)])
    return table.drop("attempt")
