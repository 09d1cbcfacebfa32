"""Where jobs keep the rows that they add or change: plain Parquet, one partition for each run.

Source tables are read-only. What jobs write lies beside them::

    <target>/<table>/version=0/run=<run>/    rows that a run added to the source table
    <target>/<table>/version=1/run=<run>/    the whole table, after a job has changed or removed rows

A run that is repeated replaces its own partition, by Spark's dynamic partition overwrite, so nothing is stored twice
and no other run is touched. The newest complete version counts.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lockpulse.sources.schemas import TABLES
from lockpulse.sources.tables import table_path

RUN = "run"
#: Partitions that hold the rows of a source table once a job has changed some of them.
BASE_PARTS = 64


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Uses the checkpoint folder the session names (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    (development, tests) gets a fresh temporary folder; on a cluster a
    machine-local folder would not be shared, so the job refuses to start.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write versions and checkpoints there")
    local = tempfile.mkdtemp(prefix="lockpulse-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the stored copy.

    Used where an expensive intermediate result feeds several branches: it is
    computed a single time, retries after a lost executor restart from the
    stored copy, and the optimiser sees a plain scan instead of the whole
    expression tree above it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/lockpulse-runs/{label}-{uuid.uuid4().hex[:12]}"


class _Folders:
    """Looking into folders through Hadoop's file system, whatever the kind of storage."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        found = self._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self._conf), found

    def exists(self, path: str) -> bool:
        fs, at = self._at(path)
        return bool(fs.exists(at))

    def is_dir(self, path: str) -> bool:
        fs, at = self._at(path)
        return bool(fs.exists(at) and fs.getFileStatus(at).isDirectory())

    def make(self, path: str) -> None:
        fs, at = self._at(path)
        fs.mkdirs(at)

    def files(self, path: str) -> list[str]:
        """Name, size and time of a file, or of each file in a folder."""
        fs, at = self._at(path)
        return [f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(at)] if fs.exists(at) else []

    def names(self, path: str) -> list[str]:
        fs, at = self._at(path)
        return [status.getPath().getName() for status in fs.listStatus(at)] if fs.exists(at) else []


class Warehouse:
    """Source tables, and the rows that jobs have added to them or changed in them."""

    def __init__(self, spark: SparkSession, source: str, target: str):
        self.spark = spark
        self.source = source.rstrip("/")
        self.target = target.rstrip("/")
        self._folders = _Folders(spark)
        self._seen: dict[str, tuple[int, set[str]]] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, source: str, label: str) -> "Warehouse":
        """Warehouse writing to a fresh folder of its own under the shared folder."""
        return cls(spark, source, new_run_dir(spark, label))

    def _versions(self, name: str) -> list[int]:
        return sorted(int(m.group(1)) for c in self._folders.names(f"{self.target}/{name}") if (m := re.fullmatch(r"version=(\d+)", c)))

    def _version(self, name: str) -> int:
        """The newest version that was written to its end, or 0."""
        for version in reversed(self._versions(name)):
            if version and self._folders.exists(f"{self._path(name, version)}/_SUCCESS"):
                return version
        return 0

    def _path(self, name: str, version: int) -> str:
        return f"{self.target}/{name}/version={version}"

    def folder(self, name: str) -> str:
        """The folder to which runs add rows now; it is made if it isn't there yet."""
        path = self._path(name, self._version(name))
        self._folders.make(path)
        return path

    def _runs(self, name: str, version: int) -> set[str]:
        return {c for c in self._folders.names(self._path(name, version)) if c.startswith(f"{RUN}=")}

    def _written(self, name: str, version: int, schema: StructType) -> DataFrame | None:
        path = self._path(name, version)
        if not self._folders.exists(path):
            return None
        return self.spark.read.schema(StructType([*schema.fields, StructField(RUN, StringType())])).parquet(path)

    def read(self, name: str, schema: StructType | None = None, runs: bool = False) -> DataFrame:
        """A table as it stands; with ``runs``, also the ``run`` that wrote each row, null for source rows."""
        schema = schema or TABLES[name]
        version = self._version(name)
        self._seen[name] = version, self._runs(name, version)
        parts = [self._written(name, version, schema)]
        if not version and self._folders.exists(table_path(self.source, name)):
            parts.append(self.spark.read.schema(schema).parquet(table_path(self.source, name)).withColumn(RUN, F.lit(None).cast("string")))
        found = [p for p in parts if p is not None] or [self.spark.createDataFrame([], schema).withColumn(RUN, F.lit(None).cast("string"))]
        rows = found[0] if len(found) == 1 else found[0].unionByName(found[1])
        return rows if runs else rows.drop(RUN)

    def read_appended(self, name: str, prefix: str | tuple[str, ...], schema: StructType | None = None) -> DataFrame:
        """Rows of the runs whose name starts with ``prefix``, or one of several; only their partitions are read."""
        schema = schema or TABLES[name]
        rows = self._written(name, self._version(name), schema)
        prefixes = (prefix,) if isinstance(prefix, str) else prefix
        wanted = F.col(RUN).rlike("^(" + "|".join(map(re.escape, prefixes)) + ")")
        return self.spark.createDataFrame([], schema) if rows is None else rows.where(wanted).drop(RUN)

    def contents(self, name: str) -> dict[str | None, str]:
        """Each run with rows in a table, None for the source table, and a mark that changes whenever its files do."""
        version = self._version(name)
        files: dict[str | None, list[str]] = {}
        written = self._written(name, version, TABLES[name])
        for path in written.inputFiles() if written is not None else []:
            folder, file = path.rsplit("/", 2)[1:]
            files.setdefault(folder.split("=", 1)[1], []).append(file)
        if not version and (found := self._folders.files(table_path(self.source, name))):
            files[None] = found
        return {run: hashlib.sha1("\n".join(sorted(own)).encode()).hexdigest() for run, own in files.items()}

    def source_is_folder(self, name: str) -> bool:
        """True when the source table is a folder of part files rather than one file."""
        return self._folders.is_dir(table_path(self.source, name))

    def has_run(self, name: str, run: str) -> bool:
        """Whether a run has added rows to a table. Its name is made of letters, digits, dots, dashes and underscores."""
        return self._folders.exists(f"{self._path(name, self._version(name))}/{RUN}={run}")

    def append(self, name: str, rows: DataFrame, run: str | Column, schema: StructType | None = None) -> None:
        """Add rows as the partition ``run``, in place of what it held. A column may give each row a run of its own.

        A run without any rows leaves its partition as it was.
        """
        self._write(name, self._version(name), rows.withColumn(RUN, F.lit(run) if isinstance(run, str) else run), schema)

    def _write(self, name: str, version: int, rows: DataFrame, schema: StructType | None, whole: bool = False) -> None:
        """Replace the partitions of the runs in ``rows``; with ``whole``, make the version and mark it as complete."""
        columns = [f.name for f in (schema or TABLES[name]).fields]
        writer = rows.select(*columns, RUN).write.partitionBy(RUN).mode("error" if whole else "overwrite")
        writer.option("partitionOverwriteMode", "static" if whole else "dynamic").parquet(self._path(name, version))

    def replace(self, name: str, rows: DataFrame, schema: StructType | None = None) -> None:
        """Write a table whole, as a new version in place of the one that this object read last.

        Rows keep the ``run`` that they came with, so that this run can still be repeated. Runs that others add while
        this one is under way are carried over. If somebody else has replaced the table since it was read, this fails,
        as it would undo their change.
        """
        version, runs = self._seen.pop(name, None) or (self._version(name), self._runs(name, self._version(name)))
        if self._version(name) != version:
            raise RuntimeError(f"{name} has a newer version than the one read; read it again")
        new = max(self._versions(name), default=0) + 1
        own = F.coalesce(RUN, F.lit("base")) if RUN in rows.columns else F.lit("base")
        self._write(name, new, rows.withColumn(RUN, own), schema, whole=True)
        if late := [r.split("=", 1)[1] for r in self._runs(name, version) - runs]:
            self._write(name, new, self._written(name, version, schema or TABLES[name]).where(F.col(RUN).isin(late)), schema)

    def rewrite(self, name: str, rows: DataFrame, changed: DataFrame, key: str) -> None:
        """Store a table of which only some rows were changed or removed, leaving the partitions without any of them alone.

        ``rows`` is the whole table as it shall be, with ``run``; ``changed`` has the ``run`` of each row that isn't as
        it was. Source tables are read-only, so the first change to one of their rows copies the table, with its rows dealt to
        BASE_PARTS partitions by ``key``: later changes touch only those of their keys.
        """
        runs = {r[0] for r in changed.select(RUN).distinct().collect()}
        if not runs:
            return
        if None not in runs:
            kept = self.save(f"{name}-rewritten", rows.where(F.col(RUN).isin(list(runs))).select(*TABLES[name].fieldNames(), RUN))
            version = self._version(name)
            self._write(name, version, kept, None)
            for run in runs - {r[0] for r in kept.select(RUN).distinct().collect()}:
                # a run without rows left stays as an empty partition, so that it still counts as done
                self.spark.createDataFrame([], TABLES[name]).write.mode("overwrite").parquet(f"{self._path(name, version)}/{RUN}={run}")
            return
        part = F.concat(F.lit("base-"), F.lpad(F.pmod(F.xxhash64(key), F.lit(BASE_PARTS)).cast("string"), 3, "0"))
        self.replace(name, rows.withColumn(RUN, F.coalesce(RUN, part)).hint("rebalance", F.col(RUN)))

    def save(self, name: str, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a job result (report, findings) as a new folder and read it back.

        Reading the written copy cuts the lineage, so later steps and retries
        after a lost executor start from stored data instead of recomputing.
        """
        path = f"{self.target}/results/{name}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("overwrite").parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(rows.schema).parquet(path)
