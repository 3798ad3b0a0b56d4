"""Stored tables: generation-partitioned Parquet with a small commit log.

A table is a folder.  Each write appends a new ``generation=<id>`` partition (plus
folders ``by_<column>`` for its own partition columns) and, only after Spark has committed the data
files, appends one record to the table's ``_commits`` log (JSON Lines written by
Spark).  Readers take the latest committed generation, so

* a write replaces the table's rows and schema for every later reader, while an append
  adds rows that :meth:`Warehouse.read_appended` returns with the earlier ones;
* a write stopped part way (a lost driver, a failed job) leaves an uncommitted
  generation that no reader ever sees, and a rerun simply commits a new one;
* no job overwrites a path it reads.  Earlier generations stay until they are pruned;
  :meth:`Warehouse.prune` removes only data that the same object wrote, so generations of
  earlier processes are left to an operator.

The data files keep the partition columns too.  Folder names hold a marked copy, since a
folder name alone cannot tell an empty string from NULL.

Generation ids start with the commit clock in nanoseconds, so they sort by time.
The folder root comes from the caller; :func:`shared_root` reads the shared folder
a cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GENERATION = "generation"
COMMIT_SCHEMA = ("table_name STRING, generation STRING, run_id STRING, schema_json STRING, "
                 "partition_by STRING, is_empty BOOLEAN, committed_at TIMESTAMP, "
                 "attempt_id STRING, attempt_started_at TIMESTAMP, note STRING, "
                 "appended BOOLEAN")
PRUNED_SCHEMA = "table_name STRING, generation STRING"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for tables")
    return root.rstrip("/")


def folder_key(folder: str) -> str:
    """A short stable name for an input folder, used to keep its warehouse apart."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


@dataclass(frozen=True)
class Attempt:
    """One start of a run.  A run that is started again keeps its run id in a new attempt."""

    run_id: str
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))


def new_generation() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Named, generation-versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commits made through this object by generation: reading one back needs no log.
        self._own: dict[str, dict] = {}
        # Table of every generation that this object began to write and has not pruned.
        self._begun: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> str:
        return f"{self.path(name)}/_commits"

    def _commit_log(self, name: str) -> DataFrame | None:
        return self._log(self._commits(name), COMMIT_SCHEMA)

    def all_commits(self) -> DataFrame | None:
        """The commit records of every table named ``<layer>/<table>``; None if there are none."""
        return self._log(f"{self.root}/*/*/_commits", COMMIT_SCHEMA)

    def pruned(self) -> DataFrame | None:
        """Table and generation of all data removed by :meth:`prune`; None if there is none."""
        return self._log(f"{self.root}/_pruned", PRUNED_SCHEMA)

    def _log(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).json(path)
        except Exception as exc:  # the log does not exist until the first commit
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def last_commit(self, name: str, generation: str | None = None) -> dict | None:
        """The latest commit record of a table, or that of one generation; None if there is none.

        The log is read each time, so commits of other writers are seen.
        """
        log = self._commit_log(name)
        if log is None:
            return None
        if generation is not None:
            log = log.where(F.col(GENERATION) == generation)
        rows = log.orderBy(F.col("generation").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = (),
              attempt: Attempt | None = None, note: str | None = None,
              appended: bool = False) -> str:
        """Write ``df`` as a new generation of table ``name`` and commit it.

        The commit record keeps the attempt that wrote it and a note.  With ``appended``
        the generation adds to those before it.
        """
        gen = new_generation()
        self._begun[gen] = name
        folders = {f"by_{c}": F.concat(F.lit("="), F.col(c).cast("string")) for c in partition_by}
        (df.withColumns({GENERATION: F.lit(gen), **folders})
         .write.mode("append").option("compression", "zstd")
         .partitionBy(GENERATION, *folders)
         .parquet(self.path(name)))
        is_empty = self._files(name, gen, df.schema) is None
        if is_empty:
            # Spark creates no folder for a generation without rows; SQL text that reads the
            # table needs a file with its columns.
            inside = "".join(f"/{f}=__HIVE_DEFAULT_PARTITION__" for f in folders)
            (self.spark.createDataFrame([], df.schema).coalesce(1)
             .write.parquet(f"{self.path(name)}/{GENERATION}={gen}{inside}"))
        record = [(name, gen, attempt and attempt.run_id, df.schema.json(),
                   json.dumps(list(partition_by)), is_empty,
                   dt.datetime.now(dt.timezone.utc), attempt and attempt.id,
                   attempt and attempt.started_at, note, appended)]
        (self.spark.createDataFrame(record, COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").json(self._commits(name)))
        self._own[gen] = dict(zip([c.split()[0] for c in COMMIT_SCHEMA.split(", ")], record[0]))
        return gen

    def _files(self, name: str, gen: str, schema: T.StructType) -> DataFrame | None:
        """The files of one generation, or None if it has no folder."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{GENERATION}={gen}")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return None

    def prune(self, keep: int) -> None:
        """Remove the data of generations older than each table's ``keep`` newest committed ones.

        Unfinished writes older than those go too.  Only generations written through this
        object are removed; commit records stay, so the history of runs loses nothing.
        """
        if keep < 1:
            raise ValueError("at least one generation must be kept")
        commits = self.all_commits()
        if commits is None:
            return
        newest = Window.partitionBy("table_name").orderBy(F.desc(GENERATION))
        oldest_kept = {r.table_name: r.generation for r in
                       commits.withColumn("_nth", F.row_number().over(newest))
                       .where(F.col("_nth") == keep).select("table_name", GENERATION).collect()}
        old = [(name, gen) for gen, name in self._begun.items() if gen < oldest_kept.get(name, "")]
        if not old:
            return
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name, gen in old:
            path = hadoop.Path(f"{self.path(name)}/{GENERATION}={gen}")
            path.getFileSystem(conf).delete(path, True)
        (self.spark.createDataFrame(old, PRUNED_SCHEMA)
         .coalesce(1).write.mode("append").json(f"{self.root}/_pruned"))
        for _, gen in old:
            del self._begun[gen]

    def exists(self, name: str) -> bool:
        return self.last_commit(name) is not None

    def read(self, name: str, generation: str | None = None) -> DataFrame:
        """The rows of the latest or a given committed generation, as they were written.

        A generation that was written with rows but has lost its folder raises an error.
        """
        commit = self._own.get(generation) or self.last_commit(name, generation)
        if commit is None:
            raise FileNotFoundError(f"table {name!r} has no committed generation")
        schema = T.StructType.fromJson(json.loads(commit["schema_json"]))
        if commit["is_empty"]:
            return self.spark.createDataFrame([], schema)
        # Only the generation's own folder is listed, however many generations exist.
        df = self._files(name, commit["generation"], schema)
        if df is None:
            raise FileNotFoundError(
                f"files of table {name!r}, generation {commit['generation']}, are missing")
        return df.select(*[F.col(f.name) for f in schema.fields])

    def read_appended(self, name: str) -> DataFrame:
        """The rows of the last full write and of all appends since, with their ``generation``."""
        log = self._commit_log(name)
        commits = [] if log is None else log.orderBy(GENERATION).collect()
        if not commits:
            raise FileNotFoundError(f"table {name!r} has no committed generation")
        full = [i for i, c in enumerate(commits) if not c.appended]
        commits = commits[full[-1] if full else 0:]
        schema = T.StructType.fromJson(json.loads(commits[-1].schema_json)).add(GENERATION, "string")
        folders = [f"{self.path(name)}/{GENERATION}={c.generation}" for c in commits
                   if not c.is_empty]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.path(name))
                .parquet(*folders))

    def sql_source(self, name: str) -> str:
        """SQL text reading the latest committed generation, resolved again on every read."""
        commit = self.last_commit(name)
        if commit is None:
            raise FileNotFoundError(f"table {name!r} has no committed generation")
        schema = T.StructType.fromJson(json.loads(commit["schema_json"]))
        cols = ", ".join(f"`{f.name}`" for f in schema.fields)
        return (f"(SELECT {cols} FROM parquet.`{self.path(name)}` WHERE {GENERATION} = "
                f"(SELECT max(generation) FROM json.`{self._commits(name)}`))")
