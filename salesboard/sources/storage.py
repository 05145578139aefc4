"""Where jobs keep what they write, and tables that readers never see half-written.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session). Only a local session with no such setting gets a
folder of its own, as tests do; on a cluster a missing setting is an error,
because a machine-local folder would not survive the loss of that machine.

``CommittedTable`` is a folder of immutable parts plus a commit log. A writer
first writes a complete part, then a small commit record naming it under the
next number; readers follow the numbers and read only committed parts. A part
is never modified, so a reader sees either the state before a commit or after
it, and a writer that stops part-way leaves only an uncommitted part that
nobody reads. A number is given once: of two writers that want it, one takes
the next. So commits have one order, whatever the writers' clocks say.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import threading
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="salesboard-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *names: str) -> str:
    """A location for ``names`` under the work folder."""
    return "/".join([work_root(spark), "salesboard", *names])


def run_token() -> str:
    """A sortable, unique name for one run's output."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the work folder and read them again: what follows neither computes them twice nor depends on
    the executors that made them."""
    path = work_path(rows.sparkSession, name, run_token())
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Commit:
    """``replace`` makes ``part`` the whole contents, ``append`` adds it; ``label`` is the writer's own."""

    number: int
    kind: str
    part: str
    label: str | None = None


class CommitConflict(RuntimeError):
    """Another writer committed first."""


class CommitLog:
    """Numbered records, one small file each, without gaps from 1 on.

    A record gets its name by a rename, which HDFS refuses if the name is taken. A local folder would overwrite, so the
    writers of a process take turns and look first.
    """

    _turn = threading.Lock()

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._conf, self.folder = spark._jvm, spark._jsc.hadoopConfiguration(), folder

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _files(self):
        return self._path("x").getFileSystem(self._conf)

    def last_number(self) -> int:
        """The number of the last record, found by looking for a few of them."""
        files, high = self._files(), 1
        there = lambda number: files.exists(self._path(f"{number:012d}.json"))
        while there(high):
            high *= 2
        low = high // 2
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if there(middle) else (low, middle)
        return low

    def read(self, number: int) -> Commit:
        stream = self._files().open(self._path(f"{number:012d}.json"))
        try:
            return Commit(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def newest_first(self) -> Iterator[Commit]:
        yield from map(self.read, range(self.last_number(), 0, -1))

    def write(self, commit: Commit) -> bool:
        """Store the record under its number; False if the number is taken."""
        draft, path, files = self._path(f"_{uuid.uuid4().hex}"), self._path(f"{commit.number:012d}.json"), self._files()
        if files.exists(path):
            return False
        stream = files.create(draft, True)
        stream.write(bytearray(json.dumps(asdict(commit)).encode()))
        stream.close()
        with self._turn:
            if not files.exists(path) and files.rename(draft, path):
                return True
        files.delete(draft, False)
        if not files.exists(path):
            raise OSError(f"cannot write commit {commit.number} to {self.folder}")
        return False


class CommittedTable:
    """A table of immutable Parquet parts made visible by commit records.

    ``append`` adds a part to the current contents; ``replace`` makes a part the whole contents.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_log")

    def commits(self) -> list[Commit]:
        """The commits that make up the current contents, oldest first; older ones are not read."""
        live: list[Commit] = []
        for commit in self.log.newest_first():
            live.append(commit)
            if commit.kind == "replace":
                break
        return live[::-1]

    def parts(self) -> list[str]:
        """Committed parts that make up the current contents."""
        return [c.part for c in self.commits()]

    def version(self) -> int:
        """The number of the last commit, 0 before the first."""
        return self.log.last_number()

    def exists(self) -> bool:
        return self.version() > 0

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        parts = self.parts()
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"no committed data in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*parts)

    def latest_label(self) -> str | None:
        """The label of the last commit, if any."""
        number = self.version()
        return self.log.read(number).label if number else None

    def commit(self, part: str, kind: str, label: str | None = None, after: int | None = None) -> int:
        """Make a finished part visible under the next free number, and return that.

        With ``after``, it has to be the number after that version; ``CommitConflict`` if another commit has it.
        """
        number = (self.version() if after is None else after) + 1
        while not self.log.write(Commit(number, kind, part, label)):
            if after is not None:
                raise CommitConflict(f"{self.root} has changed since version {after}")
            number += 1
        return number

    def _add(self, df: DataFrame, kind: str, label: str | None, after: int | None) -> str:
        part = f"{self.root}/parts/{run_token()}"
        df.write.mode("errorifexists").parquet(part)
        self.commit(part, kind, label, after)
        return part

    def append(self, df: DataFrame, label: str | None = None, after: int | None = None) -> str:
        return self._add(df, "append", label, after)

    def replace(self, df: DataFrame, label: str | None = None, after: int | None = None) -> str:
        return self._add(df, "replace", label, after)


def write_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Write ``df`` partitioned by ``partition_column``, replacing only the partitions it contains.

    Rows are clustered by the partition column first, so each partition is
    written by one task as one file instead of one file per task.
    """
    (
        df.repartition(partition_column).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )
