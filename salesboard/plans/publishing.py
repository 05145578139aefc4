"""Publish many dashboard refreshes at once, from several writers, without losing one.

A refresh is one committed part. Which commit number it gets is open; readers take the refresh that was requested last,
so a refresh that is published late never hides a newer one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesboard.operators.measures import TOTAL_LABEL
from salesboard.plans.refresh import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA, in_report_order
from salesboard.sources.storage import Commit, CommittedTable, run_token

WRITERS = 4
_RUN = "run_id"
_PUBLISHED = T.StructType([T.StructField(_RUN, T.LongType()), T.StructField("commit_number", T.LongType()), T.StructField("folder", T.StringType())])


def refresh_label(requested_micros: int, run_id: int) -> str:
    """A name that sorts refreshes by the time they were requested, then by run."""
    return f"{requested_micros:020d}-{run_id:020d}"


class RefreshWriter:
    """One of several writers to a store; it reads every commit of the others once."""

    def __init__(self, store: CommittedTable):
        self.log, self.numbers, self.next = store.log, {}, 1
        for number in range(1, store.version() + 1):
            self._note(self.log.read(number))

    def _note(self, commit: Commit) -> None:
        self.numbers.setdefault(commit.label, commit.number)
        self.next = commit.number + 1

    def publish(self, part: str, label: str) -> int:
        """The commit number of the refresh: that of an earlier commit with its label, or else the next free one."""
        while label not in self.numbers:
            commit = Commit(self.next, "append", part, label)
            self._note(commit if self.log.write(commit) else self.log.read(self.next))
        return self.numbers[label]


def publish_refreshes(history: DataFrame, refresh_runs: DataFrame, store: CommittedTable, writers: int = WRITERS) -> None:
    """Publish each run's rows of ``history`` (``run_id`` and the snapshot columns) as a commit of its own.

    Runs that are published already are left as they are. The rows are written in one go, one folder a run; then
    ``writers`` commit them at the same time, each its share.
    """
    known = RefreshWriter(store).numbers
    runs = refresh_runs.select(_RUN, F.unix_micros("requested_at").alias("at")).collect()  # one small row a refresh
    left = [(r[_RUN], label) for r in runs if (label := refresh_label(r["at"], r[_RUN])) not in known]
    if not left:
        return
    folder = f"{store.root}/parts/{run_token()}"
    wanted = history.where(F.col(_RUN).isin([run for run, _ in left])) if known else history
    wanted.repartition(_RUN).write.partitionBy(_RUN).parquet(folder)

    def work(share: list[tuple[int, str]]) -> None:
        writer = RefreshWriter(store)
        for run, label in share:
            writer.publish(f"{folder}/{_RUN}={run}", label)

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(work, [left[i::writers] for i in range(writers)]))


def current_refresh(store: CommittedTable) -> DataFrame:
    """What readers get: all reports of the refresh that was requested last, whatever was published after it."""
    newest = max(store.commits(), key=lambda c: c.label)
    return in_report_order(store.spark.read.schema(SNAPSHOT_SCHEMA).parquet(newest.part))


def published_refreshes(store: CommittedTable) -> DataFrame:
    """One row per published run: its commit, its size, its campaign total, and whether readers get it now."""
    commits = store.commits()
    newest = max((c.label for c in commits), default=None)
    rows = [(int(c.label[-20:]), c.number, c.part.rsplit("/", 1)[0]) for c in commits]
    current = next((run for (run, _, _), c in zip(rows, commits) if c.label == newest), None)
    listed = store.spark.createDataFrame(rows, _PUBLISHED)
    schema, found = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField(_RUN, T.LongType())]), None
    for folder in sorted({folder for _, _, folder in rows}):  # one for each time refreshes were published
        part = store.spark.read.schema(schema).parquet(folder).select(_RUN, *SNAPSHOT_COLUMNS).join(listed.where(F.col("folder") == folder), _RUN)
        found = part if found is None else found.unionByName(part)
    found = store.spark.createDataFrame([], schema).join(listed, _RUN) if found is None else found
    total = (F.col("report") == "campaign") & (F.col("bucket") == TOTAL_LABEL)
    return found.groupBy(_RUN, "commit_number").agg(
        F.count("*").alias("snapshot_rows"), F.max(F.when(total, F.col("total_sales"))).alias("total_sales"),
        F.max(F.when(total, F.col("total_cash"))).alias("total_cash"),
    ).withColumn("is_current", F.col(_RUN) == F.lit(current)).orderBy(_RUN)
