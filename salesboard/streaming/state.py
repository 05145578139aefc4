"""Per-micro-batch state kept as Parquet parts, safe under replays and restarts.

A streaming query records its progress in its checkpoint. Its ``foreachBatch``
handler writes what the batch contributes under ``batch_id=N``, overwriting
that folder, so a batch that Spark runs again after a failure replaces its own
earlier output instead of adding to it. Readers take the union of all parts.

Parts accumulate, so every so many batches ``compact`` rewrites everything up
to a finished batch as one committed part (optionally reduced, e.g. to one row
per order) labelled with that batch id; readers then take the compacted part
plus the later batches. Batch folders are left in place, so a reader that needs
an older view can still rebuild it, and a compaction that stops part-way is
never committed and never read.

``start_keyed`` starts queries whose state Spark keeps by key, such as every order's payments. Spark's default store
holds all of it in the executors' heap, which history outgrows; RocksDB keeps it on disk with a bounded cache. The keys
stay in as many partitions as the query first started with, so a long history has to be dealt to more of them then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesboard.sources.storage import CommittedTable

STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def start_keyed(spark: SparkSession, writer: DataStreamWriter, tasks: int = 1) -> StreamingQuery:
    """Start a query with its keyed state on disk, unless the session names a store of its own.

    Its keys are dealt to ``tasks`` partitions, or to the session's number if that is larger. A query takes over the
    session's settings as it starts, so they are put back at once.
    """
    own_store = spark.conf.get(next(iter(STORE_SETTINGS)), None) is not None
    added = {} if own_store else {k: v for k, v in STORE_SETTINGS.items() if spark.conf.get(k, None) is None}
    partitions = spark.conf.get(PARTITIONS)
    for name, value in added.items():
        spark.conf.set(name, value)
    if tasks > int(partitions):
        spark.conf.set(PARTITIONS, str(tasks))
    try:
        return writer.start()
    finally:
        for name in added:
            spark.conf.unset(name)
        if tasks > int(partitions):
            spark.conf.set(PARTITIONS, partitions)


class BatchParts:
    """A folder of per-batch parts: ``root/batch_id=N``, plus committed compactions."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 reducer: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.reducer = reducer
        self.compacted = CommittedTable(spark, f"{self.root}/_compacted")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def _raw(self) -> DataFrame | None:
        full = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(full).parquet(self.root)
        except Exception as err:  # no batch has written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Union of all parts (only those of batches before ``before_batch`` if given)."""
        raw = self._raw()
        label = self.compacted.latest_label()
        upto = int(label) if label is not None else None
        if upto is not None and before_batch is not None and before_batch <= upto:
            upto = None  # an older view than the compaction: rebuild it from the batch parts
        pieces = []
        if upto is not None:
            pieces.append(self.compacted.read(self.schema).select(*self.schema.fieldNames()))
        if raw is not None:
            if upto is not None:
                raw = raw.where(F.col("batch_id") > F.lit(upto))
            if before_batch is not None:
                raw = raw.where(F.col("batch_id") < F.lit(before_batch))
            pieces.append(raw.select(*self.schema.fieldNames()))
        if not pieces:
            return self.spark.createDataFrame([], self.schema)
        out = pieces[0]
        for p in pieces[1:]:
            out = out.unionByName(p)
        return out

    def compact(self, upto_batch: int) -> None:
        """Rewrite all parts up to and including ``upto_batch`` as one committed part."""
        merged = self.read(before_batch=upto_batch + 1)
        if self.reducer is not None:
            merged = self.reducer(merged)
        self.compacted.replace(merged.select(*self.schema.fieldNames()), label=str(upto_batch))

    def maybe_compact(self, batch_id: int, every: int) -> None:
        """Compact the finished batches before ``batch_id`` every ``every`` batches."""
        if every and batch_id > 0 and batch_id % every == 0:
            self.compact(batch_id - 1)
