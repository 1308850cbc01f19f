"""A stored table of current cells that takes in landed records batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import clean_code
from tabulon.operators.cells import CARRIED, CELL_KEY, CURRENT_COLUMNS, LOAD_ORDER, dealt_by_series, finish_cells, keyed
from tabulon.sources.partitions import PART, PartitionedStore

# What a cell's rows add up to: first load time, range of texts, and whether one was NULL.
PAST = {"first_loaded": F.min, "low_dt": F.min, "high_dt": F.max, "null_dt": F.max}


def _records(batch: DataFrame) -> DataFrame:
    """Landed rows in the form of stored cells."""
    missing = {c: F.lit(None).cast("string") for c in CARRIED if c not in batch.columns}
    past = {"first_loaded": F.col("loaded_at"), "low_dt": F.col("DT"), "high_dt": F.col("DT"), "null_dt": F.col("DT").isNull()}
    return keyed(batch.withColumns(missing)).select(*CELL_KEY, *LOAD_ORDER, *CARRIED, *[c.alias(n) for n, c in past.items()])


def _newest(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    newest = F.max(F.struct(*LOAD_ORDER, *CARRIED)).alias("newest")
    merged = dealt_by_series(rows, count).groupBy(*keys, *CELL_KEY).agg(newest, *[how(n).alias(n) for n, how in PAST.items()])
    return merged.select(*keys, *CELL_KEY, "newest.*", *PAST)


def _with_history(stored: DataFrame) -> DataFrame:
    revised = (F.col("low_dt") != F.col("high_dt")) | (F.col("null_dt") & F.col("low_dt").isNotNull())
    return finish_cells(stored).withColumn("revised", F.coalesce(revised, F.lit(False))).drop("low_dt", "high_dt", "null_dt")


def current_cells_with_history(obs: DataFrame) -> DataFrame:
    """``current_cells`` with ``first_loaded``, a cell's first load time, and ``revised``: whether its DT ever differed."""
    return _with_history(_newest(_records(obs)))


class CellTable:
    """The newest row of every cell, kept in hash buckets.

    A merge reads and writes only the buckets in which its records fall. It keeps, per
    cell, the row latest in (loaded_at, request_seq, rec_pos); this gives the same table
    for any order and size of batches, for repeated batches and for records landed twice.
    A merge shows as a whole or not at all, a batch whose name was merged before is passed
    over, and of two merges at once the later one starts over on the other's result.

    Cells of one table and area share a bucket, so the batch of one request touches few.
    ``buckets`` is set when the table is made and defaults to the session's number of
    shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.store = PartitionedStore(spark, path)

    def merge(self, batch: DataFrame, batch_id: str) -> bool:
        """Merge observation rows; returns False if a batch of this name was merged before."""
        records = _records(batch)
        while True:
            head = self.store.head()
            if head and batch_id in head.changes:
                return False
            # A bucket is named by its number and the number of buckets.
            buckets = int(next(iter(head.folders)).split("-")[1]) if head and head.folders else self.buckets
            bucket = F.concat_ws("-", F.pmod(F.xxhash64("TBL_ID", "C1"), F.lit(buckets)), F.lit(buckets))
            rows, touched = records.withColumn(PART, bucket), None
            # Counted by the codes as landed, so that few are cleaned.
            sizes = batch.groupBy("TBL_ID", "C1").count().withColumn("C1", clean_code("C1")).groupBy(bucket.alias(PART)).agg(F.sum("count"))
            found = dict(map(tuple, sizes.collect()))
            count = sum(found.values())
            if head:
                touched = list(found)
                stored = self.store.read(head, touched)
                count += stored.count()
                rows = rows.unionByName(stored.withColumn(PART, bucket))
            merged = _newest(rows, PART, count=count)
            if self.store.replace(merged, batch_id, head, touched, sort_by=("TBL_ID", "ITM_ID", "PRD_DE")):
                return True

    def branch(self, path: str) -> CellTable:
        """A table of its own that starts with this one's cells, without copying them."""
        self.store.branch(path)
        return CellTable(self.spark, path, self.buckets)

    def changed_cells(self, before: Row, after: Row) -> DataFrame:
        """Cells that are new or have another DT in the state ``after`` than in ``before``.

        Returns the cell key, before and after. Only buckets written in between are read.
        """
        buckets = [b for b, folder in after.folders.items() if before.folders.get(b) != folder]
        sides = [
            self.store.read(head, buckets).select(*CELL_KEY, F.struct("DT").alias("row"), F.lit(new).alias("new"))
            for head, new in ((before, False), (after, True))
        ]
        both = dealt_by_series(sides[0].union(sides[1])).groupBy(*CELL_KEY).agg(
            *[F.max(F.when(F.col("new") == new, F.col("row"))).alias(name) for name, new in (("before", False), ("after", True))]
        )
        return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
            *CELL_KEY, F.col("before.DT").alias("before"), F.col("after.DT").alias("after")
        )

    def current_cells(self, head: Row | None = None) -> DataFrame:
        """All columns of ``current_cells_with_history``, as of now or of an older state."""
        head = head or self.store.head()
        if head is None:
            raise RuntimeError(f"no batch was merged into the cell table at {self.store.path}")
        return _with_history(self.store.read(head))

    def current(self) -> DataFrame:
        """The published columns of current cells."""
        return self.current_cells().select(*CURRENT_COLUMNS)
