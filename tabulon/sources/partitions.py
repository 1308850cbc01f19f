"""Datasets whose partitions are replaced a few at a time.

Each change writes only the partitions it touches, into a new folder. A small entry then
names, for every partition, the folder that holds it now, so readers see a change whole or
not at all, and partitions that did not change keep their files. Entries carry the names of
the changes folded in; a change that a stopped job repeats is recognised by its name.

Of two writers that start from the same state, the one whose entry is older keeps its place;
the other is told so and starts over from the new state.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.sources.store import exists

ENTRY_SCHEMA = "version INT, token STRING, changes ARRAY<STRING>, folders MAP<STRING, STRING>, schema STRING"
PART = "part"


class PartitionedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _entries(self) -> DataFrame | None:
        log = f"{self.path}/_entries/*/*"
        if not exists(self.spark, log, ENTRY_SCHEMA):
            return None
        written = F.col("_metadata.file_modification_time")
        return self.spark.read.schema(ENTRY_SCHEMA).json(log).select("*", written.alias("written"))

    def head(self, version: int | None = None) -> Row | None:
        """The newest entry or that of an older version; None if there is none."""
        entries = self._entries()
        if entries is None:
            return None
        found = entries if version is None else entries.where(F.col("version") == version)
        return found.orderBy(F.desc("version"), "written", "token").first()

    def read(self, head: Row, parts: list[str] | None = None) -> DataFrame:
        """The rows of all partitions of an entry, or of the named ones that exist."""
        folders = [f for p, f in sorted(head.folders.items()) if parts is None or p in parts]
        schema = StructType.fromJson(json.loads(head.schema))
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def replace(self, rows: DataFrame, change: str, head: Row | None, touched: list[str] | None = None, sort_by: tuple[str, ...] = ()) -> bool:
        """Put ``rows``, which name their partition in the column ``part``, in place of old ones.

        ``touched`` lists the partitions of ``head`` that go, None all of them. Returns False
        if another writer has changed the store since ``head`` was read; nothing has changed
        then. Partitions are written in files of about equal size, however rows are dealt.
        """
        token = uuid.uuid4().hex[:12]
        folder = f"{self.path}/{token}"
        rows.hint("rebalance", PART).sortWithinPartitions(PART, *sort_by).write.partitionBy(PART).parquet(folder)
        kept = {} if touched is None or head is None else {p: f for p, f in head.folders.items() if p not in set(touched)}
        return self._enter(head, token, change, kept | self._written(folder), rows.drop(PART).schema)

    def _written(self, folder: str) -> dict[str, str]:
        """The folder of each partition below ``folder``; an empty dataset has none."""
        files = self.spark.read.schema(f"{PART} string").parquet(folder).inputFiles()
        found = {unquote(file).rsplit("/", 1)[0] for file in files}
        return {unquote(f.rsplit(f"/{PART}=", 1)[1]): f for f in found if f"/{PART}=" in f}

    def _enter(self, head: Row | None, token: str, change: str, folders: dict[str, str], schema: StructType) -> bool:
        version = head.version + 1 if head else 1
        changes = [*(head.changes if head else []), change]
        entry = self.spark.createDataFrame([(version, token, changes, folders, schema.json())], ENTRY_SCHEMA)
        entry.coalesce(1).write.json(f"{self.path}/_entries/{version:08d}/{token}")
        first = self._entries().where(F.col("version") == version).orderBy("written", "token").first()
        return first.token == token

    def branch(self, path: str) -> PartitionedStore:
        """A store of its own that starts with this one's partitions, without copying a file."""
        copy, head = PartitionedStore(self.spark, path), self.head()
        if head and not copy.head():
            copy._enter(None, uuid.uuid4().hex[:12], head.changes[-1], head.folders, StructType.fromJson(json.loads(head.schema)))
        return copy
