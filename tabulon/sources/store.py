"""Versioned datasets with an idempotent commit log, on shared storage.

A store keeps numbered versions of one or more named Parquet datasets, each in
a folder of its own (``v00000003-<token>/<part>``), and a commit log with one
small JSON dataset per version (``_commits/00000003``) naming that folder and
the batch ids folded into it. Of two writers that race for a version one
commits; the other's data is never read. Spark's file
committer publishes a dataset's files only when its write job commits, and a
version counts only once its commit entry is there, so a job that stops midway
leaves the last committed version intact, and replaying a committed batch id is
a no-op. Readers always see one consistent version of every part.

Everything goes through the DataFrame reader and writer, so the store works on
any file system Spark can write to.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version INT, folder STRING, batches ARRAY<STRING>, parts ARRAY<STRING>"


def exists(spark: SparkSession, path: str, schema: str) -> bool:
    """Whether a dataset was written at ``path``; resolving a missing path fails eagerly."""
    try:
        spark.read.schema(schema).json(path)
    except AnalysisException:
        return False
    return True


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> list[dict]:
        log = f"{self.path}/_commits/*"
        if not exists(self.spark, log, COMMIT_SCHEMA):
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(log).collect()
        return sorted((r.asDict(recursive=True) for r in rows), key=lambda c: c["version"])

    def _write_commit(self, version: int, folder: str, batch_id: str, parts: list[str]) -> None:
        entry = self.spark.createDataFrame([(version, folder, [batch_id], sorted(parts))], COMMIT_SCHEMA)
        # "errorifexists": two writers racing for one version cannot both commit it.
        entry.coalesce(1).write.mode("errorifexists").json(f"{self.path}/_commits/{version:08d}")

    def committed_batches(self) -> set[str]:
        done: set[str] = set()
        for c in self._commits():
            done.update(c["batches"])
        return done

    def latest_version(self) -> int:
        commits = self._commits()
        return commits[-1]["version"] if commits else 0

    def read(self, part: str, batch_id: str | None = None) -> DataFrame | None:
        """A part of the latest version, or of the one that folded in ``batch_id``."""
        found = [c for c in self._commits() if batch_id is None or batch_id in c["batches"]]
        return self.spark.read.parquet(f"{self.path}/{found[-1]['folder']}/{part}") if found else None

    def commit(self, parts: dict[str, DataFrame], batch_id: str) -> bool:
        """Write every part as the next version and commit it under ``batch_id``.

        Returns False, writing nothing, when the batch id is already committed.
        The new version's data is written before its commit entry, so a stop at
        any point leaves either the old or the new version visible, never a mix.
        """
        if batch_id in self.committed_batches():
            return False
        version = self.latest_version() + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        for name, df in parts.items():
            df.write.parquet(f"{self.path}/{folder}/{name}")
        self._write_commit(version, folder, batch_id, list(parts))
        return True


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new dataset and read it back; an existing one is an error."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
