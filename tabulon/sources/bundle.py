"""Report bundles: named datasets under a dated folder, with a manifest.

A bundle holds a job's raw extracts and then its report views, each written as
its own Parquet dataset; the manifest lists position, name, path, row count and
display headers so a reader can present the tables in order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UNSAFE = re.compile(r'[\\/:*?"<>|\s]+')

MANIFEST_SCHEMA = "position int, name string, kind string, path string, rows long, headers string"


def safe_name(name: str) -> str:
    """A path-safe version of a dataset name."""
    s = _UNSAFE.sub("_", name.strip()).strip("._")
    return s or "table"


def bundle_folder(root: str, subdir: str, prefix: str, run_date: date) -> str:
    return f"{root.rstrip('/')}/{safe_name(subdir)}/{safe_name(prefix)}_{run_date:%Y%m%d}"


def write_report_bundle(
    spark: SparkSession,
    root: str,
    subdir: str,
    prefix: str,
    run_date: date,
    raw: Sequence[tuple[str, DataFrame]] = (),
    views: Sequence[tuple[str, DataFrame]] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write raw extracts, then views, and return the manifest DataFrame.

    ``partition_by`` columns present in a dataset become directory partitions, so
    readers of one table or segment prune the rest.
    """
    folder = bundle_folder(root, subdir, prefix, run_date)
    entries = []
    pos = 0
    for kind, items in (("raw", raw), ("view", views)):
        for name, df in items:
            pos += 1
            path = f"{folder}/{pos:03d}_{safe_name(name)}"
            parts = [c for c in partition_by if c in df.columns]
            # Rows are dealt by partition in tasks of about equal size, so files follow the data.
            w = (df.hint("rebalance", *parts) if parts else df).write.mode("overwrite")
            if parts:
                w = w.partitionBy(*parts)
            w.parquet(path)
            rows = spark.read.parquet(path).count()
            headers = {f.name: f.metadata.get("header") for f in df.schema.fields if f.metadata.get("header")}
            entries.append((pos, name, kind, path, rows, json.dumps(headers, ensure_ascii=False)))
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest").orderBy(F.col("position"))
