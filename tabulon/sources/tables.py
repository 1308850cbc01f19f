"""Readers for the landed tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "observations",
    "requests",
    "payloads",
    "stat_tables",
    "areas",
    "hierarchy_codes",
    "member_sets",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    A large table stored as one file with few row groups would otherwise run all
    per-row work (cleaning, parsing, map-side aggregation) in one or two tasks.
    The rows are hash-partitioned on ``keys``, a near-unique record identity: the
    split is even, copies of a record meet in one task (so the map-side
    aggregation collapses them), and unlike round-robin it needs no sort of the
    rows to stay deterministic when a task is retried. Tables stored as many
    files already have enough splits and are left as they are, so on a cluster
    this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_records(read_table(spark, data_dir, "observations"))


def spread_records(obs: DataFrame) -> DataFrame:
    return spread(obs, ["request_seq", "rec_pos"])


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "payloads"), ["request_seq", "attempt"])


def landed_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path``: path, length and an entry that changes with the file.

    The listing is read as a binary-file dataset without its content, so no file is opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    entry = F.concat_ws("|", "path", F.col("length").cast("string"), F.unix_micros("modificationTime").cast("string"))
    return files.select("path", "length", entry.alias("entry"))


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of the files under ``path``: names, sizes and modification times.

    Any landed change to the table changes the digest. The listing is folded into
    order-independent XORs of two hashes per file.
    """
    r = landed_files(spark, path).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"),
        F.coalesce(F.bit_xor(F.xxhash64("entry")), F.lit(0)).alias("x"),
        F.coalesce(F.bit_xor(F.hash("entry")), F.lit(0)).alias("y"),
    ).first()
    return f"{r['n']:x}-{r['bytes']:x}-{r['x'] & (2**64 - 1):016x}-{r['y'] & (2**32 - 1):08x}"


def stat_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_tables")


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas")


def hierarchy_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hierarchy_codes")


def member_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_sets")
