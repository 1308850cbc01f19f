"""Corpus jobs over a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import (
    archives,
    embeddings,
    importance,
    language,
    licenses,
    lines,
    mixing,
    near_duplicates,
    packing,
    periodic,
    personal_data,
    quality,
)
from tabulon.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = language.in_fold(F.col("doc_id"), 3, 1)
    model = language.train(docs.where(~held_out))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 4096 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_path(), 4096)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned without the labels of a held-out quarter."""
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = language.in_fold(F.col("doc_id"), 4, 2)
    weights = quality.train(docs.where(~held_out), labels.where(~held_out))
    return quality.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of all pages after a round through archives in the shared folder."""
    written = archives.write_page_archives(_table(spark, data_dir, "pages"), new_work_dir(spark, "page-archives"))
    return archives.read_page_archives(written).drop("payload", "url")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because many documents hold them."""
    found = lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, and in which place, each document appears in the mixture of sources."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "mix_tokens", "mix_weight", "mix_copy", "mix_position"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return embeddings.embedding_groups(_table(spark, data_dir, "embeddings"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of each document, and digests of all runs and of the text without repeats."""
    found = periodic.collapse_runs(docs)
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"]))
    longest = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, period = -longest["col1"], longest["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to resemble the benchmark's passages."""
    return importance.draw_like(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, found by patterns and by the span model."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    plain = F.filter("spans", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
