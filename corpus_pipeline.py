"""Prepares documents for training: from raw rows to packed token sequences.

Each stage takes (spark, docs, data_dir) and returns what the next one reads. All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import language, lines, mixing, near_duplicates, packing
from tabulon.llm.queries import tokenizer_path
from tabulon.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; ``lang`` becomes the predicted one."""
    rows = docs.select("text", F.struct("*").alias("row"))
    found = language.predict(rows, language.train(docs), keep=("row",))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select(
        *[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns]
    )


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that many documents repeat."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = lines.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*rest).alias("row")), keep=("doc_id", "row"))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    place = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": length}
    return found.select(*[place.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of small sources repeated so that sources reach their temperature weights."""
    return mixing.mix_sources(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of similar documents."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each is written before the next reads it."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
