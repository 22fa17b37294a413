"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfwise.llm.decontaminate import find_leaks
from shelfwise.llm.language import identify, learn_profiles
from shelfwise.llm.near_dedup import near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.secrets import find_secrets, redacted
from shelfwise.sources.sinks import shared_dir


def _row_key() -> Column:
    """A name for each row: its doc_id may be missing, or shared with another text."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; give the others the language of their text, if any is known.

    Later stages go by it: sequences hold one language each.
    """
    found = identify(docs.where(F.col("text").rlike(r"\p{L}")), learn_profiles(docs))
    return found.withColumn("lang", F.coalesce(F.nullif("lang_pred", F.lit("und")), "lang")).select(docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Put the rows' keys in the place of their doc_id."""
    return docs.withColumn("doc_id", _row_key())


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows whose keys are given as doc_id."""
    return docs.join(keys.select(F.col("doc_id").alias("_row_key")).distinct(), _row_key() == F.col("_row_key"), "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each repeated row.

    Documents without words have no near-duplicates and stay.
    """
    copies = near_duplicates(_with_row_key(docs)).where("not kept")
    return _without(docs, copies).dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items; those without text stay."""
    return _without(docs, find_leaks(_with_row_key(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; all documents stay."""
    masked = find_secrets(docs).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay what is left out in sequences of 2048 tokens, each of one language."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), apart="lang")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written to the shared folder.

    Columns besides doc_id, text, lang and n_chars pass through all stages but
    the last.  An empty table gives an empty result.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
