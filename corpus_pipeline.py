"""From raw documents to token ids: quality rules, line and near-duplicate removal, benchmark
decontamination and encoding, each stage written before the next one starts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import bpe, decontaminate, lines, quality, simhash
from stratus.llm.storage import stored
from stratus.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with texts that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those with nothing else in them go."""
    cleaned = lines.without_later_copies(docs)
    return _measured(cleaned.filter("n_removed_lines = 0 or text rlike '[^ \\\\t-\\\\r]'").drop("n_removed_lines"))


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return simhash.keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return _measured(decontaminate.remove_passages(docs, read_table(spark, tables_dir, "benchmark")))


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of texts, packed as unsigned 32-bit integers."""
    encoded = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup), ("decontamination", decontamination), ("encoding", encoding)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
