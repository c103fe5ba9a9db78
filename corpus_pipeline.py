"""From raw documents to training tokens: filter, clean, deduplicate, mix, encode.

Each stage takes the documents that the one before it left, and the folder
of tables for what else it needs (labels).  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vidpulse.llm import bpe, line_templates, mixing, simhash, toxicity
from vidpulse.session import finish
from vidpulse.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave each line template in one document only; all documents stay."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group whose fingerprints lie within three bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Read small sources up to twice, every document at least once, in mixed blocks."""
    return mixing.mix_documents(docs, max_repeats=2.0)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with the text that they decode to."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it, and its other copies removed."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = finish(spark, partial(stage, spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
