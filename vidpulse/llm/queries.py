"""Jobs over a folder of training-data tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm import (bpe, line_templates, mixing, quality, search, secret_scan, simhash, token_alignment,
                          toxicity, url_filter, vector_dups)
from vidpulse.llm.secret_scan import KINDS
from vidpulse.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def recurring_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines left that no earlier document has, and how long its text was."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return line_templates.drop_recurring_lines(docs)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by fixed pattern, a digest of those, and all spans."""
    found = secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(fixed), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A calibrated quality score for every document."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which a training run reads the documents, with small sources read up to twice."""
    return mixing.mixture(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of their decoded text."""
    found = bpe.encode_and_decode(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and the group it is in."""
    return vector_dups.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each document whose id is divisible by 20."""
    docs = _table(spark, tables_dir, "documents")
    return search.similar_documents(docs, docs.where("doc_id % 20 = 0"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"))
