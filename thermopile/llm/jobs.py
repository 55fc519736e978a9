"""Corpus jobs over the tables of a folder, each ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.llm import classifier, infill, mixing, neardup, packing, passages, quality, sharding, toxicity, warc
from thermopile.sources.tables import read_table

DIGEST_SHINGLE_WORDS = 4


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder`` or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "times")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every document's token pieces."""
    return packing.pack_pieces(read_table(spark, data_dir, "documents"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents"), DIGEST_SHINGLE_WORDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of repetition and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.judge_quality(docs).select("doc_id", "quality.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages that occur more than once."""
    cut = passages.cut_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    found = F.col("passages")
    return cut.select("doc_id", found["n_bytes"].alias("n_bytes"), found["n_removed"].alias("n_removed"),
                      found["n_spans"].alias("n_spans"), F.sha2(found["kept"], 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training shard for every document; shards have equal row counts, and copies share one."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.concat_ws(" ", F.xxhash64(text), F.crc32(text), F.octet_length(text)).alias("copy_of"))
    return sharding.balanced_shards(docs, "copy_of").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back record by record."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.col("html").alias("payload"))
    return warc.read_records(warc.archive_pages(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document, from heuristics without labels."""
    return classifier.score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document rearranged to fill in its middle, and of the text restored from that."""
    found = infill.fill_in_middle(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "infill.*")
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infill.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned toxicity score for every document; a fifth of the labels is held out."""
    held_out = (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return toxicity.score_toxicity(docs, labels).drop("text")
