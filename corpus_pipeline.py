"""From raw documents to packed training sequences, in five stored stages.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns one row per training
sequence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermopile.llm.jobs import tokenizer_file
from thermopile.llm.mixing import training_order
from thermopile.llm.neardup import keep_one_of_each
from thermopile.llm.packing import packed_sequences
from thermopile.llm.passages import keep_unrepeated_text
from thermopile.llm.quality import keep_good_texts
from thermopile.llm.work import Workspace
from thermopile.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return keep_unrepeated_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents by source weight, in training order."""
    return training_order(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of the documents into training sequences."""
    return packed_sequences(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` of ``data_dir`` through all stages."""
    work = Workspace(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir))
    return docs
