"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before has kept.  All
but the last return the columns of ``documents``; the last returns packed pieces.  :func:`run` writes the
result of every stage as a table, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspace.llm import jobs, mixing, packing, quality, repeats, simhash
from tallyspace.llm.token_ids import read_tokenizer
from tallyspace.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    _, model = jobs.document_statistics(docs, jobs.read_table(spark, tables_dir, "labels"))
    return docs.where(quality.score(quality.statistics("text"), model) >= jobs.MIN_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 and more words that an earlier document has, too."""
    return repeats.remove_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the target mixture; a document stands there once for each epoch it is taken in."""
    mixed = mixing.mix(docs, jobs.mixture_levels(), jobs.MIXTURE_WEIGHTS, jobs.document_tokens(), jobs.MIXTURE_BUDGET)
    return mixed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of at most 4,096 tokens."""
    return packing.pack(packing.cut_into_pieces(docs, read_tokenizer("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = jobs.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
