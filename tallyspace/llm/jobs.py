"""Training-data jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality), ``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding).  Tokenizer files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspace.llm import clustering, mixing, packing, quality, ranking, repeats, search, shards, simhash, token_counts, token_files
from tallyspace.llm.token_ids import read_tokenizer
from tallyspace.session import materialize, new_work_dir

#: Documents that score lower are of low quality.
MIN_QUALITY = 0.3
#: Sources that crawl broadly; all others are picked by hand.
CRAWL_SOURCES = ("src0", "src1", "src2", "src3", "src4", "src5", "src6")
#: Target shares below each node of the mixture, in any unit; nodes that are not listed weigh 1.
MIXTURE_WEIGHTS = {
    ("crawl",): 0.3, ("picked",): 0.7,
    ("crawl", "en"): 5, ("crawl", "de"): 2, ("crawl", "fr"): 2, ("crawl", "es"): 2,
    ("picked", "en"): 5, ("picked", "de"): 2, ("picked", "fr"): 2, ("picked", "es"): 2,
}

#: Tokens in the mixture for each token in the documents; 20% more leaves room for repeated epochs.
MIXTURE_BUDGET = 1.2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to compact binary files and describe each document from those files."""
    docs = read_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(docs, read_tokenizer("byte_bpe_50k.json"), new_work_dir(spark, "token-files"))
    return token_files.read_token_files(files)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.cut_into_pieces(docs, read_tokenizer("word_bpe_49k.json")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents on 8 shards, and show where they would be with one more shard."""
    tree = shards.even_tree(8)
    return shards.place_documents(read_table(spark, tables_dir, "documents"), tree, shards.with_new_shard(tree, 8))


def mixture_levels() -> dict[str, Column]:
    """Domain, language and source of a document; the domain tells the broad crawl from picked sources."""
    domain = F.when(F.col("source").isin(*CRAWL_SOURCES), "crawl").otherwise("picked")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def document_tokens() -> Column:
    """Tokens of a document as :func:`packed_sequences` packs them."""
    return packing.packed_length("text", read_tokenizer("word_bpe_49k.json"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the target weights: which documents are taken, in which epochs, and how near each source comes.

    ``share`` is what the row's domain, language and source make up of the mixture's tokens, ``target`` what their weights ask for.
    """
    levels = mixture_levels()
    sizes = mixing.word_count(F.col("text")).alias("n_words"), document_tokens().alias("n_tokens")
    docs = materialize(read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", *sizes), "document-sizes")
    mixed = mixing.mix(docs, levels, MIXTURE_WEIGHTS, F.col("n_tokens"), MIXTURE_BUDGET)
    mixed = mixed.select("doc_id", "epoch", *(c.alias(n) for n, c in levels.items()), "n_words", "n_tokens")
    shares = mixing.leaf_shares(mixed, {name: F.col(name) for name in levels}, MIXTURE_WEIGHTS, F.col("n_tokens"))
    same_leaf = [mixed[name].eqNullSafe(shares[name]) for name in levels]
    return mixed.join(F.broadcast(shares), same_leaf).select(mixed["*"], "share", "target")


def document_statistics(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, quality.Model]:
    """Statistics of all documents, stored, and the quality model learned from those that are labelled and not held out."""
    stats = materialize(docs.select("doc_id", quality.statistics("text").alias("statistics")), "document-statistics")
    learned_from = stats.where(~quality.is_held_out(F.col("doc_id"))).join(labels.select("doc_id", "quality"), "doc_id")
    return stats, quality.fit(learned_from)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for quality by a model that has not seen the held-out fifth."""
    stats, model = document_statistics(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))
    scored = stats.select("doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), quality.score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of three-word shingles differ in at most 2 bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 and more words that all documents share with an earlier one, and say what is left."""
    found = repeats.find_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.col("kept_digest").alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding the 5 others with the largest inner product, in steps of 1/256 per component."""
    vectors = search.whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=256)
    vectors = materialize(vectors, "vectors")
    return search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), k=5)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word pieces of all documents by greedy longest match."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), token_counts.read_pieces("piece_bpe_32k.model"))


def documents_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark item the 10 documents that share most of its words, to find leaked and related texts."""
    return ranking.rank_documents(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")), k=10)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters, in steps of 1/64 per component."""
    vectors = clustering.whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", scale=64, width=64)
    return clustering.cluster_vectors(vectors, k=16, rounds=3).withColumnRenamed("id", "vec_id")
