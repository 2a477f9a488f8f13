"""The corpus operators applied to a corpus folder, with production settings.

Each function takes a session and a folder that holds ``documents``, ``labels``,
``benchmark`` and ``embeddings`` as Parquet.  Vocabulary files come from the folder that the
environment variable TOKENIZER_DIR names, or from an argument.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.collocations import Collocations, collocations
from reelhouse.llm.decontaminate import contained_items
from reelhouse.llm.language_id import language_of, learn_languages
from reelhouse.llm.near_dedup import NearDuplicates, near_duplicate_groups
from reelhouse.llm.neighbours import nearest_neighbours
from reelhouse.llm.ngram_join import NgramJoin, ngram_join
from reelhouse.llm.quality import quality_scores
from reelhouse.llm.resampling import Resampling, resample
from reelhouse.llm.sentencepieces import encode_and_decode
from reelhouse.llm.sharding import assign_shards
from reelhouse.llm.substring_dedup import remove_repeats
from reelhouse.llm.token_count import token_count
from reelhouse.llm.toxicity import toxicity_scores

SHARDS = 24
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score, accepted."""
    docs = _table(spark, folder, "documents")
    models = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), models).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """A quality score for every document: doc_id, held_out, score, predicted."""
    labels = _table(spark, folder, "labels").where(~held_out())
    scores = quality_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document: doc_id, held_out, score, predicted."""
    labels = _table(spark, folder, "labels").where(~held_out())
    scores = toxicity_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Size of every document: doc_id, n_bytes, n_tokens, over_limit."""
    vocabulary = vocabulary_file("byte_bpe_50k.json", tokenizers).decode()
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word runs: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_groups(_table(spark, folder, "documents"), NearDuplicates(words=4))


def neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one: query_id, rank, vec_id, score."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items: doc_id, items (item ids in order), edits (for each item)."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", contained_items(F.col("text"), _table(spark, folder, "benchmark")).alias("found"))
    return found.where(F.size("found") > 0).select(
        "doc_id", F.col("found.item").alias("items"), F.col("found.edits").alias("edits"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without repeated passages: doc_id, n_words, n_removed, kept_sha256."""
    docs = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "repeats.n_words", "repeats.n_removed",
                       F.sha2(F.col("repeats.kept").cast("binary"), 256).alias("kept_sha256"))


def pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of the text they decode to: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    model = vocabulary_file("piece_bpe_32k.model", tokenizers)
    coded = _table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), model).alias("coded"))
    return coded.select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("coded.ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard for every document, with counts at most one apart: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = assign_shards(docs, F.col("doc_id"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations(_table(spark, folder, "documents"), Collocations(longest=3, least=10, covered=50, most=2000))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word runs: doc_id, n_shingles, component_id, n_links."""
    return ngram_join(_table(spark, folder, "documents"), NgramJoin(words=3, percent=90))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's vocabulary: doc_id, n_features, weight, score, rank."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                    Resampling(longest_run=1, buckets=10_000, least_words=20, percent=10, seed="2024"))
