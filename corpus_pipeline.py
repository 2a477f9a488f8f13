"""From raw documents to training pieces: five stages over the corpus operators.

Each stage takes (spark, docs, folder) and returns what the next one reads.  All but the last
keep the columns of the documents; ``run`` writes every stage to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.decontaminate import contained_items
from reelhouse.llm.language_id import language_of, learn_languages
from reelhouse.llm.near_dedup import near_duplicate_groups
from reelhouse.llm.queries import vocabulary_file
from reelhouse.llm.sentencepieces import encode_and_decode
from reelhouse.llm.substring_dedup import remove_repeats
from reelhouse.session import written

REPEATED_WORDS = 50


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told; ``lang`` becomes the one found."""
    found = docs.withColumn("_found", language_of(F.col("text"), learn_languages(docs)))
    return found.where("_found.accepted").withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, and equal rows of an id once."""
    dropped = near_duplicate_groups(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words or more that an earlier document has; a text left without words goes."""
    cut = remove_repeats(docs, window=REPEATED_WORDS, out="_repeats")
    text = F.when(F.col("_repeats.n_removed") > 0, F.col("_repeats.kept")).otherwise(F.col("text"))
    return (cut.where("_repeats.n_removed = 0 or _repeats.n_removed < _repeats.n_words").withColumn("text", text)
            .select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return (docs.withColumn("_items", contained_items(F.col("text"), benchmark)).where(F.size("_items") == 0)
            .select(*docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its piece ids and whether they decode to its text again."""
    coded = docs.withColumn("_coded", encode_and_decode(F.col("text"), vocabulary_file("piece_bpe_32k.model", None)))
    return coded.select("doc_id", "lang", "source", F.col("_coded.ids").alias("ids"),
                        F.size("_coded.ids").alias("n_tokens"),
                        (F.col("_coded.decoded") == F.col("text")).alias("round_trip"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
