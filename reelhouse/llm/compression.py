"""Zstandard compressors that start from a raw-content dictionary, and labelled samples for them."""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DICTIONARY_BYTES = 32 << 10


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A compressor for short texts; frames carry no size, checksum or dictionary id."""
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=15, search_log=4, min_match=4, target_length=8,
        strategy=zstandard.STRATEGY_LAZY, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=content)


def excerpt(text: Column, chars: int) -> Column:
    """The middle ``chars`` characters of a text, or all of a shorter one."""
    return F.substring(text, F.greatest(F.lit(1), F.floor((F.length(text) - chars) / 2).cast("int")), F.lit(chars))


def samples(rows: DataFrame, label: str, text: str, per_label: int) -> dict:
    """{label: texts}: the ``per_label`` distinct texts of each label with the smallest hashes.

    Spark keeps only that many rows a label in every task before it shuffles them, so the
    driver receives at most ``per_label`` short texts for each label.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(text), text)
    distinct = rows.select(label, text).where(F.col(label).isNotNull() & (F.length(text) > 0)).distinct()
    taken = distinct.withColumn("_place", F.row_number().over(order))
    found: dict = {}
    for row in taken.where(F.col("_place") <= per_label).orderBy(label, "_place").select(label, text).collect():
        found.setdefault(row[0], []).append(row[1])
    return found
