"""Phrases whose words stand together far more often than their parts would by chance.

Every word run of a text gets a 64-bit fingerprint from prefix sums of a polynomial in its word
hashes, so a run of any length costs one subtraction.  Only fingerprints travel, each
with a count and a pointer to a document that has it.  Those that are frequent are spelled out
from the documents they point to, and the spelling is checked: a fingerprint that stands for two
phrases is counted again by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import Words, mix, split_words, text_buffer, text_slices
from reelhouse.session import written

UNKNOWN = "und"
NO_ID = -(1 << 63)
FILTER_BITS = 1 << 25
_BASE = np.uint64(0xD6E8FEB86659FD93)
_CUTS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_SPACED = np.where(_CUTS, 32, np.arange(256)).astype(np.uint8)
_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@dataclass(frozen=True)
class Collocations:
    """Phrases of 2 to ``longest`` words with at least ``least`` occurrences; the best ``most`` of each language.

    A phrase goes if a longer one contains it and has ``covered`` percent of its occurrences.
    ``print_bits`` narrows the fingerprints, which only costs time.
    """

    longest: int = 3
    least: int = 10
    covered: int = 50
    most: int = 2000
    print_bits: int = 64


class Runs(NamedTuple):
    """Word runs of a batch: its words, and the size, first word and fingerprint of each run."""

    words: Words
    size: np.ndarray
    first: np.ndarray
    print: np.ndarray


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 to the 64th."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(int(_BASE), -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_runs(batch: pa.RecordBatch, sizes: range, bits: int, known: np.ndarray | None = None) -> Runs:
    """All runs of the given sizes inside the pieces of each text of ``batch`` (id, seed, text).

    Size 0 stands for the language itself and occurs once per word.  With ``known``, a run
    counts only if both runs one word shorter may be frequent.
    """
    data, offsets = text_buffer(batch.column(2))
    words = split_words(_SPACED[data], offsets, lower=True)
    count = len(words.row)
    seeds = batch.column(1).to_numpy().view(np.uint64)[words.row]
    piece = np.cumsum(_CUTS[data])[words.start] if count else words.start
    apart = np.zeros(count, dtype=np.int64)
    apart[1:] = np.cumsum((piece[1:] != piece[:-1]) | (words.row[1:] != words.row[:-1]))
    up, down = _powers(1 << max(count, 1 << 16).bit_length())
    sums = np.zeros(count + 1, dtype=np.uint64)
    np.cumsum(words.hash * up[:count], out=sums[1:])

    def prints(size: int) -> np.ndarray:
        heads = max(count - size + 1, 0) if size else count
        values = (sums[size:size + heads] - sums[:heads]) * down[:heads]
        return mix(values + seeds[:heads] + np.uint64(size)) >> np.uint64(64 - bits)

    found = []
    for size in sizes:
        fingerprint = prints(size)
        last = np.arange(len(fingerprint)) + max(size - 1, 0)
        keep = apart[:len(last)] == apart[last]
        if known is not None and len(last):
            shorter = maybe_in(known, prints(size - 1))
            keep &= shorter[:-1] & shorter[1:]
        at = np.flatnonzero(keep)
        found.append((np.full(len(at), size, np.uint8), at.astype(np.int32), fingerprint[at]))
    return Runs(words, *map(np.concatenate, zip(*found, strict=True)))


def maybe_in(known: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be in the filter; one that was put in always is."""
    return np.logical_and(*[(known[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                            for place in (prints & np.uint64(FILTER_BITS - 1), mix(prints) & np.uint64(FILTER_BITS - 1))])


def bit_table(frequent: DataFrame) -> np.ndarray:
    """A bit table of fixed size that holds the fingerprints (column ``print``); when it fills up, it rules out fewer others."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy().view(np.uint64)
            place = np.concatenate((prints, mix(prints))) & np.uint64(FILTER_BITS - 1)
            yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64))],
                                             names=["word", "bits"])

    known = np.zeros(FILTER_BITS >> 6, dtype=np.uint64)
    words = frequent.select("print").mapInArrow(places, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits"))
    table = words.toArrow()
    known[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return known


def _frequent(docs: DataFrame, sizes: range, rule: Collocations, known: np.ndarray | None = None) -> DataFrame:
    """(print, n, first, last): frequent fingerprints and the smallest and largest id that a task saw them in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            runs = word_runs(batch, sizes, rule.print_bits, known)
            values, first, counts = np.unique(runs.print, return_index=True, return_counts=True)
            ids = batch.column(0).take(pa.array(runs.words.row[runs.first[first]]))
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts), ids],
                                             names=["print", "n", "id"])

    # counted in the tasks already: another aggregate before the shuffle would only fill the memory
    counted = docs.select("id", "seed", "text").mapInArrow(run, "print long, n long, id long").repartition("print")
    return (counted.groupBy("print")
            .agg(F.sum("n").alias("n"), F.min("id").alias("first"), F.max("id").alias("last"))
            .where(F.col("n") >= rule.least))


def _spelled(docs: DataFrame, rule: Collocations, prints: np.ndarray | None = None) -> DataFrame:
    """(print, size, lang, phrase, n) of the runs that a row's ``wanted`` names, or of ``prints`` in every row."""
    sizes = range(rule.longest + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            runs = word_runs(batch, sizes, rule.print_bits)
            data = text_buffer(batch.column(2))[0].tobytes().translate(_FOLDED)
            if prints is None:
                wanted = batch.column(4)
                owner = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().to_numpy())
                asked = wanted.flatten().to_numpy().view(np.uint64)
                row = runs.words.row[runs.first].astype(np.uint64)
                at = np.flatnonzero(np.isin(mix(runs.print) + row,
                                            mix(asked) + owner.astype(np.uint64)))
            else:
                at = np.flatnonzero(np.isin(runs.print, prints))
            counts: dict[tuple, int] = {}
            langs = batch.column(3).to_pylist()
            for i in at:
                size, first = int(runs.size[i]), int(runs.first[i])
                words = [data[runs.words.start[k]:runs.words.end[k]] for k in range(first, first + size)]
                key = int(runs.print[i]), size, langs[runs.words.row[first]], b" ".join(words)
                counts[key] = counts.get(key, 0) + 1
            keys = list(zip(*counts, strict=True)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys[0], np.uint64).view(np.int64)), pa.array(keys[1], pa.int32()),
                 pa.array(keys[2], pa.string()), pa.array(keys[3], pa.binary()).cast(pa.string()),
                 pa.array(list(counts.values()), pa.int64())], names=["print", "size", "lang", "phrase", "n"])

    return docs.mapInArrow(run, "print long, size int, lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, rule: Collocations) -> DataFrame:
    """(lang, size, phrase, n) of every frequent run; size 0 has the number of words of a language.

    ``docs`` has id, seed (a hash of the language), text and lang.
    """
    prints = written(_frequent(docs, range(min(rule.longest, 2) + 1), rule), "prints")
    level = prints
    for size in range(3, rule.longest + 1):
        level = written(_frequent(docs, range(size, size + 1), rule, bit_table(level)), "prints")
        prints = prints.union(level)
    asked = (prints.select("print", "first").union(prints.select("print", "last")).distinct()
             .groupBy(F.col("first").alias("id")).agg(F.collect_list("print").alias("wanted")))
    texts = _spelled(docs.join(asked, "id").select("id", "seed", "text", "lang", "wanted"), rule)
    texts = written(texts.select("print", "size", "lang", "phrase").distinct(), "phrases")
    clashes = [row[0] for row in texts.groupBy("print").count().where("count > 1").select("print").collect()]
    found = texts.join(prints.select("print", "n"), "print").select("lang", "size", "phrase", "n")
    if not clashes:
        return found
    again = (_spelled(docs.select("id", "seed", "text", "lang"), rule, np.array(clashes, np.int64).view(np.uint64))
             .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= rule.least))
    clear = texts.where(~F.col("print").isin(clashes)).join(prints.select("print", "n"), "print")
    return clear.select("lang", "size", "phrase", "n").union(again)


def collocations(docs: DataFrame, rule: Collocations = Collocations(), id_col: str = "doc_id",
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(lang_col, rank, phrase, a, l, r, n, score): the strongest phrases of each language.

    ``a``, ``l`` and ``r`` count the phrase and its two parts at the weakest cut, ``n`` the
    words of the language, and ``score`` is a million times a * a / (l * r), floored.  Texts are cut
    at ``. , ; : ! ?`` and line ends, and A-Z is folded.  A null language counts as ``und``; a null
    or empty text has no words.  Rows that repeat an id, or have none, count like any other.
    """
    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN))
    source = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                         F.xxhash64(lang).alias("seed"), F.col(text_col).alias("text"), lang.alias("lang"))
    phrases = written(frequent_phrases(source, rule), "phrases")
    words = F.split("phrase", " ")
    whole = phrases.where("size >= 2").select("lang", "size", "phrase", F.col("n").alias("a"), words.alias("words"))
    cut = whole.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cut = cut.withColumns({"left": F.expr("array_join(slice(words, 1, k), ' ')"),
                           "right": F.expr("array_join(slice(words, k + 1, size - k), ' ')")})
    parts = phrases.where("size >= 1")
    cut = (cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
           .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact['l']} * {exact['r']})")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = (whole.where("size >= 3")
             .withColumn("from", F.explode(F.expr("sequence(1, size - 1)")))
             .withColumn("length", F.explode(F.expr("sequence(2, greatest(2, size - from + 1))")))
             .where("length < size and from + length <= size + 1")
             .groupBy("lang", F.expr("array_join(slice(words, from, length), ' ')").alias("phrase"))
             .agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(f"longer is null or 100 * longer < {rule.covered} * a"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best))
              .where(F.col("rank") <= rule.most))
    totals = phrases.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(F.col("lang").alias(lang_col), F.col("rank").cast("long").alias("rank"),
                                              "phrase", "a", "l", "r", "n", "score")
