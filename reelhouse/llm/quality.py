"""Text quality by compression with dictionaries of good and of bad text.

What separates them is layout more than vocabulary: letters are mapped to classes (lower
case, upper case, digit) and a word that repeats the one before it becomes a mark.  The
score is the normalised difference of the two compressed sizes, calibrated on labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.calibration import fit_logistic, probability
from reelhouse.llm.compression import DICTIONARY_BYTES, compressor, excerpt, samples
from reelhouse.session import written

BLOCK_BYTES = 512
_CLASSES = bytes(97 if i >= 128 or 97 <= i <= 122 else 65 if 65 <= i <= 90 else 48 if 48 <= i <= 57 else i
                 for i in range(256))
_LONG_RUN = re.compile(rb"(?:= ){13,}")


def layout(text: str) -> bytes:
    """The text's layout: character classes, with ``=`` for a repeated word (12 in a row at most)."""
    words = text.split(" ")
    marks = ["=" if word == last and word else word for last, word in zip(chain(("",), words), words, strict=False)]
    return _LONG_RUN.sub(b"= " * 12, " ".join(marks).encode("utf-8", "replace").translate(_CLASSES))


def size_difference(text: Column, good: bytes, bad: bytes) -> Column:
    """(bad - good) / (bad + good) of the compressed sizes over all blocks of the whole text; 0 for no text."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        as_good, as_bad = compressor(good), compressor(bad)

        def one(value: str | None) -> float:
            if not value:
                return 0.0
            shape = layout(value)
            blocks = [shape[i:i + BLOCK_BYTES] for i in range(0, len(shape), BLOCK_BYTES)]
            a = sum(len(as_good.compress(block)) for block in blocks)
            b = sum(len(as_bad.compress(block)) for block in blocks)
            return (b - a) / (b + a)

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return compare(text)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", docs_per_label: int = 400, chars: int = 400) -> DataFrame:
    """(id_col, score) for every row of ``docs``; ``labels`` (id_col, label_col 0 or 1) teaches it.

    The dictionaries hold excerpts of ``docs_per_label`` labelled texts of each kind; the
    calibration uses every labelled row.  Null labels and ids teach nothing, and without
    labels of both kinds every score is the share of good labels (one half without any).
    """
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)"))
    texts = docs.select(F.col(id_col).alias("id"), excerpt(F.col(text_col), chars).alias("text"))
    taught = samples(texts.join(marked, "id"), "label", "text", docs_per_label)
    good, bad = (b"\n".join(map(layout, taught.get(kind, [])))[:DICTIONARY_BYTES].ljust(8) for kind in (1, 0))
    measured = written(docs.select(F.col(id_col).alias("id"), size_difference(F.col(text_col), good, bad).alias("diff")),
                       "quality")
    seen = (measured.join(marked, "id").groupBy(F.round(F.col("diff") * 20, 2).alias("diff"), "label").count()
            .orderBy("diff", "label").toPandas().astype(float))
    weights = fit_logistic(seen["diff"].to_numpy(), seen["label"].to_numpy(), seen["count"].to_numpy(), ridge=1e-3)
    if not np.all(np.isfinite(weights)):
        raise ValueError("the labels do not determine a calibration")
    return measured.select(F.col("id").alias(id_col), probability([F.col("diff") * 20], weights).alias("score"))
