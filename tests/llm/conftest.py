"""Small document tables for the corpus operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("shard", T.StringType()),
                          T.StructField("id", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a table of (doc_id, text[, lang]) with two more columns whose names operators use themselves."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "own", None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


@pytest.fixture()
def prose():
    """Made-up sentences from a fixed random source."""
    source = random.Random(5)
    words = ["".join(source.choice("aeioubdklmnrst") for _ in range(source.randint(2, 8))) for _ in range(900)]
    return lambda n: " ".join(source.choice(words) for _ in range(n))
