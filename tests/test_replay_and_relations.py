"""Related films, the stored collaboration graph, credits followed from the documents, and retried quarantine rows."""

from __future__ import annotations

import datetime
import random
from fractions import Fraction

import pytest
from casebuilders import ( as_sorted, credit
                          )
from pyspark.sql import functions as F
from test_history_and_reports import _silver
from reelhouse.plans.gold import Gold
from reelhouse.plans.reconciliation import credit_reconciliation
from reelhouse.plans.related import related_films
from reelhouse.plans.warehouse import SilverTables


# related films

def test_related_films_match_brute_force(spark):
    source = random.Random(3)
    casts = {film: {0} | set(source.sample(range(1, 25), source.randrange(0, 8))) for film in range(60)}  # 0 is in every film
    casts[60] = set(casts[59])
    credits = spark.createDataFrame([(f, p) for f, people in casts.items() for p in people], "movie_id long, person_id long")
    films = spark.createDataFrame([(f, f"F{f}") for f in casts if f != 7], "movie_id long, title string")
    expected = []
    for a in casts.keys() - {7}:
        near = [(-Fraction(len(casts[a] & casts[b]), len(casts[a] | casts[b])), b) for b in casts.keys() - {7, a}
                if len(casts[a] & casts[b]) > 1]
        expected += [(a, rank, b, f"F{b}", len(casts[a] & casts[b]), float(-score))
                     for rank, (score, b) in enumerate(sorted(near)[:4], 1)]
    assert as_sorted(related_films(credits, films, 4).collect()) == as_sorted(expected)


def test_films_that_share_only_a_busy_person_never_meet(spark):
    credits = spark.createDataFrame([(f, p) for f in range(50) for p in (0, 100 + f)], "movie_id long, person_id long")
    films = spark.createDataFrame([(f, "x") for f in range(50)], "movie_id long, title string")
    assert related_films(credits, films).isEmpty()


# stored collaboration graph


# credits from document to warehouse


# second try
