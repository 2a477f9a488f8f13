"""Column rules: lenient casts, slug bases, labels, department order."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from reelhouse.functions.casting import half_away, to_bigint, to_double, to_iso_date
from reelhouse.functions.labels import activity_label, decade_of, department_rank, in_calendar
from reelhouse.functions.text import contains_ignore_case, slug_base


def test_lenient_numbers(spark):
    df = spark.createDataFrame([(" 120.0",), ("97.5",), ("",), ("n/a",), (None,), ("-3",), ("1e3",), ("NaN",)],
                               "t string")
    got = df.select("t", to_bigint(F.col("t")).alias("i"), to_double(F.col("t")).alias("d")).collect()
    by_text = {r["t"]: (r["i"], r["d"]) for r in got}
    assert by_text[" 120.0"] == (120, 120.0)
    assert by_text["97.5"] == (None, 97.5)
    assert by_text[""] == (None, None)
    assert by_text["n/a"] == (None, None)
    assert by_text[None] == (None, None)
    assert by_text["-3"] == (-3, -3.0)
    assert by_text["1e3"] == (None, 1000.0)
    assert by_text["NaN"] == (None, None)


def test_lenient_dates(spark):
    df = spark.createDataFrame([("2019-02-28",), ("2019-02-30",), ("TBA",), ("1999",), ("",), (None,)], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", to_iso_date(F.col("t")).alias("d")).collect()}
    assert got["2019-02-28"] == datetime.date(2019, 2, 28)
    assert got["2019-02-30"] is None
    assert got["TBA"] is None and got["1999"] is None and got[""] is None and got[None] is None


def test_half_away_rounding(spark):
    df = spark.createDataFrame([(2.345,), (-2.345,), (11.5,), (123.0,)], "v double")
    got = [r[0] for r in df.select(half_away(F.col("v"), 2, 4)).collect()]
    assert [str(x) if x is not None else None for x in got] == ["2.35", "-2.35", "11.50", None]


def test_slug_bases(spark):
    names = ["Zoë Kravitz", "", None, "John Smith", "東京物語", "--Rocky 2--", "Amélie & Co."]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(slug_base(F.col("n"))).collect()]
    assert got == ["zoe-kravitz", "untitled", "untitled", "john-smith", "untitled", "rocky-2", "amelie-co"]


def test_contains_ignore_case(spark):
    df = spark.createDataFrame([("The Straße",), ("Other",), ("a.b*c",)], "t string")
    assert df.where(contains_ignore_case(F.col("t"), "STRASSE")).count() == 1
    assert df.where(contains_ignore_case(F.col("t"), ".b*")).count() == 1


def test_department_order(spark):
    depts = ["Crew", "Zeta", "Acting", "Alpha", "Directing", "Costume & Make-Up"]
    df = spark.createDataFrame([(d,) for d in depts], "d string")
    ordered = [r[0] for r in df.orderBy(department_rank(F.col("d"))).collect()]
    assert ordered == ["Acting", "Directing", "Costume & Make-Up", "Crew", "Alpha", "Zeta"]


def test_activity_labels(spark):
    cases = [(None, None, "—"), (2027, 2027, "Active"), (1997, 2027, "1997–Active"), (1997, 1997, "1997"),
             (1997, 2019, "1997–2019"), (2030, 2031, "2030–Active")]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a int, b int")
    got = [r[0] for r in df.select(activity_label(F.col("a"), F.col("b"), 2027)).collect()]
    assert got == [c[2] for c in cases]


def test_calendar_and_decade(spark):
    df = spark.createDataFrame([(datetime.date(1899, 12, 31),), (datetime.date(1900, 1, 1),),
                                (datetime.date(2035, 12, 31),), (datetime.date(2036, 1, 1),),
                                (datetime.date(1999, 12, 31),)], "d date")
    got = df.select(in_calendar(F.col("d")), decade_of(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [(False, 1890), (True, 1900), (True, 2030), (False, 2030), (True, 1990)]
