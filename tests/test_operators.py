"""Operators against brute-force versions: split ranking, paging, graph traversal."""

from __future__ import annotations

import random

from casebuilders import as_sorted
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators.graph import breadth_first, connected_components
from reelhouse.operators.paging import page_number, paged
from reelhouse.operators.ranking import SortKey, split_row_number


def test_split_row_number_equals_plain_window(spark):
    rnd = random.Random(3)
    data = [("hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 5)}", rnd.randint(0, 50), rnd.randint(0, 10**6), i)
            for i in range(3000)]
    data += [(None, 1, 5, 10**6), (None, 2, None, 10**6 + 1)]
    df = spark.createDataFrame(data, "g string, score int, id long, uid long")
    order = [SortKey("score", ascending=False), SortKey("id"), SortKey("uid")]
    split = split_row_number(df, ["g"], order, F.col("id"), exact=[SortKey("score", ascending=False)],
                             out="pos", group_rows=100)
    plain = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*[k.expr() for k in order])))
    assert as_sorted(split.collect()) == as_sorted(plain.collect())


def test_split_row_number_with_lead_only(spark):
    rnd = random.Random(5)
    data = [("a" if i % 3 else "b", rnd.randint(-10**6, 10**6), i) for i in range(2000)]
    df = spark.createDataFrame(data, "g string, v long, uid long")
    order = [SortKey("v"), SortKey("uid")]
    split = split_row_number(df, ["g"], order, F.col("v"), group_rows=64)
    plain = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("v", "uid")))
    assert as_sorted(split.collect()) == as_sorted(plain.collect())


def test_page_rules(spark):
    assert page_number("x") == 1 and page_number(None) == 1 and page_number("0") is None and page_number("3") == 3
    df = spark.createDataFrame([(i, f"t{i:03d}") for i in range(1, 61)], "id long, t string")
    order = [SortKey("t", ascending=False), SortKey("id")]
    first = paged(df, order, 1, 24).orderBy("position").collect()
    assert [r["id"] for r in first][:2] == [60, 59] and first[0]["position"] == 1 and first[0]["total_matches"] == 60
    last = paged(df, order, 99, 24).orderBy("position").collect()
    assert [r["position"] for r in last] == list(range(49, 61)) and last[-1]["id"] == 1
    assert [r["position"] for r in paged(df, order, -1, 24).collect()] == [r["position"] for r in last]
    assert [r["id"] for r in paged(df, order, "2", 24).orderBy("position").collect()] == list(range(36, 12, -1))
    empty = paged(df.limit(0), order, 1, 24)
    assert empty.count() == 0


def test_pages_far_from_both_ends(spark):
    rnd = random.Random(7)
    data = [(i, rnd.choice([None, *range(5)])) for i in range(500)]
    df = spark.createDataFrame(data, "id long, score int").repartition(7)
    order = [SortKey("score", ascending=False), SortKey("id")]
    for page in (1, 4, 11, 12, 20, 21):
        far = paged(df, order, page, 24, top_rows=30)
        near = paged(df, order, page, 24, top_rows=500)
        assert far.columns == near.columns and far.collect() == near.collect()
    middle = paged(df, order, 11, 24, top_rows=30)
    assert [r["position"] for r in middle.collect()] == list(range(241, 265))


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "person_a_id long, person_b_id long")


def _brute_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    pairs = sorted({tuple(sorted(rnd.sample(range(1, 400), 2))) for _ in range(300)})
    pairs += [(1000 + i, 1001 + i) for i in range(30)]  # a long chain
    got = {r["vertex"]: r["label"] for r in connected_components(_edges(spark, pairs)).collect()}
    assert got == _brute_components(pairs)


def test_components_of_a_chain_in_adverse_id_order(spark):
    chain = [1, *range(1000, 1, -1)]
    labels = connected_components(_edges(spark, list(zip(chain, chain[1:], strict=False)))).collect()
    assert len(labels) == 1000 and {r["label"] for r in labels} == {1}


def test_components_of_self_links_and_no_links(spark):
    got = connected_components(_edges(spark, [(5, 5), (7, 8), (8, 8)])).collect()
    assert sorted(map(tuple, got)) == [(5, 5), (7, 7), (8, 7)]
    assert connected_components(_edges(spark, [(1, 2)]).limit(0)).count() == 0


def test_breadth_first_matches_brute_force(spark):
    rnd = random.Random(13)
    pairs = sorted({tuple(sorted(rnd.sample(range(1, 200), 2))) for _ in range(250)})
    adjacency = {}
    for a, b in pairs:
        adjacency.setdefault(a, set()).add(b)
        adjacency.setdefault(b, set()).add(a)
    source = pairs[0][0]
    hops, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for v in frontier:
            for w in adjacency[v]:
                if w not in hops:
                    hops[w] = hops[v] + 1
                    nxt.append(w)
        frontier = nxt
    sources = spark.createDataFrame([(source,)], "vertex long")
    got = {r["vertex"]: r["hops"] for r in breadth_first(_edges(spark, pairs), sources).collect()}
    assert got == hops
