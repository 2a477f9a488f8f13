"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from reelhouse.llm.decontaminate import Benchmark, contained_items, letters
from reelhouse.llm.near_dedup import NearDuplicates, _across_groups, near_duplicate_groups
from reelhouse.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "One"), (905, "ein wort \x1c"), (None, "null id " * 9)]


def _edited(text, edits, source):
    words = text.split()
    for _ in range(edits):
        words[source.randrange(len(words))] = f"x{source.randrange(10**6)}"
    return " ".join(words)


def _groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if label[a] < label[b] and shared and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def test_near_duplicates_match_brute_force(documents, prose):
    source = random.Random(1)
    rows = []
    for base in (prose(120), prose(60), prose(300)):
        rows += [(len(rows) + k, _edited(base, source.randrange(6), source)) for k in range(25)]
    rows += [(500 + k, rows[0][1]) for k in range(5)] + [(600 + k, prose(80)) for k in range(10)]
    got = near_duplicate_groups(documents(rows + ODD), NearDuplicates(words=4)).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got}
    assert found.pop(None)[1:] == (None, True)
    assert found == _groups([r for r in rows + ODD if r[0] is not None], 4, 80)


def test_repeated_rows_of_an_id_are_kept_once(spark, documents, prose):
    a, b, c = prose(40), prose(40), prose(40)
    rows = [(1, a), (1, a), (1, b), (2, a), (None, c), (None, c), (3, None), (3, None)]
    kept = drop_near_duplicates(spark, documents(rows), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (1, b), (None, c), (3, None)], key=str)


def test_edited_copies_that_meet_no_hub_link_without_a_row_for_each_pair(spark, documents, prose):
    source, base = random.Random(2), prose(200)
    docs = documents([(i, _edited(base, 2, source)) for i in range(60)]).selectExpr("doc_id as id", "text")
    buckets = spark.range(60).selectExpr("id as rep", "197L as n", "7L as band", "60L as size", "0L as hub", "60L as met")
    links = _across_groups(buckets, spark.createDataFrame([], "a long, b long"), docs, NearDuplicates(words=4)).collect()
    assert sorted(map(tuple, links)) == [(0, i) for i in range(1, 60)]


def test_near_duplicates_of_an_empty_table(documents):
    assert near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize("window", [5, 13])
def test_repeated_passages_match_brute_force(documents, prose, window):
    shared = prose(40)
    rows = [(i, f"{prose(30)} {shared if i % 3 else prose(9)}\n{prose(20)}") for i in range(12)]
    rows += [(40, rows[2][1]), (41, "la " * 60), (42, "la " * 30 + prose(5)), (43, shared)] + ODD
    got = {r["doc_id"]: r for r in remove_repeats(documents(rows), window=window).collect()}
    first = {}
    texts = {i: WORD.findall(t or "") for i, t in rows if i is not None}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k:k + window]), i)
    for i, words in texts.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert tuple(got[i]["repeats"]) == (len(words), len(gone), kept), i
    assert got[None]["repeats"]["n_removed"] == 0 and got[1]["shard"] == "own"


def test_texts_are_exchanged_once_for_repeated_passages(spark, documents, prose):
    shared = prose(40)
    cut = remove_repeats(documents([(i, f"{prose(20)} {shared}") for i in range(6)]))
    plan = cut._jdf.queryExecution()
    assert sorted(r["repeats"]["n_removed"] for r in cut.collect()) == [0, 40, 40, 40, 40, 40]
    assert re.search(r"ReusedExchange \[[^\]]*\btext#", plan.executedPlan().toString())


def test_benchmark_items_are_found_with_edits_and_across_blocks(spark, documents, prose):
    items = [(i, prose(30)) for i in range(6)] + [(90, None), (91, "..."), (92, "zqzqzq")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    dirty = items[2][1].replace("a", "", 1).upper()
    rows = [(1, f"{prose(50)} {items[0][1]} {prose(9)}"), (2, f"{prose(20)}, {dirty}!"), (3, prose(90)), (4, None),
            (5, ""), (6, items[4][1][:60]), (7, f"{items[1][1]} and {items[3][1]}"), (8, "a ZQ zq-zq b")]
    for block in (1 << 20, 200):
        items_in = contained_items(F.col("text"), benchmark, block_chars=block)
        found = documents(rows).select("doc_id", items_in.alias("found"))
        got = {r["doc_id"]: [tuple(f) for f in r["found"]] for r in found.collect()}
        assert got == {1: [(0, 0)], 2: [(2, 1)], 3: [], 4: [], 5: [], 6: [], 7: [(1, 0), (3, 0)], 8: [(92, 0)]}


def test_benchmark_items_with_inserted_letters_are_found_at_every_offset(prose):
    item = letters(prose(30))[:66].decode()
    changed = item[:19] + "z" + item[20:38] + "z" + item[38:]  # made-up damage: a letter replaced, one inserted
    benchmark = Benchmark([7], [item.encode()])
    assert [benchmark.find("q" * start + changed + "q" * 9) for start in range(12)] == [{7: 2}] * 12
