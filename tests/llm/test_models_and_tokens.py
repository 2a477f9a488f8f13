"""Classifiers on made-up languages and labels; tokenizers against their libraries; neighbours; shards."""

from __future__ import annotations

import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from reelhouse.llm.compression import samples
from reelhouse.llm.language_id import language_of, learn_languages
from reelhouse.llm.neighbours import Graph, dealt, nearest_neighbours
from reelhouse.llm.quality import quality_scores
from reelhouse.llm.sentencepieces import MergeVocabulary, encode_and_decode
from reelhouse.llm.sharding import assign_shards
from reelhouse.llm.token_count import ByteMerges, token_count
from reelhouse.llm.toxicity import EXACT, NEAR, Lexicon, _quoted, learn_terms, toxicity_scores

ALPHABETS = {"aa": "aeioulmn", "bb": "aeiktrsz", "cc": "öüäkjhvy"}


def _text(source, letters, words):
    return " ".join("".join(source.choice(letters) for _ in range(source.randint(2, 7))) for _ in range(words))


def test_languages_of_unseen_texts(documents):
    source = random.Random(2)
    langs = list(ALPHABETS)
    words = {lang: _text(source, letters, 150).split() for lang, letters in ALPHABETS.items()}
    rows = [(i, " ".join(source.choices(words[langs[i % 3]], k=60)), langs[i % 3]) for i in range(240)]
    models = learn_languages(documents(rows[:120] + [(999, "null language", None), (998, None, "aa")]))
    assert set(models) == set(langs)
    odd = [(1000, None), (1001, ""), (1002, "12 %% 3"), (1003, "…")]
    found = documents(rows[120:] + odd).select("doc_id", "lang", language_of(F.col("text"), models).alias("f")).collect()
    assert all(r["f"]["lang"] == "und" and not r["f"]["accepted"] for r in found if r["doc_id"] >= 1000)
    right = [r["f"]["lang"] == r["lang"] for r in found if r["doc_id"] < 1000]
    assert sum(right) >= 0.95 * len(right) and all(0 <= r["f"]["score"] <= 1 for r in found)


def test_repeated_words_count_towards_the_language(documents):
    source = random.Random(4)
    words = {lang: _text(source, letters, 150).split() for lang, letters in ALPHABETS.items()}
    models = learn_languages(documents([(i, " ".join(source.choices(words[lang], k=60)), lang)
                                        for i, lang in enumerate([*ALPHABETS] * 40)]))
    rows = [(i, " ".join(words["aa"][i:i + 40] * 50 + words["bb"][i:i + 80])) for i in range(12)]
    found = documents(rows).select(language_of(F.col("text"), models)["lang"]).collect()
    assert {r[0] for r in found} == {"aa"}


def test_samples_hold_each_text_once(documents):
    rows = [(i, f"text {i % 10 if i < 500 else i}", "aa") for i in range(520)]
    found = samples(documents(rows), "lang", "text", 25)
    assert len(found["aa"]) == len(set(found["aa"])) == 25


def test_language_of_a_very_long_text_is_accepted(documents):
    source = random.Random(7)
    stems = {lang: _text(source, letters, 400).split() for lang, letters in ALPHABETS.items()}

    def text(lang, words):
        return " ".join("".join(source.choices(stems[lang], k=3)) for _ in range(words))

    models = learn_languages(documents([(i, text(lang, 60), lang) for i, lang in enumerate([*ALPHABETS] * 60)]))
    rows = documents([(i, text(lang, 100_000), lang) for i, lang in enumerate(ALPHABETS)])
    found = rows.select("lang", language_of(F.col("text"), models).alias("f")).collect()
    assert [(r["f"]["lang"], r["f"]["accepted"]) for r in found] == [(lang, True) for lang in ALPHABETS]


def test_quality_and_toxicity_separate_labelled_texts(spark, documents):
    source = random.Random(4)
    rows, labels = [], []
    for i in range(200):  # labels made up for the test: noise marks bad texts, two words mark toxic ones
        words = _text(source, "aeioulmnrst", 80).split()
        bad, toxic = i % 2, i % 4 < 2
        if toxic:
            words[source.randrange(80)] = source.choice(["blockhead", "nitwit"])
        rows.append((i, "### ".join(words) if bad else " ".join(words)))
        labels.append((i, 1 - bad, int(toxic)))
    odd = [(900, None), (901, ""), (None, "text")]
    marks = spark.createDataFrame(labels + [(None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int")
    known = marks.where("doc_id < 150 or doc_id is null or doc_id > 999")
    quality = {r["doc_id"]: r["score"] for r in quality_scores(documents(rows + odd), known).collect()}
    toxic = {r["doc_id"]: r["score"] for r in toxicity_scores(documents(rows + odd), known).collect()}
    assert len(quality) == len(toxic) == 203 and all(0 <= s <= 1 for s in [*quality.values(), *toxic.values()])
    assert all((quality[i] > 0.5) == (q == 1) and (toxic[i] > 0.5) == (t == 1) for i, q, t in labels[150:])


def test_lexicon_finds_one_edit_and_quotation():
    lexicon = Lexicon(["nitwit$", "blockh", "oaf$"])
    assert [lexicon.match(w) for w in ("nitwit", "blockheads", "oaf")] == [EXACT] * 3
    assert [lexicon.match(w) for w in ("nitwt", "nittwit", "nixwit", "itwit", "nitwitt")] == [NEAR] * 5
    assert [lexicon.match(w) for w in ("nitwits" * 2, "nwtwt", "of", "", "loaf")] == [0] * 5
    assert _quoted('they wrote "you nitwit" again'.split(), 3) and not _quoted('"fine" you nitwit'.split(), 2)


def test_misspelt_learned_terms_count_as_toxic(spark, documents):
    source = random.Random(12)
    rows, labels = [], []
    for i in range(240):  # labels and misspelt insults made up for the test
        words = _text(source, "aeioulmnrst", 60).split()
        if i % 2:
            words[source.randrange(60)] = source.choice(["blockhead", "nitwit"])
        else:
            words[source.randrange(60)] = "nitwix"
        rows.append((i, " ".join(words)))
        labels.append((i, i % 2))
    rows += [(500, f"{rows[0][1]} blokhead"), (501, f"{rows[2][1]} nxtwit"), (502, rows[4][1])]  # 502 has an ordinary word
    scores = toxicity_scores(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    found = {r["doc_id"]: (r["near"], r["score"] > 0.5) for r in scores}
    assert [found[i] for i in (500, 501, 502)] == [(1, True), (1, True), (0, False)]


def test_the_share_of_harmless_labels_does_not_change_the_terms(spark, documents, prose):
    source = random.Random(6)
    insults = ["nitwit", "dunderhead"]  # made-up abuse among made-up words
    rows = [(i, f"{prose(15)} {source.choice(insults) if i < 200 else prose(1)} {prose(15)}") for i in range(2200)]
    docs = documents(rows).selectExpr("doc_id id", "text")

    def learned(harmless):
        labels = spark.createDataFrame([(i, int(i < 200)) for i in range(200 + harmless)], "id long, label int")
        return learn_terms(docs, labels, most_docs=1000)[0]

    assert learned(200) == learned(2000)
    assert {term for term in learned(2000) if term.endswith("$")} == {f"{word}$" for word in insults}


def test_token_counts_and_pieces_equal_the_libraries(documents):
    folder = Path(os.environ["TOKENIZER_DIR"])
    vocabulary, model = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    source = random.Random(6)
    parts = [*" \n\t,.'sthea0é中ß\x1c\x85\xa0😀\x00", "<|endoftext|>", "'ll", " the", "▁", "<s>", "<0x41>", "  "]
    texts = ["".join(source.choices(parts, k=source.randint(0, 30))) for _ in range(3000)] + ["ab " * 9000]
    whole, library = tokenizers.Tokenizer.from_str(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
    merges, pieces = ByteMerges(vocabulary), MergeVocabulary(model)
    assert [merges.count(t) for t in texts] == [len(whole.encode(t, add_special_tokens=False).ids) for t in texts]
    assert pieces.encode(texts) == library.encode(texts)
    assert [pieces.decode(ids) for ids in pieces.encode(texts)] == library.decode(library.encode(texts))
    table = documents([(1, None), (2, ""), (3, "The cat  sat.")])
    got = table.select("doc_id", token_count(F.col("text"), vocabulary), encode_and_decode(F.col("text"), model))
    rows = {r[0]: r[1:] for r in got.collect()}
    assert rows[1][0] == rows[2][0] == 0 and rows[1][1]["ids"] == [] and rows[3][1]["decoded"] == "The cat  sat."


def test_words_that_were_met_take_little_memory():
    pieces = MergeVocabulary(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    texts = [_text(random.Random(i), "aeioubdklmnrst", 500) for i in range(40)]
    tracemalloc.start()
    pieces.encode(texts)
    used = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert used < 200 * len(pieces.known)


def test_words_in_use_are_not_merged_again_when_too_many_were_met(monkeypatch):
    monkeypatch.setattr("reelhouse.llm.sentencepieces.CACHED_WORDS", 100)
    merged = []

    class Counted(MergeVocabulary):
        def check(self, words):
            merged.append(len(words))
            super().check(words)

    pieces = Counted(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    words = [f"w{i}" for i in range(120)]
    pieces.encode([" ".join(words[:80])])
    pieces.encode([" ".join(words)])
    assert merged == [80, 40]


def test_neighbours_reach_the_recall_of_brute_force(spark):
    source = np.random.default_rng(3)
    vectors = source.normal(size=(900, 16))
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), shard_rows=300).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T - 9 * np.eye(900)
    best = {(i, int(j)) for i in range(0, 900, 20) for j in np.argsort(-near[i])[:5]}
    assert len(found) == 45 * 5
    assert len(best & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(best)
    assert all(abs(r["score"] - near[r["query_id"], r["vec_id"]]) < 1e-12 for r in found)
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_among_many_copies_of_one_vector(spark):
    source = np.random.default_rng(8)
    vectors = source.normal(size=(1800, 64)) + 0.3
    vectors[::3] = vectors[1::3].mean(axis=0) + 0.2 * source.normal(size=64)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id < 3"), shard_rows=900).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = np.round(unit @ unit.T, 12) - 9 * np.eye(1800)
    asked = sorted({*range(0, 1800, 20), 1, 2})
    best = {(i, int(j)) for i in asked for j in np.argsort(-near[i], kind="stable")[:5]}
    got = {(r["query_id"], r["vec_id"]) for r in found}
    assert len(found) == 5 * len(asked) and len(best & got) >= 0.9 * len(best)
    copies = [i for i in asked if i % 3 == 0]
    assert {p for p in best if p[0] in copies} == {p for p in got if p[0] in copies}


def test_neighbour_graph_joins_vectors_in_batches_and_reaches_all():
    source = np.random.default_rng(10)
    groups = np.repeat(source.normal(size=(40, 32)), 50, axis=0) + 0.02 * source.normal(size=(2000, 32))
    vectors = np.vstack((groups, source.normal(size=(1000, 32))))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    searches = []

    class Counted(Graph):
        def _search(self, queries, beam):
            searches.append(len(queries))
            return super()._search(queries, beam)

    graph = Counted(vectors)
    assert sum(searches) == 2999 and len(searches) < 100
    reached = set(graph.entries.tolist())
    front = reached
    while front:
        front = {int(n) for node in front for n in graph.edges[node] if n >= 0} - reached
        reached = reached | front
    assert len(reached) == 3000
    found, _ = graph.search(vectors[::10].astype(np.float32), 160)
    best = np.argsort(-(vectors[::10] @ vectors.T), axis=1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(found[:, :5], best, strict=True)]) >= 0.95


def test_neighbour_queries_are_searched_in_bounded_blocks(spark):
    source = np.random.default_rng(9)
    table = spark.createDataFrame([(i, source.normal(size=8).tolist()) for i in range(600)], "id long, embedding array<double>")
    stored, sent = dealt(table, table, shard_rows=200, query_rows=100)
    for rows, most in ((stored, 300), (sent, 150)):
        sizes = [r["count"] for r in rows.groupBy("shard", "block").count().collect()]
        assert len(sizes) == 3 * 6 and max(sizes) <= most
    whole, parts = (nearest_neighbours(table, table, 3, "id", shard_rows=200, query_rows=n).orderBy("query_id", "rank").collect()
                    for n in (600, 100))
    assert len(whole) == 1800 and whole == parts


def test_shards_are_balanced_and_move_few_rows(documents):
    table = documents([(i, f"t{i}") for i in range(2000)] + [(None, None), (7, "t7"), (7, "t7")])
    places = {}
    for shards in (7, 8):
        rows = assign_shards(table.select("doc_id", "text"), F.col("doc_id"), shards).collect()
        slots = {}
        for r in rows:
            slots.setdefault(r["shard"], []).append(r["slot"])
        assert len(rows) == 2003 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        places[shards] = {r["doc_id"]: r["shard"] for r in rows}
    moved = sum(places[7][i] != places[8][i] for i in range(2000))
    assert moved < 0.4 * 2000
    assert assign_shards(documents([]).select("doc_id"), F.col("doc_id"), 3).count() == 0
