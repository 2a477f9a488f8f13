"""Phrases, the n-gram join and resampling against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from reelhouse.llm.collocations import Collocations, collocations
from reelhouse.llm.ngram_join import NgramJoin, ngram_join
from reelhouse.llm.resampling import Resampling, resample, smallest_reaching

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one"), (904, "One"), (905, "ein wort \x1c"), (906, "ein  WORT \x1c")]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# phrases

def _phrases(rows, rule):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, rule.longest + 1):
                counts.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    whole = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= rule.least}
    longer = Counter()
    for (lang, words), a in whole.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    longer[lang, words[i:j]] = max(longer[lang, words[i:j]], a)
    out = {}
    for (lang, words), a in whole.items():
        if not (longer[lang, words] and 100 * longer[lang, words] >= rule.covered * a):
            cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((10**6 * a * a // (l * r), k) for k, (l, r) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *cuts[k]))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, found in out.items()
            for rank, (score, a, p, l, r) in enumerate(sorted(found)[:rule.most], 1)}


def _sentences(source):
    """Made-up sentences over a small vocabulary, with set phrases, odd spacing and punctuation."""
    words = [f"w{i}" for i in range(25)] + ["Ünder", "new york city", "a\tb", "x\x1cy", "…"]
    return "".join(source.choice(words) + source.choice([" ", " ", " ", "  ", ", ", ". ", "\n", "!"]) for _ in range(60))


@pytest.mark.parametrize("rule", [Collocations(), Collocations(longest=4, least=5, most=40), Collocations(print_bits=3)])
def test_phrases_match_brute_force(documents, rule):
    source = random.Random(4)
    rows = [(i, _sentences(source), source.choice(["en", "en", "de", None])) for i in range(80)]
    rows += [(None, "new york city", "de"), (7, rows[3][1], "en"), (200, None, "fr"), (201, "", None), (202, ".,;", "en")]
    assert {tuple(r) for r in collocations(documents(rows), rule).collect()} == _phrases(rows, rule)


def test_phrases_of_an_empty_table(documents):
    assert collocations(documents([])).count() == 0


# the join

def _links(rows, rule):
    sets = {}
    for i, text in rows:
        words = WORD.findall(_lower(text))
        n = rule.words
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} or ({tuple(words)} if words else set())
    near = {a: [b for b in sets if a != b and sets[a] & sets[b]
                and 100 * len(sets[a] & sets[b]) >= rule.percent * len(sets[a] | sets[b])] for a in sets}
    found = {}
    for a in sets:
        reached, edge = {a}, [a]
        while edge:
            edge = [b for b in near[edge.pop()] if b not in reached and not reached.add(b)] + edge
        found[a] = (len(sets[a]), min(reached), len(near[a]))
    return found


def _edited(text, edits, source):
    words = text.split()
    for _ in range(edits):
        words[source.randrange(len(words))] = f"x{source.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("rule", [NgramJoin(3, 90), NgramJoin(4, 60, block_grams=1500), NgramJoin(2, 80, block_docs=7)])
def test_join_matches_brute_force(documents, prose, rule):
    source = random.Random(1)
    rows = []
    for base in (prose(14), prose(60), prose(61), prose(300), prose(900)):
        rows += [(len(rows) + k, _edited(base, source.randrange(1 + len(base) // 100), source)) for k in range(25)]
    rows += [(500 + k, rows[60][1]) for k in range(5)] + [(600 + k, prose(80)) for k in range(10)]
    rows += [(700 + k, " ".join(rows[30][1].split()[:60 - k])) for k in range(12)] + ODD
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in ngram_join(documents(rows), rule).collect()}
    assert got == _links(rows, rule)


def test_join_of_repeated_and_null_ids(documents, prose):
    a, b = prose(50), prose(50)
    rows = [(3, a), (3, a), (3, b), (1, b), (None, a), (None, None), (9, a)]
    got = sorted((tuple(r)[0], tuple(r)[2]) for r in ngram_join(documents(rows)).collect() if r["doc_id"] is not None)
    assert got == [(1, 1), (3, 1), (3, 1), (3, 1), (9, 1)]
    assert ngram_join(documents([])).count() == 0


# resampling

def _resampled(rows, target, rule):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, rule.longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % rule.buckets for r in runs]

    corpus = Counter(f for _, text in rows for f in features(text)[1])
    wanted = Counter(f for text in target for f in features(text)[1])
    corpus_size, wanted_size = corpus.total() + rule.buckets, wanted.total() + rule.buckets
    gain = {f: math.floor(1000 * math.log((wanted[f] + 1) * corpus_size / ((corpus[f] + 1) * wanted_size))) for f in corpus}
    out, pool = {}, []
    for i, text in rows:
        n, found = features(text)
        weight = sum(gain[f] for f in found)
        h = int(hashlib.sha256(f"{rule.seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(found), weight, score, None)
        if n >= rule.least_words:
            pool.append((-score, i))
    for rank, (_, i) in enumerate(sorted(pool)[:rule.percent * len(pool) // 100], 1):
        out[i] = (*out[i][:3], rank)
    return out


@pytest.mark.parametrize("rule", [Resampling(), Resampling(longest_run=2, buckets=50, least_words=5, percent=60, seed="s")])
def test_resampling_matches_brute_force(spark, documents, prose, rule):
    source = random.Random(3)
    rows = [(i, prose(source.randrange(1, 60)) + source.choice(["", "...", " Éa-B\x7f9"])) for i in range(300)] + ODD
    target = [prose(30) for _ in range(9)] + [None, ""]
    got = resample(documents(rows), spark.createDataFrame([(t,) for t in target], "text string"), rule).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == _resampled(rows, target, rule)


def test_resampling_draws_exactly_the_share_among_ties(spark, documents):
    rows = [(None, "a " * 30)] * 5 + [(7, "a " * 30)] * 40 + [(9, None)]
    target = spark.createDataFrame([("b",)], "text string")
    ranks = [r["rank"] for r in resample(documents(rows), target, Resampling(percent=50)).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 21)) and len(ranks) == 46
    assert resample(documents([]), target).count() == 0


def test_smallest_value_that_enough_rows_reach(spark):
    source = random.Random(8)
    values = [source.choice([source.randrange(-9, 9), source.randrange(-2**63, 2**63)]) for _ in range(99)]
    rows = spark.createDataFrame([(v,) for v in values], "v long").cache()
    assert [smallest_reaching(rows, "v", n) for n in (1, 50, 99)] == [sorted(values)[n - 1] for n in (1, 50, 99)]
