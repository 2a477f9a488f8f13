"""Toxicity from a learned lexicon, matched with one spelling error and read in context.

The lexicon is a trie of terms that mark toxic labelled documents.  A word is matched by
walking the trie together with the states of a Levenshtein automaton, so all terms within
one edit are found in one walk.  Words that harmless documents use are no misspelt terms, and
a misspelt term weighs as much as the term itself.  Words around a match tell quotation from abuse: a term
inside quotation marks counts as a separate, usually weaker, feature.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.calibration import fit_logistic, probability
from reelhouse.session import written

EXACT, NEAR = 2, 1
END = "$"
OPENING, CLOSING = frozenset("\"'“„«‘"), frozenset("\"'”“»’")
CONTEXT_WORDS = 8
MOST_COUNTED = 8
CACHED_WORDS = 400_000


class Lexicon:
    """Terms in a trie.  ``term$`` is a whole word; a term without ``$`` starts words of any ending.

    ``ordinary`` words are never taken for a misspelt term.
    """

    def __init__(self, terms: Collection[str], near_from: int = 5, ordinary: Collection[str] = ()):
        self.root: dict = {}
        self.ordinary = frozenset(ordinary)
        self.near_from = near_from
        for term in terms:
            node = self.root
            for letter in term.removesuffix(END):
                node = node.setdefault(letter, {})
            node[END] = node.get(END, False) or not term.endswith(END)
        sizes = {len(term.removesuffix(END)) for term in terms}
        self.near_sizes = {size + edit for size in sizes for edit in (-1, 0, 1) if min(size, size + edit) >= near_from}
        self.known: dict[str, int] = {}

    def match(self, word: str) -> int:
        """EXACT for a term (or a word that starts with an open one), NEAR for a word one edit away, else 0."""
        node = self.root
        for letter in word:
            node = node.get(letter)
            if node is None:
                break
            if node.get(END):
                return EXACT
        else:
            if END in node:
                return EXACT
        return NEAR if len(word) in self.near_sizes and word not in self.ordinary and self._one_edit(word) else 0

    def _one_edit(self, word: str) -> bool:
        """Follow the automaton's states: (letters read, trie node) before the edit, then exactly."""
        node, size = self.root, len(word)
        for i in range(size + 1):
            here, after = word[i:i + 1], word[i + 1:i + 2]
            if here and (after or END) in node and self._ends(node, word[i + 1:], i):  # a letter too many
                return True
            for letter, child in node.items():
                if letter == END:
                    continue
                if (here or END) in child and self._ends(child, word[i:], i + 1):  # a letter missing
                    return True
                if here and (after or END) in child and self._ends(child, word[i + 1:], i + 1):  # another letter
                    return True
            node = node.get(here) if here else None
            if node is None:
                return False
        return False

    def _ends(self, node: dict, rest: str, depth: int) -> bool:
        for letter in rest:
            node = node.get(letter)
            if node is None:
                return False
        return END in node and depth + len(rest) >= self.near_from


    def look(self, token: str) -> int:
        """``match`` for a token's letters, remembered for the next text."""
        found = self.known.get(token)
        if found is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            word = token if token.isalpha() else "".join(filter(str.isalpha, token))
            found = self.known[token] = self.match(word)
        return found

UNSEEN = 3  # what a sample without any use leaves possible, at 95% confidence


@lru_cache(maxsize=1)
def shared_lexicon(terms: tuple[str, ...], ordinary: tuple[str, ...]) -> Lexicon:
    """One lexicon for all tasks of a worker process, with the words they have met."""
    return Lexicon(terms, ordinary=ordinary)


def learn_terms(docs: DataFrame, labels: DataFrame, most_docs: int = 12_000, most_terms: int = 5_000,
                least_docs: int = 4, precision: float = 0.8) -> tuple[list[str], list[str]]:
    """(terms, ordinary) of ``docs`` (id, text) with ``labels`` (id, label).

    The terms are words and word beginnings that mark toxic documents; ordinary words are one
    edit away from a term but don't mark them.

    It learns from at most ``most_docs`` labelled documents, half of them toxic if there are
    as many, and keeps at most ``most_terms`` terms, the most frequent first.  Each kind counts by
    its share of all labels, not of the sample, and ``UNSEEN`` more harmless uses than were seen are
    assumed, so the smaller the sampled share of harmless documents, the more toxic ones a term
    needs.  A whole word stays beside its own beginning, which is too short to be matched with a spelling error.
    """
    half = most_docs // 2
    totals = {row["label"]: row["count"] for row in labels.groupBy("label").count().collect()}
    toxic_weight, harmless_weight = (max(1.0, totals.get(kind, 0) / half) for kind in (1, 0))
    chosen = [labels.where(F.col("label") == kind).orderBy(F.xxhash64("id"), "id").limit(half) for kind in (0, 1)]
    taught = docs.join(F.broadcast(chosen[0].union(chosen[1])), "id")
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    starts = F.expr("""array_distinct(flatten(transform(filter(words, w -> length(w) >= 4), w ->
        array_append(transform(sequence(4, least(length(w), 8)), k -> left(w, k)), concat(w, '$')))))""")
    counts = written(taught.select("label", words.alias("words")).select("label", F.explode(starts).alias("term"))
                     .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("label").alias("all")), "terms")
    toxic = F.col("toxic") * toxic_weight
    marks = toxic >= precision * (toxic + (F.col("all") - F.col("toxic") + UNSEEN) * harmless_weight)
    kept = (counts.where((F.col("toxic") >= least_docs) & marks)
            .orderBy(F.desc("toxic"), F.length("term"), "term").limit(most_terms))
    found = {row["term"] for row in kept.collect()}
    terms = sorted(t for t in found if t.endswith(END) or not any(t[:k] in found for k in range(4, len(t))))

    @F.pandas_udf("boolean")
    def misspelt(batch: pd.Series) -> pd.Series:
        look = shared_lexicon(tuple(terms), ()).look
        return pd.Series([look(word) == NEAR for word in batch], dtype=bool)

    harmless = counts.where(F.col("term").endswith(END) & ~marks & (F.col("toxic") < F.col("all")))
    harmless = harmless.select(F.rtrim("term", F.lit(END)).alias("word")).where(misspelt("word"))
    return terms, sorted(row["word"] for row in harmless.collect())


def term_counts(text: Column, terms: list[str], ordinary: list[str]) -> Column:
    """struct(abuse, near, quoted): uses of terms outside quotation, those of them misspelt, and uses in quotation."""

    @F.pandas_udf("abuse int, near int, quoted int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        look = shared_lexicon(tuple(terms), tuple(ordinary)).look

        def one(value: str | None) -> tuple[int, int, int]:
            tokens = (value or "").lower().split()
            hits = {token for token in set(tokens) if look(token)}
            total = {EXACT: 0, NEAR: 0, "quoted": 0}
            for i, token in enumerate(tokens) if hits else ():
                if token in hits:
                    total["quoted" if _quoted(tokens, i) else look(token)] += 1
            return total[EXACT] + total[NEAR], total[NEAR], total["quoted"]

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["abuse", "near", "quoted"], dtype="int32")

    return count(text)


def _closes(token: str) -> bool:
    return token.rstrip(".,;:!?")[-1:] in CLOSING


def _quoted(tokens: list[str], at: int) -> bool:
    """Whether a quotation opens before (or at) the word and closes after (or at) it, nearby."""
    for i in range(at, max(-1, at - CONTEXT_WORDS - 1), -1):
        if tokens[i][0] in OPENING:
            return any(map(_closes, tokens[at:at + CONTEXT_WORDS + 1]))
        if i < at and _closes(tokens[i]):
            return False
    return False


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """(id_col, score, abuse, near, quoted) for every row of ``docs``; ``labels`` (id_col, label_col 0 or 1) teaches it.

    Null labels and ids teach nothing; an empty or null text has no terms and gets the score of
    a text without any.
    """
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = term_counts(F.col("text"), *learn_terms(source, marked))
    counted = written(source.select("id", counts.alias("c")).select("id", "c.*"), "toxicity")
    names = ["used", "quoted"]
    features = [F.log1p(F.least(n, F.lit(MOST_COUNTED))) for n in (F.col("abuse"), F.col("quoted"))]
    seen = (counted.join(marked, "id").select("label", *[f.alias(n) for f, n in zip(features, names, strict=True)])
            .groupBy("label", *names).count().orderBy("label", *names).toPandas().astype(float))
    weights = fit_logistic(seen[names].to_numpy(), seen["label"].to_numpy(), seen["count"].to_numpy())
    return counted.select(F.col("id").alias(id_col), probability(features, weights).alias("score"),
                          "abuse", "near", "quoted")
