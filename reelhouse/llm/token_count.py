"""Token counts of a byte-pair vocabulary without producing tokens.

A word's bytes are symbols in a linked list; a heap holds its adjacent pairs by merge rank.
The lowest pair merges until none is left, and the count is the number of symbols minus
the number of merges.  Words repeat, so a task remembers the counts it has found.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The split rule of byte-level byte-pair vocabularies.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 300_000
_WIDE_SPACE = regex.compile(r"\s [^ ]| \s")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class ByteMerges:
    """Merge ranks by pair of symbols, where a symbol is a number: a byte, or 256 plus the rank that made it.

    A pair's key is its left symbol times 2**20 plus its right one.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        if (spec["model"]["type"], split.get("type"), spec.get("normalizer")) != ("BPE", "ByteLevel", None) \
                or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("expected a byte-level BPE vocabulary without normaliser or added leading space")
        symbols = {letter: b for b, letter in enumerate(_byte_letters())}
        self.ranks: dict[int, int] = {}
        self.made: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[symbols[left] << 20 | symbols[right]] = rank
            self.made.append(symbols.setdefault(left + right, 256 + rank))
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.chunks: dict[str, int] = {}
        self.known: dict[str, int] = {}

    def merged(self, word: bytes) -> int:
        """Tokens of one word."""
        symbols = list(word)
        size = len(symbols)
        rank_of, made, merges = self.ranks.get, self.made, 0
        heap = []
        for i in range(size - 1):
            rank = rank_of(symbols[i] << 20 | symbols[i + 1])
            if rank is not None:
                heap.append((rank, i))
        if not heap:
            return size
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        symbols.append(-1)  # the end joins with nothing
        while heap:
            rank, i = heappop(heap)
            left, j, new = symbols[i], after[i], made[rank]
            if left < 0 or symbols[j] < 0 or rank_of(left << 20 | symbols[j]) != rank:
                continue  # a neighbour has merged since
            symbols[i], symbols[j] = new, -1
            after[i] = k = after[j]
            merges += 1
            if k < size:
                before[k] = i
                rank = rank_of(new << 20 | symbols[k])
                if rank is not None:
                    heappush(heap, (rank, i))
            h = before[i]
            if h >= 0:
                rank = rank_of(symbols[h] << 20 | new)
                if rank is not None:
                    heappush(heap, (rank, h))
        return size - merges

    def _word(self, word: str) -> int:
        count = self.known.get(word)
        if count is None:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            count = self.known[word] = self.merged(word.encode())
        return count

    def _chunk(self, chunk: str) -> int:
        count = self.chunks.get(chunk)
        if count is None:
            if len(self.chunks) >= CACHED_WORDS:
                self.chunks.clear()
            count = self.chunks[chunk] = sum(map(self._word, self.words.findall(chunk)))
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string inside it is one token."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self._plain, parts))
        return self._plain(text)

    def _plain(self, text: str) -> int:
        """Between two other characters a single space always starts a word, so most texts are cut there first."""
        if _WIDE_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace():
            return sum(map(self._word, self.words.findall(text)))
        first, *rest = text.split(" ")
        found, find = self.chunks.get, self._chunk
        return find(first) + sum([found(c) or find(c) for c in map(" ".__add__, rest)])


@lru_cache(maxsize=1)
def byte_merges(tokenizer_json: str) -> ByteMerges:
    """One vocabulary for all tasks of a worker process, with the counts they have found."""
    return ByteMerges(tokenizer_json)


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of each whole text (a null text has none), for a ``tokenizer.json`` document."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges = byte_merges(tokenizer_json)
        for texts in batches:
            yield pd.Series([merges.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)
