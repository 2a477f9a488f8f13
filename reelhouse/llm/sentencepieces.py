"""Encoding and decoding with a merge-type SentencePiece vocabulary.

Symbols start as single characters.  An agenda holds adjacent pairs whose union is a piece,
best score first and leftmost among equals; the top pair merges until the agenda is empty.
Short words keep their agendas side by side in arrays, long ones a heap each.  Characters
without a piece become byte pieces.  Every batch is checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.words import text_lists

SPACE = "▁"
CACHED_WORDS = 150_000
CHECKED_TOGETHER = 64
DECODED_TOGETHER = 1 << 16
SHORT = 64
NO_PAIR = 1 << 30
_SPACED_WORDS = re.compile(" *[^ ]+| +")
_PROBES = ("a  b", " a ", "ÀﬁＡé", "a\tb\nc", "　 x", "A­​B")


class MergeVocabulary:
    """Pieces of a merge-type model with byte fallback, their places in the order of scores, and the texts it has met."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        places = {score: place for place, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        self.places = {pieces[i]: places[library.get_score(i)] for i in plain}
        self.ids = {pieces[i]: i for i in plain}
        self.bytes = {int(pieces[i][3:-1], 16): i for i in range(size) if library.is_byte(i)}
        texts = [b""] * size
        for i in plain:
            texts[i] = pieces[i].replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            texts[i] = bytes([b])
        self.texts = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.sizes = np.fromiter(map(len, texts), np.int64, size)
        self.starts = np.cumsum(self.sizes) - self.sizes
        if len(self.bytes) != 256 or any(library.is_unused(i) for i in plain):
            raise ValueError("expected a vocabulary with all byte pieces and no unused piece")
        if any(library.normalize(p) != SPACE + p.replace(" ", SPACE) for p in _PROBES):
            raise ValueError("expected a model that only adds a leading space and marks spaces")
        # Words can be encoded alone if no piece goes on after a letter with a space mark.
        self.apart = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.known: dict[str, bytes] = {}  # ids packed as 32-bit numbers, to save memory
        self.letters = -1 - np.arange(0x110000, dtype=np.int32)  # a character without a piece stays below zero
        for piece in self.ids:
            if len(piece) == 1:
                self.letters[ord(piece)] = self.ids[piece]
        self.letters[ord(" ")] = self.letters[ord(SPACE)]
        joins = np.array([(self.ids[p[:k]] << 32 | self.ids[p[k:]], self.places[p], self.ids[p]) for p in self.ids
                          for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids] + [(1 << 62, NO_PAIR, -1)])
        self.pairs, self.pair_places, self.pair_ids = joins[np.argsort(joins[:, 0])].T.copy()

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded alone, each without the space before it."""
        text = text.replace(SPACE, " ")
        if not text or not self.apart:
            return [text] if text else []
        if "  " in f" {text} ":
            return [word[1:] for word in _SPACED_WORDS.findall(f" {text}")]
        return text.split(" ")

    def merge(self, word: str) -> list[int]:
        """Piece ids of one word and the space before it."""
        symbols: list[str] = list(f" {word}".replace(" ", SPACE))
        size = len(symbols)
        place = self.places.get
        # an entry is the place of the pair's score, then the position of its left symbol
        agenda = [p << 32 | i for i, p in enumerate(map(place, map(str.__add__, symbols, symbols[1:]))) if p is not None]
        if agenda:
            heapify(agenda)
            after, before = list(range(1, size + 1)), list(range(-1, size - 1))
            symbols.append("")  # the end joins with nothing
        while agenda:
            entry = heappop(agenda)
            i = entry & 0xFFFFFFFF
            left, j = symbols[i], after[i]
            right = symbols[j]
            if not left or not right or place(pair := left + right) != entry >> 32:
                continue  # a neighbour has merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (p := place(pair + symbols[k])) is not None:
                    heappush(agenda, p << 32 | i)
            h = before[i]
            if h >= 0 and (p := place(symbols[h] + pair)) is not None:
                heappush(agenda, p << 32 | h)
        ids: list[int] = []
        for symbol in filter(None, symbols):
            known = self.ids.get(symbol)
            if known is not None:
                ids.append(known)
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def _place(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, id) of the piece that each two neighbours make; NO_PAIR if they make none."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.pair_places[at], NO_PAIR), self.pair_ids[at]

    def merge_together(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of many words: each round merges the top pair of every word's agenda.

        Long words, where that would take many rounds, go alone.
        """
        letters = self.letters[np.frombuffer(" ".join(["", *words]).encode("utf-32-le"), dtype=np.uint32)].astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        long = sizes > SHORT
        word = np.repeat(np.arange(len(words)), sizes)
        merged = {words[i]: np.array(self.merge(words[i]), dtype=np.int32).tobytes() for i in np.flatnonzero(long).tolist()}
        symbol, word = letters[~long[word]], word[~long[word]]
        if not len(word):
            return merged
        starts, end = np.flatnonzero(np.diff(word, prepend=-1)), len(word)
        # neighbours are kept as positions; ``end`` stands for none, and makes no piece with any symbol
        symbol, alive = np.append(symbol, -1), np.ones(end, dtype=bool)
        after, before = np.arange(1, end + 2), np.arange(-1, end)
        after[starts[1:] - 1] = before[starts] = end
        place, joined = self._place(symbol, symbol[after.clip(max=end)])
        agenda = place << 32 | np.arange(end + 1)
        while True:
            top = np.minimum.reduceat(agenda[:end], starts)
            left = top[top < NO_PAIR << 32] & 0xFFFFFFFF
            if not len(left):
                break
            right = after[left]
            symbol[left] = joined[left]
            alive[right] = False
            agenda[right] = NO_PAIR << 32
            after[left] = following = after[right]
            before[following] = left
            first = np.concatenate((before[left], left))
            place, joined[first] = self._place(symbol[first], symbol[np.concatenate((left, following))])
            agenda[first] = place << 32 | first
        word, symbol = self._spell(word[alive], symbol[:end][alive])
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        ids, ends = symbol.astype(np.int32).tobytes(), np.append(starts[1:], len(word))
        return merged | {words[i]: ids[a:b] for i, a, b in zip(
            word[starts].tolist(), (4 * starts).tolist(), (4 * ends).tolist(), strict=True)}

    def _spell(self, word: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put byte pieces in the place of characters without a piece."""
        odd = np.flatnonzero(symbol < 0)
        if not len(odd):
            return word, symbol
        spelt = [[self.bytes[b] for b in chr(-1 - s).encode()] for s in symbol[odd].tolist()]
        times = np.ones(len(symbol), dtype=np.int64)
        times[odd] = [len(ids) for ids in spelt]
        symbol = np.repeat(symbol, times)
        symbol[symbol < 0] = np.concatenate(spelt)
        return np.repeat(word, times), symbol

    def packed(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Piece ids of each text as an array.  The library encodes the new words too; a difference is an error."""
        parts = [self.words(text) for text in texts]
        met = set().union(*parts)
        new = met.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known = {word: self.known[word] for word in met - new}
        merged = self.merge_together(list(new))
        self.check(merged)
        self.known |= merged
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in parts]

    def encode(self, texts: Iterable[str]) -> list[list[int]]:
        """Piece ids of each text."""
        return [ids.tolist() for ids in self.packed(texts)]

    def check(self, merged: dict[str, bytes]) -> None:
        """Compare merged words with the library's pieces, many words in one text where spaces keep them apart."""
        apart = [word for word in merged if self.apart and word and word[-1] != " "]
        groups = [apart[i:i + CHECKED_TOGETHER] for i in range(0, len(apart), CHECKED_TOGETHER)]
        groups += [[word] for word in merged if word and not (self.apart and word[-1] != " ")]
        for words, ids in zip(groups, self.library.encode([" ".join(words) for words in groups], num_threads=1), strict=True):
            if b"".join(map(merged.__getitem__, words)) != np.array(ids, dtype=np.int32).tobytes():
                raise ValueError(f"pieces of {words!r} differ from those of the sentencepiece library")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids; the leading space of the first piece is the one that encoding added."""
        ids, parts = np.asarray(ids, dtype=np.int32), []
        for first in range(0, len(ids), DECODED_TOGETHER):
            some = ids[first:first + DECODED_TOGETHER]
            sizes = self.sizes[some]
            before = np.cumsum(sizes) - sizes
            at = np.repeat(self.starts[some] - before, sizes)
            parts.append(self.texts[at + np.arange(len(at))].tobytes())
        return b"".join(parts).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def merge_vocabulary(model: bytes) -> MergeVocabulary:
    """One vocabulary for all tasks of a worker process, with the words they have merged."""
    return MergeVocabulary(model)


def encode_and_decode(text: Column, model: bytes) -> Column:
    """struct(ids, decoded) of each whole text (null counts as empty).

    The library encodes the words that are new in each batch too; a difference stops the job.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = merge_vocabulary(model)
        for texts in text_lists(batches):
            ids = vocabulary.packed(t or "" for t in texts)
            yield pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())),
                                              pa.array([vocabulary.decode(i) for i in ids], pa.string())], ["ids", "decoded"])

    return run(text)
