"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A text is compressed with every
dictionary and belongs to the language that makes it smallest; when the runner-up comes
too close, the text is rejected.  Every block of a text starts from the dictionary anew, so the
languages stay as far apart in a long text as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.compression import DICTIONARY_BYTES, compressor, excerpt, samples
from reelhouse.llm.words import text_lists

UNKNOWN = "und"
BLOCK_BYTES = 2048
_LETTERS = bytes(i if i >= 128 or chr(i).isalpha() else 32 for i in range(256))


def lower_words(text: str) -> bytes:
    """The lower-case words of a whole text in order, repeats included."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    docs_per_language: int = 400, chars: int = 300) -> dict[str, bytes]:
    """{language: dictionary}, most frequent sample first; null languages are left out.

    It reads excerpts of at most ``docs_per_language`` texts of each language.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), excerpt(F.col(text_col), chars).alias("text"))
    learned = {}
    for lang, texts in samples(rows, "lang", "text", docs_per_language).items():
        words = b" ".join(t.lower().encode().translate(_LETTERS) for t in texts)
        learned[lang] = b" ".join(words.split())[:DICTIONARY_BYTES]
    return {lang: words for lang, words in learned.items() if len(words) >= 8}


def language_of(text: Column, languages: dict[str, bytes], min_margin: float = 0.01) -> Column:
    """struct(lang, score, accepted) of a text column.

    ``score`` is the winner's share when each compressed byte halves a language's weight.
    ``accepted`` is false if the runner-up is less than ``min_margin`` larger, and for a
    null text or one without letters, which are ``und`` with score 0.  Between equal sizes
    the first language of ``languages`` wins.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = {lang: compressor(words) for lang, words in languages.items()}

        def one(value: str | None) -> tuple[str, float, bool]:
            words = lower_words(value or "")
            if not models or not words or (words.isascii() is False and not any(map(str.isalpha, value))):
                return UNKNOWN, 0.0, False
            blocks = [words[i:i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
            sizes = {lang: sum(len(model.compress(block)) for block in blocks) for lang, model in models.items()}
            best = min(sizes, key=sizes.get)
            others = [size for lang, size in sizes.items() if lang != best]
            share = 1 / (1 + sum(0.5 ** min(size - sizes[best], 99) for size in others))
            return best, share, not others or min(others) >= sizes[best] * (1 + min_margin)

        for texts in text_lists(batches):
            lang, score, accepted = zip(*map(one, texts), strict=True)
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(accepted, pa.bool_())], ["lang", "score", "accepted"])

    return classify(text)
