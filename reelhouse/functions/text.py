"""Text expressions: URL slug bases and case-insensitive literal search."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _ascii_fold(name: str | None) -> str | None:
    if name is None:
        return None
    if name.isascii():
        return name
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")


@pandas_udf(T.StringType())
def ascii_fold(names: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition with every non-ASCII character dropped.

    Spark has no NFKD function; this Arrow-batched helper is the only per-row Python
    step, and ASCII names pass through it untouched.
    """
    return names.map(_ascii_fold, na_action="ignore")


def dash_slug(text: Column) -> Column:
    """Lower case, runs outside a-z0-9 to one dash, no dash at either end, ``untitled`` if empty."""
    dashed = F.regexp_replace(F.lower(text), r"[^a-z0-9]+", "-")
    trimmed = F.regexp_replace(dashed, r"^-+|-+$", "")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.lit("untitled")).otherwise(trimmed)


def is_ascii(text: Column) -> Column:
    """True for ASCII-only text and for null."""
    return F.coalesce(text.rlike(r"^[\x00-\x7F]*$"), F.lit(True))


def slug_base(name: Column) -> Column:
    """Lower-case ASCII slug of a name; ``untitled`` when nothing is left.

    The JVM does the lower-casing and dash rules; ``ascii_fold`` returns ASCII names
    unchanged, so only non-ASCII names pay for the decomposition.
    """
    return dash_slug(F.when(is_ascii(name), name).otherwise(ascii_fold(name)))


def contains_ignore_case(text: Column, needle: str) -> Column:
    """True when ``text`` contains ``needle`` literally, both sides upper-cased."""
    return F.contains(F.upper(text), F.lit(needle.upper()))
