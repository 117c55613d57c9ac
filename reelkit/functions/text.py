"""Text normalisation and tokenisation expressions."""

from __future__ import annotations

from functools import lru_cache
from importlib import resources

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from handles and action names: space and tab.
HANDLE_TRIM_CHARS = " \t"

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


@lru_cache(maxsize=1)
def english_stop_words() -> tuple[str, ...]:
    """The 318-word English stop list, in alphabetical order."""
    text = resources.files(__package__).joinpath("english_stop_words.txt").read_text("utf-8")
    return tuple(w.strip() for w in text.splitlines() if w.strip() and not w.startswith("#"))


def trim_chars(col: Column, chars: str = HANDLE_TRIM_CHARS) -> Column:
    """Remove ``chars`` from both ends of a string column."""
    return F.btrim(col, F.lit(chars))


def normalize_handle(col: Column) -> Column:
    """Trim spaces and tabs at both ends and lower-case; null stays null."""
    return F.lower(trim_chars(col))


def clean_action(col: Column) -> Column:
    """Action names as compared everywhere: trimmed and lower-cased."""
    return F.lower(trim_chars(col))


def null_as_text(col: Column, null_text: str = "nan") -> Column:
    """Cast to text and write a missing value as ``null_text``."""
    return F.coalesce(col.cast("string"), F.lit(null_text))


def join_text(*cols: Column, null_text: str = "nan") -> Column:
    """Join the columns by single spaces, each null written as ``null_text``."""
    return F.concat_ws(" ", *[null_as_text(c, null_text) for c in cols])


def tokens(text: Column, stop_words: tuple[str, ...] | None = None) -> Column:
    """Lower-cased tokens of ``text`` in text order, stop words removed, repeats kept."""
    words = english_stop_words() if stop_words is None else stop_words
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    if not words:
        return found
    # isin over literals becomes a hash-set lookup (InSet) in the plan.
    return F.filter(found, lambda t: ~t.isin(*words))
