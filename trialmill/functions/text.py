"""Case conversion, keyword matching and tokenization for free text."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    translate,
)

from trialmill.functions.arrays import map_sliding_windows

# Java regex character class matching Unicode letters and decimal digits.
WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def ascii_lower(text: Column) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether any keyword occurs as a literal substring, ignoring case for ASCII only."""
    pattern = "|".join(re.escape(keyword) for keyword in keywords if keyword)
    return text.rlike(f"(?i){pattern}") if pattern else lit(False)


def words(text: Column) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order."""
    return regexp_extract_all(lower(text), lit(f"{WORD_CHARACTER}+"), 0)


def wording(text: Column) -> Column:
    """Normalize the text to lowercase tokens joined by single spaces, without punctuation."""
    return array_join(words(text), " ")


def phrases(tokens: Column, n: int) -> Column:
    """Build space-separated n-grams from the tokens, preserving order and duplicates."""
    return map_sliding_windows(tokens, n, lambda *ngram: concat_ws(" ", *ngram))


def list_items(text: Column) -> Column:
    """Split the text on semicolons, trimming spaces and dropping empty items."""
    return regexp_extract_all(text, lit("[^; ](?:[^;]*[^; ])?"), 0)
