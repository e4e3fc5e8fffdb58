"""Normalize item descriptions, which point-of-sale (POS) systems print in full, abbreviated or padded."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# POS systems truncate brand names to roughly this many characters.
STEM_LENGTH = 7


def tokenize(text: str) -> Column:
    """Split text into lowercase alphabetic and numeric tokens, so that "12OZ" matches "12 oz"."""
    return expr(
        rf"""regexp_extract_all(replace(lower({text}), "'", ''), r'[\p{{L}}\p{{M}}]+|\p{{N}}+', 0)"""
    )


def abbreviation_key(description_words: str, brand_words: str) -> Column:
    """Build a match key shared by a description and its POS abbreviations; null if it has no words.

    The first word, usually the brand, is truncated to ``STEM_LENGTH``. Subsequent brand words are dropped, and
    vowels are removed from the rest: "Sunnyvale Farms mini rolls, 1 l" matches "SUNNYVA MN RLLS 1L".
    """
    without_vowels = f"translate({_join_trailing_words(description_words, brand_words)}, 'aeiou', '')"
    return expr(
        f"concat(left(get({description_words}, 0), {STEM_LENGTH}), ' ', {without_vowels})"
    )


def unabbreviated_name(description_words: str, brand_words: str) -> Column:
    """Return the words used by ``abbreviation_key`` in full; null if the description already looks abbreviated."""
    first_word = f"get({description_words}, 0)"
    trailing_words = _join_trailing_words(description_words, brand_words)
    is_unabbreviated = (
        f"length({first_word}) > {STEM_LENGTH} OR {trailing_words} RLIKE '[^ ][aeiou]'"
    )
    return expr(
        f"if({is_unabbreviated}, concat({first_word}, ' ', {trailing_words}), NULL)"
    )


def _join_trailing_words(description_words: str, brand_words: str) -> str:
    return f"array_join(filter({description_words}, (word, i) -> i > 0 AND NOT word <=> get({brand_words}, i)), ' ')"
