"""Whitespace normalisation, word tokenization and trigram similarity for titles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    substr,
    transform,
    trim,
    try_divide,
)

# The characters with the Unicode White_Space property. Spark's own trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalise_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def tokenize_words(text: Column) -> Column:
    """Split the text into lowercase tokens of letters and decimal digits, preserving order."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return transform(tokens, lambda token: lower(token))


def word_set(text: Column) -> Column:
    """Return the distinct words, sorted so that equal sets compare equal as arrays."""
    return sort_array(array_distinct(tokenize_words(text)))


def trigram_set(text: Column) -> Column:
    """Return the distinct code point trigrams of the lowercased text, without padding."""
    # Extracting non-overlapping trigrams at each of three offsets is linear in the text length.
    trigrams_by_offset = [
        regexp_extract_all(substr(lower(text), lit(start)), lit("(?s).{3}"), 0)
        for start in (1, 2, 3)
    ]
    return array_distinct(concat(*trigrams_by_offset))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two duplicate-free arrays."""
    intersection_size = size(array_intersect(left, right))
    return safe_divide(intersection_size, size(left) + size(right) - intersection_size)
