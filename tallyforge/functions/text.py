"""Unicode-aware trimming, tokenization and keyword matching."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import (
    ColumnLike,
    any_of,
    as_column,
    constant_array,
    first_match,
    evaluate_once,
    recode,
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_CLASS = r"\p{IsWhite_Space}"
NON_SPACE_CLASS = r"\P{IsWhite_Space}"
WORD_CLASS = r"[\p{L}\p{N}_]"

EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
PHONE_PATTERN = r"[+][0-9]{1,3}-[0-9]{3}-[0-9]{3}-[0-9]{4}"


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: ColumnLike) -> Column:
    """Trim and lowercase the text so that case and whitespace variants of a category compare equal."""
    return F.lower(strip(text))


def blank_to_null(text: ColumnLike) -> Column:
    """Trim the text and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def or_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def or_unknown(text: ColumnLike) -> Column:
    """Trim the text and replace null with the ``Unknown`` category."""
    return F.coalesce(strip(text), F.lit("Unknown"))


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether the pattern matches the entire text."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def extract_full_match(text: ColumnLike, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A{SPACE_CLASS}*+({pattern}){SPACE_CLASS}*+\z", 1)


def words(text: ColumnLike) -> Column:
    """Split on whitespace, preserving case and punctuation. Return an empty array for null."""
    return F.regexp_extract_all(or_empty(text), F.lit(f"{NON_SPACE_CLASS}+"), 0)


def word_tokens(text: ColumnLike, stop_words: Collection[str] = ()) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores, excluding stop words."""
    tokens = F.regexp_extract_all(
        F.lower(or_empty(text)), F.lit(f"{WORD_CLASS}{{2,}}"), 0
    )
    return (
        F.filter(tokens, lambda token: ~is_listed(token, stop_words))
        if stop_words
        else tokens
    )


def is_listed(word: Column, vocabulary: Collection[str]) -> Column:
    """Check whether the word is in ``vocabulary``."""
    return word.isin(sorted(vocabulary)) if vocabulary else F.lit(False)


def with_pairs(tokens: ColumnLike) -> Column:
    """Return the tokens followed by their space-joined bigrams."""
    num_bigrams = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(tokens, 1, num_bigrams),
        F.slice(tokens, 2, num_bigrams),
        lambda x, y: F.concat_ws(" ", x, y),
    )
    return F.concat(tokens, bigrams)


def normalized_tokens(
    text: ColumnLike,
    stop_words: Collection[str],
    lemmas: Mapping[str, str],
    min_length: int = 3,
) -> Column:
    """Tokenize and lemmatize a post, removing URLs, mentions, non-letters, stop words and short tokens."""
    cleaned = or_empty(text)
    for pattern in (
        f"(?:http|www){NON_SPACE_CLASS}+",
        f"@{WORD_CLASS}+",
        f"[^A-Za-z{SPACE_CLASS}]+",
    ):
        cleaned = F.regexp_replace(cleaned, pattern, "")
    tokens = F.regexp_extract_all(F.lower(cleaned), F.lit(f"[a-z]{{{min_length},}}"), 0)
    filtered_tokens = F.filter(tokens, lambda token: ~is_listed(token, stop_words))
    return F.transform(
        filtered_tokens, lambda token: recode(token, lemmas, default=token)
    )


def contains_any(text: ColumnLike, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring word boundaries."""
    return any_of(as_column(text).contains(substring) for substring in substrings)


def first_contained(text: ColumnLike, substrings: Sequence[str]) -> Column:
    """Return the first entry in ``substrings`` that occurs in the text, or null if none does."""
    return first_match(
        [(as_column(text).contains(substring), substring) for substring in substrings]
    )


def all_contained(text: ColumnLike, substrings: Sequence[str]) -> Column:
    """Return all entries in ``substrings`` that occur in the text, preserving list order."""
    return evaluate_once(
        text,
        lambda value: F.filter(constant_array(substrings), lambda x: value.contains(x)),
    )


def has_phrase(tokens: ColumnLike, phrases: Iterable[str]) -> Column:
    """Check whether any of the phrases occurs as whole, consecutive tokens."""
    padded_text = F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))
    return contains_any(padded_text, (f" {phrase} " for phrase in phrases))


def longest_word(tokens: ColumnLike) -> Column:
    """Return the longest token, breaking ties by first occurrence, or null if there are no tokens."""
    candidates = F.transform(
        tokens,
        lambda token, index: F.struct(
            F.length(token), (-index).alias("earliness"), token.alias("word")
        ),
    )
    return F.array_max(candidates)["word"]


def extract_url_host(text: ColumnLike) -> Column:
    """Return the hostname of the first HTTP(S) URL, or null if there is none."""
    return F.nullif(F.regexp_extract(text, r"https?://([A-Za-z0-9.-]*)", 1), F.lit(""))


def classify_contact(contact: ColumnLike) -> Column:
    """Return ``email`` for a well-formed address, ``phone`` for an international number, otherwise ``other``."""
    branches = [
        (is_full_match(contact, EMAIL_PATTERN), "email"),
        (is_full_match(contact, PHONE_PATTERN), "phone"),
    ]
    return first_match(branches, "other")


def extract_digits(text: ColumnLike) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")
