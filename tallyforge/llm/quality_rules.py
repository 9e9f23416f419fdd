"""Apply line-level quality filters and reject documents that lose too much text.

Filtering lines first preserves a good article surrounded by menus and cookie notices, which a document-level rule
would either drop or keep with its boilerplate. All logic uses per-row column expressions, so there is no shuffle and
no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import first_match, evaluate_once
from tallyforge.functions.numeric import ratio_or_zero
from tallyforge.functions.text import contains_any, is_full_match, or_empty
from tallyforge.operators.cleaning import with_column_computed_once
from tallyforge.sources.tables import spread

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 8

# Sentence-ending punctuation at the end of a word, or a CJK terminator, which needs no trailing space.
SENTENCE_END = r"""[.!?…؟।։።]["'”’“»«)\]]*+(?!\S)|[。！？]"""
PUNCTUATION_OR_SYMBOL = r"[\p{P}\p{S}]"
MARKS_PER_CHARACTER, SPARE_MARKS = 0.15, 4
MENU_SEPARATOR = r"\||\s[>›»·•/]\s"
MENU_ITEM_CHARACTERS = 25
# Full-line patterns for navigation links and engagement counters.
NAVIGATION_PATTERNS = (
    r"home|menu|search|log ?in|sign (?:in|up)|next|previous|back to top|skip to (?:main )?content|(?:read|show) more",
    r"page \d+(?: of \d+)?",
    r"[\d.,]++[km]? (?:likes?|comments?|shares?|views?|replies)",
    r"(?:https?://|www\.)\S++",
)
# Phrases from legal and technical notices in English, German, French and Spanish.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "tous droits réservés",
    "politique de confidentialité",
    "utilise des cookies",
    "todos los derechos reservados",
    "política de privacidad",
    "utiliza cookies",
)
MAX_BOILERPLATE_CHARACTERS = 200

# Predicate that takes a trimmed line and returns true if it should be removed.
LineRule = Callable[[Column], Column]


def is_navigation(line: Column) -> Column:
    """Check whether a line is a menu or breadcrumb of short items, or a standalone link, button or counter."""
    n_separators = F.regexp_count(line, F.lit(MENU_SEPARATOR))
    is_menu = n_separators >= F.greatest(
        F.lit(1), F.length(line) / MENU_ITEM_CHARACTERS - 1
    )
    return is_menu | is_full_match(
        line,
        rf"(?i)[^\p{{L}}\p{{N}}]*+(?:{'|'.join(NAVIGATION_PATTERNS)})[^\p{{L}}\p{{N}}]*+",
    )


def is_boilerplate(line: Column) -> Column:
    """Check for a short line with a boilerplate phrase. Longer paragraphs, e.g. on privacy policies, do not match."""
    return (F.length(line) <= MAX_BOILERPLATE_CHARACTERS) & evaluate_once(
        F.lower(line), lambda lower: contains_any(lower, BOILERPLATE_PHRASES)
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether a line has no sentence terminator, or far more punctuation and symbols than typical prose."""
    max_punctuation = MARKS_PER_CHARACTER * F.length(line) + SPARE_MARKS
    return ~line.rlike(SENTENCE_END) | (
        F.regexp_count(line, F.lit(PUNCTUATION_OR_SYMBOL)) > max_punctuation
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum percentage of repeated words, and maximum fraction of text removed by cleaning."""

    least_words: int = 20
    repeated_percent: int = 30
    lost_share: float = 0.3


def clean_documents(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Clean each document and return its ``doc_id``, the ``text_statistics`` of the original text, and these columns:

    * ``base_failed``: whether the original text is too short or too repetitive.
    * ``kept``: true if ``base_failed`` is false and ``lost_share`` is within its threshold. Thresholds are inclusive.
    * ``lost_share``: the fraction of characters removed, measured on trimmed lines.
    * ``removed_lines``: the one-based ``line_no`` of each removed line and the first ``rule`` it matched.
    * ``clean_text``: the remaining lines, unchanged. Blank lines are always retained.

    Null text is treated as empty. Texts are never truncated. Duplicate rows and rows with a null ID are processed
    normally. Extra columns are ignored regardless of name. Empty input returns an empty result.
    """
    texts = spread(docs.select("doc_id", or_empty("text").alias("text")))
    lines = F.transform(
        F.split("text", "\n"), lambda line, index: _apply_line_rules(line, index, rules)
    )
    annotations_struct = F.struct(
        text_statistics(F.col("text")).alias("statistics"), lines.alias("lines")
    )
    annotated_docs = with_column_computed_once(
        texts, "found", annotations_struct
    ).select("doc_id", "found.statistics.*", "found.lines")

    removed_lines = F.filter("lines", lambda line: line["rule"].isNotNull())
    removed_fraction = ratio_or_zero(
        _sum_counts(removed_lines["characters"]), _sum_counts(F.col("lines.characters"))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > thresholds.repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < thresholds.least_words) | is_repetitive
    output_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= thresholds.lost_share),
        "lost_share": removed_fraction,
        "removed_lines": F.transform(
            removed_lines, lambda line: line.dropFields("text", "characters")
        ),
        "clean_text": F.array_join(
            F.filter("lines", lambda line: line["rule"].isNull())["text"], "\n"
        ),
    }
    return annotated_docs.withColumns(output_columns).drop("lines")


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts for a text, with words delimited by ASCII whitespace.

    * ``n_words``: total words.
    * ``word_chars``: total characters in those words.
    * ``n_symbols``: markup and currency symbols.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    """
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": evaluate_once(non_blank_lines, _count_duplicates),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(WORD), 0), compute_counts)


def _apply_line_rules(
    line: Column, index: Column, rules: Mapping[str, LineRule]
) -> Column:
    def annotate_line(trimmed: Column) -> Column:
        matched_rule = F.when(
            trimmed != "",
            first_match([(rule(trimmed), name) for name, rule in rules.items()]),
        ).cast("string")
        fields = {
            "line_no": index + 1,
            "rule": matched_rule,
            "text": line,
            "characters": F.length(trimmed),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return evaluate_once(F.trim(line, F.lit(ASCII_WHITESPACE)), annotate_line)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Most texts have none, which a cheap hash check detects. For the rest, n-grams are sorted and compared as strings.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, index: Column) -> Column:
            return F.least(F.lit(WINDOW_WORDS), F.get(sorted_starts, index + 1) - start)

        return _sum_counts(F.transform(sorted_starts, count_non_overlapping_words))

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    has_duplicate_hashes = F.when(
        F.size(words) > WINDOW_WORDS, evaluate_once(hashes, _count_duplicates) > 0
    )
    duplicate_starts = evaluate_once(
        F.sort_array(F.transform(starts, build_ngram_struct)), find_duplicate_starts
    )
    return F.when(
        has_duplicate_hashes, evaluate_once(duplicate_starts, count_covered_words)
    ).otherwise(0)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _sum_counts(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
