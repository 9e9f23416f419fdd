"""Pseudonymize PII with keyed surrogates of the same type, using only DataFrame operations.

Regexes detect email addresses, phone, card, account and social security numbers, IP addresses, secrets and names.
Each entity maps to the same surrogate across the corpus, regardless of how its mentions are formatted. Documents
without PII, usually the vast majority, pass through unchanged and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.columns import constant_array, first_match, evaluate_once
from tallyforge.llm import entities
from tallyforge.llm.entities import PERSON, STRUCTURED_PII_PATTERN, WORD_END, WORD_START
from tallyforge.llm.surrogates import (
    assign_surrogates,
    normalize_entity,
    format_surrogate,
)
from tallyforge.operators.joins import salted_join
from tallyforge.workspace import materialize_as_parquet

SPANS_TYPE = "array<struct<kind: string, start: int, length: int>>"
# Sentinel kind for a document's last segment, which has no mention. Its value is the row ID to avoid a hot join key.
END = "end"


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII with surrogates and return ``doc_id``, the updated ``text`` and the surrogate ``spans``.

    Each span has a ``kind``, a zero-based ``start`` and a ``length``.

    Capitalised words are detected as a name after a known given name or a title, or in a context such as "Dear ..." or
    "... said". Every capitalised or uppercase occurrence of those words in the document is then replaced, so
    "Anna Weber" and a later "WEBER" map to the same person. Given names preserve the gender inferred from the name
    list or title. Output is deterministic for a given ``key`` and corpus. Values derived from the key appear in the
    query plan, so treat plans and the shared directory as being as sensitive as the corpus.

    Null and empty texts are returned unchanged with no spans. Texts are never truncated. Duplicate rows and rows with
    a null ID are processed normally. Extra columns are ignored regardless of name. Empty input returns an empty result.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    docs = docs.select("doc_id", "text")
    has_mention = (
        F.col("text")
        .rlike(
            f"{entities.MENTION_START}(?:{STRUCTURED_PII_PATTERN}|{PERSON}){WORD_END}"
        )
        .eqNullSafe(True)
    )
    split_docs = _split_at_mentions(docs.filter(has_mention))
    segments = (
        split_docs.select(
            "row", "doc_id", F.posexplode(F.arrays_zip("gaps", "mentions", "genders"))
        )
        .select("row", "doc_id", "pos", "col.*")
        .toDF("row", "doc_id", "number", "gap", "mention", "gender")
        .withColumn(
            "kind",
            F.when(
                F.col("mention").isNotNull(), _classify_mention(F.col("mention"))
            ).otherwise(END),
        )
        .withColumn(
            "value",
            F.coalesce(
                normalize_entity(F.col("kind"), F.col("mention")),
                F.col("row").cast("string"),
            ),
        )
    )
    segments = materialize_as_parquet(segments)
    surrogates = assign_surrogates(segments.filter(F.col("kind") != END), key)
    replaced_segments = salted_join(
        segments, surrogates, ["kind", "value"], spread_by=["row", "number"]
    )
    unchanged_docs = docs.filter(~has_mention).withColumn(
        "spans", F.array().cast(SPANS_TYPE)
    )
    return unchanged_docs.unionByName(_reassemble_documents(replaced_segments))


def _split_at_mentions(docs: DataFrame) -> DataFrame:
    """Split each text into PII mentions and the text around them, inferring each mention's gender from titles.

    Each word of a name is a separate mention.
    """
    person_pattern = F.lit(entities.MENTION_START + PERSON + WORD_END)
    names = F.array_join(
        F.array_distinct(F.regexp_extract_all("text", person_pattern, 0)), ";"
    )
    capitalised_words = F.regexp_extract_all(
        "names", F.lit(f"{entities.NAME_WORD}|{entities.UPPERCASE_WORD}"), 0
    )
    name_words = F.array_except(capitalised_words, constant_array(entities.TITLES))
    case_variants = F.flatten(
        F.transform(
            name_words, lambda word: F.array(word, F.upper(word), F.initcap(word))
        )
    )
    # Sort descending so the regex tries a compound name before its prefix.
    alternatives = F.concat_ws(
        "|",
        F.lit(STRUCTURED_PII_PATTERN),
        F.sort_array(F.array_distinct(case_variants), asc=False),
    )
    titled_names = (
        F.regexp_extract_all("names", F.lit(entities.titled_given_name(gender))).alias(
            gender
        )
        for gender in entities.GENDERED_TITLES
    )

    def infer_genders(given_names: Column) -> Column:
        def lookup_gender(mention: Column) -> Column:
            return first_match(
                [
                    (F.array_contains(given_names[gender], mention), gender)
                    for gender in entities.GENDERED_TITLES
                ]
            )

        return F.transform("mentions", lookup_gender)

    return (
        docs.withColumn("names", names)
        .withColumn(
            "pattern",
            F.concat(
                F.lit(f"{entities.MENTION_START}(?:"),
                alternatives,
                F.lit(f"){WORD_END}"),
            ),
        )
        .withColumn("mentions", F.regexp_extract_all("text", F.col("pattern"), 0))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "mentions",
            evaluate_once(F.struct(*titled_names), infer_genders).alias("genders"),
            F.split("text", F.col("pattern")).alias("gaps"),
        )
    )


def _classify_mention(mention: Column) -> Column:
    structured_cases = [
        (mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in entities.PATTERNS.items()
    ]
    return first_match(structured_cases, "name")


def _reassemble_documents(segments: DataFrame) -> DataFrame:
    """Rebuild document text and spans from segments, each consisting of unchanged text followed by a surrogate."""
    replacement = format_surrogate(
        *map(F.col, ("kind", "mention", "value", "surrogate"))
    )
    segments = segments.select(
        "row",
        "doc_id",
        "number",
        "kind",
        "gap",
        F.coalesce(replacement, F.lit("")).alias("written"),
    )
    length = F.length("written")
    end_offset = F.sum(F.length("gap") + length).over(
        Window.partitionBy("row").orderBy("number")
    )
    span = F.struct(
        "kind", (end_offset - length).cast("int").alias("start"), length.alias("length")
    )
    with_spans = segments.select(
        "row",
        "doc_id",
        "number",
        F.concat("gap", "written").alias("text"),
        span.alias("span"),
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("number", "text", "span")))
    return (
        with_spans.groupBy("row", "doc_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "doc_id",
            F.array_join("pieces.text", "").alias("text"),
            F.filter(
                "pieces.span", lambda segment_span: segment_span["kind"] != END
            ).alias("spans"),
        )
    )
