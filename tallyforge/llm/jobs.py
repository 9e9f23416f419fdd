"""Jobs that run each corpus operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.columns import constant_array, recode
from tallyforge.functions.hashing import DEFAULT_SEED, uniform
from tallyforge.llm.decontamination import find_leaks
from tallyforge.llm.language_id import fit_language_model
from tallyforge.llm.line_dedup import dedup_lines
from tallyforge.llm.mixing import Level, mix_sources
from tallyforge.llm.pii import replace_pii
from tallyforge.llm.quality import QualityModel, fit_quality_model
from tallyforge.llm.quality_rules import clean_documents
from tallyforge.llm.search import build_index
from tallyforge.llm.simhash import simhash_groups
from tallyforge.llm.token_alignment import align_tokens
from tallyforge.llm.token_counts import count_tokens
from tallyforge.llm.toxicity import fit_toxicity_model, flag_toxic, language_thresholds
from tallyforge.llm.whitening import fit_whitening, identity_error, is_finite_vector
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize_as_parquet

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD, CALIBRATION_SHARE = 0.3, 0.2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
QUERY_EVERY = 50
GRID_STEPS, WHITENED_COMPONENTS = 256, 4

SURROGATE_KEY_SETTING = "spark.tallyforge.surrogate.secret"
# This key is public, so use it for trial runs only.
TRIAL_SURROGATE_KEY = "tallyforge trial run"

# Training mixture configuration: the sources in each domain, and the weights at each level of the hierarchy.
DOMAIN_SOURCES = {
    "manuals": ("src1", "src2"),
    "books": ("src3", "src4", "src5", "src6"),
    "news": ("src7", "src8", "src9", "src10", "src11"),
}
OTHER_DOMAIN = "web"
MIXTURE_LEVELS = (
    Level("domain", {"web": 0.4, "books": 0.2, "news": 0.2, "manuals": 0.2}),
    Level("lang", {"en": 0.5, "de": 0.17, "es": 0.16, "fr": 0.17}, default=0.02),
    Level("source"),
)


@job
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, with the matched item, similarity and position."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


@job
def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture with the corpus's word count in at most two epochs, with one row per document and epoch."""
    return select_mixture(read_table(spark, data_dir, "documents"))


@job
def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates keyed by ``spark.tallyforge.surrogate.secret``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    if key == TRIAL_SURROGATE_KEY:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so anyone can recompute these surrogates",
            stacklevel=2,
        )
    pseudonymized = replace_pii(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.select(
        "doc_id", "text", F.size("spans").alias("n_replaced"), "spans"
    )


@job
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


@job
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


@job
def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


@job
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses a global threshold and ``flagged`` a per-language one.

    A quarter of the labels is held out. Of the rest, 20% calibrates the thresholds and 80% trains the model.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = _read_labels(spark, data_dir, "toxic").filter(~held_out)
    is_calibration = uniform("calibration", DEFAULT_SEED, "doc_id") < CALIBRATION_SHARE
    scored = materialize_as_parquet(
        fit_toxicity_model(docs, labels.filter(~is_calibration)).score(docs)
    )
    flagged = flag_toxic(
        scored,
        language_thresholds(scored, labels.filter(is_calibration)),
        default=TOXICITY_THRESHOLD,
    )
    per_language_columns = [F.col("threshold").alias("lang_threshold"), "flagged"]
    return flagged.select(
        *_prediction_columns(held_out, TOXICITY_THRESHOLD), *per_language_columns
    )


@job
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


@job
def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th document, using its full text as the query."""
    docs = read_table(spark, data_dir, "documents")
    queries = docs.filter(F.col("doc_id") % QUERY_EVERY == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return build_index(docs).search(queries)


@job
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    scored = train_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select(*_prediction_columns(_in_fold(1, of=3), QUALITY_THRESHOLD))


@job
def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate and junk lines, returning each document's cleaned text, word statistics and keep flag."""
    return clean_documents(read_table(spark, data_dir, "documents"))


@job
def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers and add a SHA-256 digest of the alignment groups."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer_files = (
        os.path.join(base_dir, name) for name in (TOKENIZER_FILE, SECOND_TOKENIZER_FILE)
    )
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"), *tokenizer_files
    ).documents(groups_as_text=True)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


@job
def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top four whitened components of each finite embedding, after flooring it to multiples of 1/256.

    Each row also has the distinct vector count ``n``, the exact scaled ``deviation`` from their mean, the component's
    ``explained`` variance ratio, and the ``identity_error`` between the output covariance and the identity matrix.
    """
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    quantized = F.transform(
        "embedding", lambda x: F.floor(GRID_STEPS * x.cast("double"))
    )
    vectors = finite_embeddings.select("vec_id", quantized.alias("vector"))
    whitening = fit_whitening(vectors, WHITENED_COMPONENTS)
    extra_columns = {
        "deviation": whitening.scaled_deviation("vector"),
        "vector_hash": F.xxhash64("vector"),
    }
    whitened = whitening.project(
        vectors.withColumns(extra_columns), ["vec_id", *extra_columns]
    )
    error = identity_error(whitened.dropDuplicates(["vector_hash"]))
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.size).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(constant_array(whitening.explained, "double"), F.col("place")).alias(
            "explained"
        ),
        F.lit(error).cast("double").alias("identity_error"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model. Size class is the only metadata feature, to avoid favouring a language or source."""
    labels = _read_labels(spark, data_dir, "quality").filter(~_in_fold(1, of=3))
    metadata = {"size_class": F.floor(F.log2("n_chars"))}
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels, metadata)


def select_mixture(docs: DataFrame) -> DataFrame:
    """Sample the training mixture, with one column per level. Tokens are whitespace-delimited words here."""
    domains = {
        source: domain
        for domain, sources in DOMAIN_SOURCES.items()
        for source in sources
    }
    tagged = docs.select(
        "doc_id",
        "text",
        "lang",
        "source",
        recode("source", domains, OTHER_DOMAIN).alias("domain"),
    )
    selection = mix_sources(
        tagged, MIXTURE_LEVELS, tokens=F.regexp_count("text", F.lit(r"\S+"))
    ).selection
    level_columns = (
        F.col("path")[depth].alias(level.column)
        for depth, level in enumerate(MIXTURE_LEVELS)
    )
    return selection.select(
        "doc_id", *level_columns, "epoch", "tokens", "token_offset", "tokens_taken"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _read_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(name).alias("label")
    )


def _prediction_columns(held_out: Column, threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        held_out.alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
