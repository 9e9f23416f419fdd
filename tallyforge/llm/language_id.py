"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one logistic classifier over hashed character n-grams predicts each bit.
The predicted language is the one whose codeword minimises the loss, with each bit weighted by its reliability for that
language (Escalera et al., "Loss-Weighted Decoding for Error-Correcting Output Coding", 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED
from tallyforge.llm.fitting import (
    Adagrad,
    Sample,
    SampleLimits,
    SparseRows,
    labelled_sample,
    minibatches,
    score_texts,
    sigmoid,
)
from tallyforge.llm.scanning import LETTER, MARK, Alphabet, Characters, segment_sums

UNDETERMINED = "und"
NGRAM_BITS = 16
MAX_NGRAM_LENGTH = 3
NGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
MAX_EXHAUSTIVE_LANGUAGES = 6
RANDOM_CODE_TRIALS = 200
# Training data is augmented with a snippet of about this many characters per text, so the model handles short texts.
SNIPPET_LENGTH = 40


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier. ``codewords`` and ``reliability`` are (languages, bits); ``weights`` is (buckets, bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    min_lead: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` for each row.

        Scores sum to 1 across languages, and a text is ambiguous if the top two differ by less than ``min_lead``. Ties
        are broken by language sort order. Null texts and texts without letters are ``und`` and ambiguous with score 0,
        as is every text if the model has no languages. Texts are never truncated. Duplicate rows and null ids get no
        special handling. Extra columns are ignored regardless of name. Empty input returns an empty result.
        """
        output_ddl = (
            "lang_pred string, score double, runner_up string, ambiguous boolean"
        )
        return score_texts(
            docs.select("doc_id", "text"), self, output_ddl, keep=["doc_id"]
        )

    def losses(self, logits: np.ndarray) -> np.ndarray:
        """Compute the weighted logistic loss of each text's predicted bits against each language's codeword."""
        loss_if_set = np.logaddexp(0, -logits)
        loss_if_clear = np.logaddexp(0, logits)
        is_set = self.codewords > 0
        return (
            loss_if_set @ (self.reliability * is_set).T
            + loss_if_clear @ (self.reliability * ~is_set).T
        )

    def __call__(self, characters: Characters, block: pa.RecordBatch) -> list:
        n_languages = len(self.languages)
        scores = np.zeros((len(block), n_languages + 2))
        if n_languages:
            losses = self.losses(
                _extract_ngrams(characters).times(self.weights).astype(np.float64)
                + self.bias
            )
            # Each codeword's bit weights sum to 1, so rescale the loss to the magnitude of a log-likelihood.
            likelihoods = np.exp(
                (losses.min(axis=1, keepdims=True) - losses) * np.log2(2 * n_languages)
            )
            scores[:, :n_languages] = likelihoods / likelihoods.sum(
                axis=1, keepdims=True
            )
        best, second = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
        letter_counts = segment_sums(
            characters.having(LETTER) & ~characters.having(MARK), characters.offsets
        )
        best[letter_counts == 0], second[letter_counts == 0] = n_languages, n_languages
        labels = np.array([*self.languages, UNDETERMINED, UNDETERMINED])
        rows = np.arange(len(block))
        margin = scores[rows, best] - scores[rows, second]
        runner_up = pa.array(labels[second], mask=second >= n_languages)
        return [
            pa.array(labels[best]),
            scores[rows, best],
            runner_up,
            (margin < self.min_lead) | (best >= n_languages),
        ]


def fit_language_model(
    docs: DataFrame,
    min_lead: float = 0.3,
    limits: SampleLimits = SampleLimits(rows=4_000),
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit the classifier on a bounded sample of documents with a non-null ``lang``, class-balanced where possible."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs.select("doc_id", "text"), labels, limits, seed)
    rng = np.random.default_rng(seed)
    languages, class_ids = np.unique(sample.labels.astype(str), return_inverse=True)
    codewords = build_codewords(len(languages), rng)
    n_bits = codewords.shape[1]
    weights = np.zeros((1 << NGRAM_BITS, n_bits), np.float32)
    bias = np.zeros(n_bits, np.float32)
    reliability = np.ones(codewords.shape)
    if sample.texts:
        reliability = _train(weights, bias, sample, class_ids, codewords, rng)
    reliability /= reliability.sum(axis=1, keepdims=True)
    return LanguageModel(
        tuple(languages.tolist()), codewords, reliability, weights, bias, min_lead
    )


def build_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build -1/+1 codewords: exhaustive for few languages, else the best random code by minimum Hamming distance."""
    if n_languages < 2:
        return np.ones((n_languages, 1), int)
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        return np.array(
            [
                (1, *rest)
                for rest in product((-1, 1), repeat=n_languages - 1)
                if -1 in rest
            ]
        ).T
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    balanced_code = np.tile(np.resize([1, -1], n_languages)[:, None], n_bits)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _extract_ngrams(characters: Characters) -> SparseRows:
    """Extract hashed character n-grams from lowercased words, treating any non-letter as a word boundary."""
    is_letter = characters.having(LETTER)
    codes = (
        np.concatenate(
            [[0], np.where(is_letter, characters.folded, 0), [0] * MAX_NGRAM_LENGTH]
        ).astype(np.uint32)
        + 1
    )
    n_texts = len(characters.offsets) - 1
    n_chars = len(is_letter)
    rows = np.repeat(np.arange(n_texts, dtype=np.int32), np.diff(characters.offsets))[
        is_letter
    ]
    # Build one n-gram of each length per letter: start with the letter, add the previous character, then the next ones.
    hashes, buckets = np.zeros(n_chars, np.uint32), []
    for shift in (1, 0, *range(2, MAX_NGRAM_LENGTH)):
        hashes = (
            (hashes ^ (hashes >> 15)) + codes[shift : shift + n_chars]
        ) * NGRAM_MULTIPLIER
        buckets.append((hashes[is_letter] >> 32 - NGRAM_BITS).view(np.int32))
    return SparseRows.of_counts(
        np.tile(rows, MAX_NGRAM_LENGTH), np.concatenate(buckets), n_texts, NGRAM_BITS
    )


def _train(
    weights: np.ndarray,
    bias: np.ndarray,
    sample: Sample,
    class_ids: np.ndarray,
    codewords: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit all bit classifiers in place and return their per-language accuracy, measured before training on each row."""
    starts = [rng.integers(max(1, len(text) - SNIPPET_LENGTH)) for text in sample.texts]
    snippets = [
        text[start : start + SNIPPET_LENGTH]
        for text, start in zip(sample.texts, starts)
    ]
    features = SparseRows.stacked(
        map(_extract_ngrams, Alphabet().read_in_blocks(sample.texts + snippets))
    )
    class_ids = np.tile(class_ids, 2)
    row_weights = np.tile(sample.weights, 2)
    weight_optimizer = Adagrad(weights, 1.0)
    bias_optimizer = Adagrad(bias, 0.1)
    n_correct = np.ones(codewords.shape)
    n_seen = np.full((len(codewords), 1), 2.0)
    is_unseen = np.ones(len(class_ids), bool)
    for batch in minibatches(len(class_ids), epochs=3, random=rng):
        active_buckets, inputs = features.dense(batch)
        logits = inputs @ weights[active_buckets] + bias
        targets = codewords[class_ids[batch]]
        np.add.at(
            n_correct, class_ids[batch], (logits * targets > 0) & is_unseen[batch, None]
        )
        np.add.at(n_seen, class_ids[batch], is_unseen[batch, None])
        is_unseen[batch] = False
        errors = (
            (sigmoid(logits) - (targets > 0)) * row_weights[batch, None] / len(batch)
        ).astype(np.float32)
        weight_optimizer.step(inputs.T @ errors, active_buckets)
        bias_optimizer.step(errors.sum(axis=0))
    return n_correct / n_seen
