"""Score documents for toxicity with a convolutional classifier, and calibrate a threshold for each language."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED
from tallyforge.llm.fitting import SampleLimits, labelled_sample, score_texts
from tallyforge.llm.text_cnn import TextCnn, train_text_cnn
from tallyforge.operators.joins import lookup_join

THRESHOLD_STEPS = 1_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier whose size is bounded by the training sample limits."""

    network: TextCnn

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang`` and ``score`` (the toxicity probability, from 0 to 1) for each row.

        The language is passed through and does not affect the score. Null text is scored as empty, and text is never
        truncated. Duplicate rows and rows with a null id are scored like any other. Extra columns are ignored,
        regardless of name. Empty input returns an empty result.
        """
        return score_texts(
            docs.select("doc_id", "lang", "text"),
            self.network,
            "score double",
            ["doc_id", "lang"],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    kernel_widths: tuple[int, ...] = (1, 2, 3),
    filters_per_width: int = 4,
    embedding_dim: int = 8,
    epochs: int = 4,
    sample_limits: SampleLimits = SampleLimits(),
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Fit the model on a bounded sample of the documents in ``labels`` (``doc_id``, ``label`` 0 or 1).

    If there are no labels, every score is 0.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, sample_limits, seed)
    return ToxicityModel(
        train_text_cnn(
            sample, kernel_widths, filters_per_width, embedding_dim, epochs, seed
        )
    )


def language_thresholds(
    scored: DataFrame, labels: DataFrame, min_each: int = 20
) -> DataFrame:
    """Return ``lang`` and ``threshold``, calibrated on all scored rows that have a label.

    Use held-out labels, since the model is overconfident on its training data.

    The threshold is the midpoint of the score gap that maximizes F1, with ties going to the lowest gap. Scores are
    first grouped into ``THRESHOLD_STEPS`` bins, which bounds each language's window partition. Null languages and
    languages with fewer than ``min_each`` rows of either class are omitted.
    """
    labels = labels.select("doc_id", "label").distinct()
    labelled = scored.select("doc_id", "lang", "score").dropna().join(labels, "doc_id")
    histogram = labelled.groupBy(
        "lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(
        F.count_if(F.col("label") == 1).alias("toxic"),
        F.count_if(F.col("label") == 0).alias("clean"),
    )
    desc_window = Window.partitionBy("lang").orderBy(F.desc("step"))
    lang_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("toxic").over(desc_window)
    false_positives = F.sum("clean").over(desc_window)
    candidates = histogram.filter(F.col("toxic") + F.col("clean") > 0).select(
        "lang",
        (
            2
            * true_positives
            / (true_positives + false_positives + F.sum("toxic").over(lang_window))
        ).alias("f1"),
        (
            (F.col("step") + F.lead("step", 1, -1).over(desc_window) + 1)
            / (2 * THRESHOLD_STEPS)
        ).alias("threshold"),
        F.least(
            F.sum("toxic").over(lang_window), F.sum("clean").over(lang_window)
        ).alias("fewest"),
    )
    best_threshold = F.min_by("threshold", F.struct(-F.col("f1"), "threshold"))
    return (
        candidates.filter(F.col("fewest") >= min_each)
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = 0.5
) -> DataFrame:
    """Add each row's language ``threshold`` (``default`` if missing) and set ``flagged`` if the score reaches it."""
    joined = lookup_join(
        scored.select("doc_id", "lang", "score"),
        thresholds,
        ["lang"],
        spread_by=["doc_id"],
    )
    threshold = F.coalesce("threshold", F.lit(default))
    flagged = F.col("score") >= threshold
    return joined.select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        flagged.alias("flagged"),
    )
