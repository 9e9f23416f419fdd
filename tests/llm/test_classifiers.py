"""Tests for the quality, toxicity and language classifiers on small synthetic corpora."""

import math
import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyforge.llm.fitting import Sample, SampleLimits, SparseRows, labelled_sample
from tallyforge.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
)
from tallyforge.llm.quality import FactorisationMachine, fit_quality_model
from tallyforge.llm.scanning import Alphabet
from tallyforge.llm.text_cnn import WORDS_PER_BATCH, Tokens, train_text_cnn
from tallyforge.llm.toxicity import fit_toxicity_model, flag_toxic, language_thresholds
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

LABEL_SCHEMA = "doc_id long, label int"
TEXT_WITH_LANGUAGE_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def collect_ordered_column(df, column="score"):
    return [row[column] for row in df.orderBy("doc_id").collect()]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(table):
    docs = table(TEXT_SCHEMA, [(n, f"text {n:04}") for n in range(1_000)])
    labels = table(LABEL_SCHEMA, [(n, int(n % 10 == 0)) for n in range(2_000)])
    sample = labelled_sample(docs, labels, SampleLimits(rows=100))
    assert len(sample.texts) == 100 and 35 <= sample.labels.sum() <= 65
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    assert (
        labelled_sample(
            docs.repartition(7), labels, SampleLimits(100, text_bytes=305)
        ).texts
        == sample.texts[:30]
    )


def test_factorisation_machine_margins_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        rng.normal(size=1), rng.normal(size=20), rng.normal(size=(20, 4))
    )
    buckets = np.array([1, 5, 7, 19])
    values = rng.normal(size=4)
    pairs = combinations(model.factors[buckets] * values[:, None], 2)
    expected = (
        model.bias[0]
        + model.weights[buckets] @ values
        + sum(left @ right for left, right in pairs)
    )
    features = SparseRows(np.array([0, 0, 4]), buckets, values)
    assert model.margins(features) == pytest.approx([model.bias[0], expected])


def test_quality_model_learns_word_metadata_interaction(table):
    rows = [
        (n, ["prices", "poems"][n % 2], ["shop", "library"][n // 2 % 2])
        for n in range(400)
    ]
    docs = table(f"{TEXT_SCHEMA}, site string", rows)
    labels = table(LABEL_SCHEMA, [(n, int(n % 2 == n // 2 % 2)) for n in range(4, 400)])
    scores = collect_ordered_column(
        fit_quality_model(docs, labels, {"site": F.col("site")}).score(docs)
    )
    assert [score > 0.5 for score in scores[:4]] == [True, False, False, True]


def test_quality_model_generalises_to_unseen_words_and_handles_edge_cases(table):
    def make_text(rng, words, kind):
        prose = generate_text(rng, words, rng.randint(10, 200)) + "."
        return [
            prose,
            prose,
            prose.upper().replace(" ", "!! "),
            f"{rng.choice(words)} " * 50,
        ][kind]

    rng = random.Random(1)
    train_vocab = generate_vocabulary(1)
    test_vocab = generate_vocabulary(2)
    docs = table(
        TEXT_SCHEMA,
        [(n, make_text(rng, train_vocab, n % 4)) for n in range(400)] + [(400, None)],
    )
    labels = table(
        LABEL_SCHEMA,
        [(n, int(n % 4 < 2)) for n in range(399)] + [(399, None), (400, 1), (None, 1)],
    )
    model = fit_quality_model(add_conflicting_columns(docs), labels)
    scores = collect_ordered_column(
        model.score(
            table(
                TEXT_SCHEMA,
                [(n, make_text(rng, test_vocab, n % 4)) for n in range(100)],
            )
        )
    )
    assert [score >= 0.5 for score in scores] == [n % 4 < 2 for n in range(100)]

    edge_cases = [
        (None, "word"),
        (1, None),
        (2, ""),
        (3, "word"),
        (3, "word"),
        (4, generate_text(rng, test_vocab, 200_000)),
    ]
    null_id, null_text, empty_text, original, duplicate, long_text = (
        collect_ordered_column(
            model.score(add_conflicting_columns(table(TEXT_SCHEMA, edge_cases)))
        )
    )
    assert (
        null_id == original == duplicate
        and 0 <= null_text == empty_text <= 1
        and long_text > 0.5
    )


def test_toxicity_model_detects_insult_at_any_position_and_handles_edge_cases(table):
    # "grobnak" and "zulfish" are placeholders for insults.
    rng = random.Random(3)
    words = generate_vocabulary(3, 500)
    insults = ["grobnak", "grobnaks", "zulfish"]

    def make_text(is_toxic):
        tokens = rng.choices(words, k=rng.randint(5, 150))
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice(insults if is_toxic else words)
        )
        return " ".join(tokens)

    docs = table(
        TEXT_WITH_LANGUAGE_SCHEMA,
        [(n, make_text(n % 6 == 0), "xx") for n in range(700)],
    )
    model = fit_toxicity_model(
        add_conflicting_columns(docs),
        table(LABEL_SCHEMA, [(n, int(n % 6 == 0)) for n in range(500)]),
    )
    assert [
        score >= 0.3 for score in collect_ordered_column(model.score(docs))[500:]
    ] == [n % 6 == 0 for n in range(500, 700)]

    filler = generate_text(rng, words, WORDS_PER_BATCH - 1)
    edge_cases = [
        None,
        "",
        f"{filler} {filler}",
        f"{filler} ZULFISH! {filler}",
        f"{filler} {filler} zulfish",
        "grobnaking",
    ]
    rows = [(n, text, None) for n, text in enumerate(edge_cases)] + [
        (5, "grobnaking", "yy"),
        (None, "", None),
    ]
    scores = collect_ordered_column(
        model.score(add_conflicting_columns(table(TEXT_WITH_LANGUAGE_SCHEMA, rows)))
    )
    assert [score >= 0.3 for score in scores] == [False] * 4 + [True] * 4
    assert scores[0] == scores[1] == scores[2] and scores[-2] == pytest.approx(
        scores[-1]
    )


def reference_network_score(net, alphabet, text):
    embedding_ids = net.rows[Tokens.of(alphabet.read([text]), padding=0).buckets]
    embeddings = dict(enumerate(net.vectors[embedding_ids].sum(axis=1).tolist()))
    margin = net.output_bias.item()
    for filter_idx, (bias, weight) in enumerate(
        zip(net.filter_bias.tolist(), net.output.tolist())
    ):
        activations = [
            bias
            + sum(
                taps[filter_idx] @ embeddings[pos]
                for pos, taps in enumerate(net.filters, start)
                if pos in embeddings
            )
            for start in range(-len(net.filters), len(embeddings))
        ]
        margin += weight * max(0, *activations)
    return 1 / (1 + math.exp(-margin))


def test_text_cnn_learns_word_order_from_embeddings():
    # "grobnak" is a placeholder for an insult. Both classes use the same words and differ only in word order.
    rng = random.Random(5)
    words = generate_vocabulary(5, 300)
    alphabet = Alphabet()
    texts = []
    labels = np.arange(900) % 2
    for label in labels:
        tokens = rng.choices(words, k=rng.randint(5, 60))
        tokens.insert(rng.randrange(len(tokens)), ["grobnak you", "you grobnak"][label])
        texts.append(" ".join(tokens))
    sample = Sample(
        pa.table({"label": labels[:700]}), texts[:700], labels[:700], np.ones(700)
    )
    net = train_text_cnn(
        sample, widths=(1, 2, 3), filters_per_width=4, dimensions=8, epochs=4, seed=0
    )

    def score_holdout(network):
        return network(alphabet.read(texts[700:]), texts[700:])[0]

    assert ((score_holdout(net) > 0.5) == labels[700:]).mean() > 0.98
    assert (
        (score_holdout(replace(net, vectors=0 * net.vectors)) > 0.5) == labels[700:]
    ).mean() == 0.5
    expected = [reference_network_score(net, alphabet, text) for text in texts[700:740]]
    np.testing.assert_allclose(score_holdout(net)[:40], expected, atol=1e-5)


def test_threshold_ties_resolve_to_lower_value(table):
    cases = [(0.9, 1), (0.7, 0), (0.6, 0), (0.5, 1), (0.1, 0)]
    scored = table(
        "doc_id long, lang string, score double",
        [(n, "en", case[0]) for n, case in enumerate(cases)],
    )
    thresholds = language_thresholds(
        scored,
        table(LABEL_SCHEMA, [(n, case[1]) for n, case in enumerate(cases)]),
        min_each=1,
    )
    assert_same_rows(thresholds.collect(), [("en", 0.3005)])


def test_thresholds_are_tuned_per_language(table):
    cases = [
        ("en", 0.1, 0),
        ("en", 0.6, 0),
        ("en", 0.8, 1),
        ("de", 0.1, 0),
        ("de", 0.3, 1),
        (None, 0.4, 1),
    ] * 25
    cases += [("fr", 0.2, 0), ("fr", 0.4, 1)]
    scored = table(
        "doc_id long, lang string, score double",
        [(n, *case[:2]) for n, case in enumerate(cases)],
    )
    thresholds = language_thresholds(
        scored, table(LABEL_SCHEMA, [(n, case[2]) for n, case in enumerate(cases)])
    )
    assert_same_rows(thresholds.collect(), [("en", 0.7005), ("de", 0.2005)])
    assert collect_ordered_column(
        flag_toxic(scored, thresholds, default=0.35), "flagged"
    ) == [bool(case[2]) for case in cases]


@pytest.mark.parametrize("languages", [3, 4, 6, 20])
def test_decoding_corrects_bit_errors(languages):
    codewords = build_codewords(languages, np.random.default_rng(0))
    min_distance = min(
        (left != right).sum() for left, right in combinations(codewords, 2)
    )
    assert min_distance >= codewords.shape[1] / 3
    model = LanguageModel(
        (),
        codewords,
        np.full(codewords.shape, 1 / codewords.shape[1]),
        np.zeros(0),
        np.zeros(0),
        0.3,
    )
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    assert list(model.losses(margins).argmin(axis=1)) == list(range(languages))


def test_language_model_identifies_languages_and_handles_edge_cases(table):
    alphabets = [
        "aeiklmn",
        "aoustvr",
        "eiöüchs",
        "абвгдео",
        "αβγδεο",
        "aeioxyz",
        "eioubdg",
        "的一是不了人我",
    ]
    rng = random.Random(4)
    vocabularies = [
        generate_vocabulary(n, 300, letters) for n, letters in enumerate(alphabets)
    ]
    rows = [
        (n, generate_text(rng, vocabularies[n % 8], rng.randint(5, 60)), f"l{n % 8}")
        for n in range(800)
    ]
    train_df = table(
        TEXT_WITH_LANGUAGE_SCHEMA, [*rows[:600], (900, "x", None), (901, None, "l0")]
    )
    model = fit_language_model(add_conflicting_columns(train_df))
    predictions = (
        model.identify(table(TEXT_WITH_LANGUAGE_SCHEMA, rows[600:]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in predictions] == [
        (row[2], False) for row in rows[600:]
    ]

    edge_cases = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \u0301"),
        (4, "שלום"),
        (5, generate_text(rng, vocabularies[3], 200_000)),
    ]
    edge_cases += [(6, "αβγ δεο"), (6, "αβγ δεο"), (None, "αβγ δεο")]
    predictions = (
        model.identify(add_conflicting_columns(table(TEXT_SCHEMA, edge_cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in predictions[1:4]] == [("und", 0.0, None, True)] * 3
    assert (
        predictions[4].ambiguous
        and predictions[4].lang_pred in model.languages
        and predictions[5].lang_pred == "l3"
    )
    assert (
        predictions[0].lang_pred
        == predictions[6].lang_pred
        == predictions[7].lang_pred
        == "l4"
    )


def test_empty_inputs_produce_neutral_models_and_empty_results(table):
    empty_df = table(TEXT_WITH_LANGUAGE_SCHEMA, [])
    single_row_df = table(TEXT_WITH_LANGUAGE_SCHEMA, [(1, "word", "en")])
    empty_labels = table(LABEL_SCHEMA, [])
    quality = fit_quality_model(empty_df, empty_labels)
    toxicity = fit_toxicity_model(empty_df, empty_labels)
    language = fit_language_model(empty_df)
    assert all(
        predict(empty_df).collect() == []
        for predict in (quality.score, toxicity.score, language.identify)
    )
    assert (
        quality.score(single_row_df).first().score,
        toxicity.score(single_row_df).first().score,
    ) == (0.5, 0.0)
    assert language.identify(single_row_df).first().lang_pred == "und"
    assert fit_language_model(single_row_df).identify(single_row_df).first()[1:] == (
        "en",
        1.0,
        None,
        False,
    )
