"""End-to-end tests of mixing, language ID and quality scoring against Python references on synthetic text."""

import math
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyforge.llm import language_id, quality
from tallyforge.llm.mixing import Level, mix_sources
from tallyforge.llm.scanning import HASH_BASE
from tallyforge.operators.matrices import mix_bits
from tests.llm.corpora import TEXT_SCHEMA, generate_text, generate_vocabulary
from tests.support import assert_same_rows

SENTENCES = ["Über 12 Brücken, über 12 Wege.", "BUY!! buy!!\nnow?", "Это - текст", "a"]


def reference_budgets(budget, available_tokens, levels, parent=()):
    """Allocate a budget by weight, repeatedly redistributing any amount that exceeds a child's capacity."""
    if not levels:
        return {parent: budget}
    capacity = Counter()
    for path, tokens in available_tokens.items():
        capacity[path[len(parent)]] += 2 * tokens * (path[: len(parent)] == parent)
    weights = {child: levels[0].weights.get(child, 1) for child in +capacity}
    allocations = {}
    while weights:
        rate = (budget - sum(allocations.values())) / sum(weights.values())
        for child in [
            child for child in weights if capacity[child] < rate * weights[child]
        ] or list(weights):
            allocations[child] = min(capacity[child], rate * weights.pop(child))
    subtree_budgets = (
        reference_budgets(allocation, available_tokens, levels[1:], (*parent, child))
        for child, allocation in allocations.items()
    )
    return {
        path: allocation
        for leaf_budgets in subtree_budgets
        for path, allocation in leaf_budgets.items()
    }


def reference_shuffle_key(epoch, doc_id):
    digest = xxhash.xxh64_intdigest(b"epoch order:42", 42)
    for value, num_bytes in ((epoch, 4), (doc_id, 8)):
        digest = xxhash.xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
    return digest


def test_mixture_matches_reference(table):
    rng = random.Random(0)
    words = generate_vocabulary(0)
    levels = [Level("area", {"web": 2, "books": 3}), Level("lang", {"en": 2})]
    paths = zip(
        rng.choices(["web", "books", "news"], [12, 1, 4], k=300),
        rng.choices(["en", "de"], [9, 1], k=300),
    )
    rows = [
        (doc_id, generate_text(rng, words, rng.randint(1, 40)), *path)
        for doc_id, path in enumerate(paths)
    ]
    sizes_by_leaf = defaultdict(dict)
    for doc_id, text, *path in rows:
        sizes_by_leaf[tuple(path)][doc_id] = len(text.split())
    available_tokens = {
        path: sum(sizes.values()) for path, sizes in sizes_by_leaf.items()
    }

    docs_df = table(
        f"{TEXT_SCHEMA}, area string, lang string",
        [*rows, (-1, None, "web", "en"), (-2, "", "web", "en")],
    )
    mixture = mix_sources(docs_df, levels, F.regexp_count("text", F.lit(r"\S+")))
    budgets = {tuple(row.path): row.budget for row in mixture.budgets.collect()}
    expected = []
    assert budgets == pytest.approx(
        reference_budgets(sum(available_tokens.values()), available_tokens, levels),
        abs=len(levels),
    )
    for path, sizes in sizes_by_leaf.items():
        offset = 0
        for epoch, _, doc_id in sorted(
            (epoch, reference_shuffle_key(epoch, n), n)
            for epoch in (0, 1)
            for n in sizes
        ):
            tokens_taken = min(sizes[doc_id], budgets[path] - offset)
            expected += (
                [(doc_id, list(path), epoch, sizes[doc_id], offset, tokens_taken)]
                if tokens_taken
                else []
            )
            offset += tokens_taken
    assert_same_rows(mixture.selection.collect(), expected)


def test_remainder_token_goes_to_first_tied_source(table):
    docs_df = table("doc_id long, source string", [(1, "b"), (2, "a")])
    budgets_df = mix_sources(
        docs_df, [Level("source")], F.lit(9), total_tokens=5
    ).budgets
    assert sorted(budgets_df.select("path", "budget").collect()) == [
        (["a"], 3),
        (["b"], 2),
    ]


def reference_language_scores(model, text):
    codes = [1, *(ord(char.lower()) + 1 if char.isalpha() else 1 for char in text), 1]
    ngram_counts = Counter()
    for prev_code, current_code, next_code in zip(codes, codes[1:], codes[2:]):
        digest = 0
        for code in (current_code, prev_code, next_code) if current_code > 1 else ():
            digest = (
                ((digest ^ digest >> 15) + code)
                * int(language_id.NGRAM_MULTIPLIER)
                % 2**32
            )
            ngram_counts[digest >> 32 - language_id.NGRAM_BITS] += 1
    margins = model.bias + sum(
        model.weights[bucket] * math.sqrt(count / ngram_counts.total())
        for bucket, count in ngram_counts.items()
    )
    raw_scores = {}
    for language, codeword, reliability in zip(
        model.languages, model.codewords, model.reliability
    ):
        loss = sum(
            weight * math.log1p(math.exp(-bit * margin))
            for bit, margin, weight in zip(codeword, margins, reliability)
        )
        raw_scores[language] = math.exp(-loss * math.log2(2 * len(model.languages)))
    return sorted(
        (
            (score / sum(raw_scores.values()), language)
            for language, score in raw_scores.items()
        ),
        reverse=True,
    )


def test_language_id_matches_reference_and_breaks_ties_by_order(table):
    rng = np.random.default_rng(0)
    codewords = language_id.build_codewords(4, rng)
    weights = rng.normal(size=(1 << language_id.NGRAM_BITS, 7))
    reliability = rng.dirichlet(np.ones(7), 4)
    model = language_id.LanguageModel(
        ("de", "en", "es", "fr"),
        codewords,
        reliability,
        weights,
        rng.normal(size=7),
        0.3,
    )
    docs_df = table(TEXT_SCHEMA, enumerate(SENTENCES))
    for row, text in zip(
        sorted(model.identify(docs_df).collect()), SENTENCES, strict=True
    ):
        (score, best_language), (runner_up_score, runner_up), *_ = (
            reference_language_scores(model, text)
        )
        assert row[1:] == (
            best_language,
            pytest.approx(score, abs=1e-6),
            runner_up,
            score - runner_up_score < 0.3,
        )
    uniform_model = replace(
        model, reliability=np.full((4, 7), 0.125), weights=0 * weights, bias=np.zeros(7)
    )
    assert {row[1:] for row in uniform_model.identify(docs_df).collect()} == {
        ("de", 0.25, "en", True)
    }


def reference_quality_features(text):
    words = text.lower().split()
    non_whitespace = re.sub(r"\s", "", text)
    digests = [
        sum(ord(char) * HASH_BASE**position for position, char in enumerate(word))
        % 2**64
        for word in words
    ]
    bucket_counts = Counter(
        digest >> 64 - quality.WORD_BITS
        for digest in mix_bits(np.array(digests, np.uint64)).tolist()
    )
    num_uppercase, num_letters, num_digits = (
        sum(map(predicate, text))
        for predicate in (str.isupper, str.isalpha, str.isdigit)
    )
    statistics = [
        num_uppercase / num_letters,
        num_digits / len(non_whitespace),
        math.sqrt(1 - (num_letters + num_digits) / len(non_whitespace)),
        *(
            len(re.findall(pattern, text)) / len(words)
            for pattern in ("[.]", ",", "[!?]")
        ),
        len(non_whitespace) / len(words) / 15,
        math.sqrt(len(text.split("\n")) / len(words)),
        len(bucket_counts) / len(words),
        math.hypot(*bucket_counts.values()) / len(words),
        math.log1p(len(words)) / 10,
    ]
    steps = (
        min(max(value * quality.STEPS - step, 0), 1)
        for value in statistics
        for step in range(quality.STEPS)
    )
    structural_features = {
        feature: step * quality.STEP_HEIGHT
        for feature, step in enumerate(steps, 1 << quality.WORD_BITS)
    }
    return {
        bucket: math.sqrt(count / len(words)) for bucket, count in bucket_counts.items()
    } | structural_features


def test_quality_scores_match_explicit_pairwise_sum(table):
    rng = np.random.default_rng(1)
    num_features = (1 << quality.WORD_BITS) + quality.NUM_STATISTICS * quality.STEPS
    fm = quality.FactorisationMachine(
        *(rng.normal(0, 0.3, shape) for shape in (1, num_features, (num_features, 3)))
    )
    scored_df = quality.QualityModel(fm, {}).score(
        table(TEXT_SCHEMA, enumerate(SENTENCES))
    )
    for row, text in zip(sorted(scored_df.collect()), SENTENCES, strict=True):
        features = reference_quality_features(text).items()
        pairs = combinations(
            (value * fm.factors[feature] for feature, value in features), 2
        )
        linear_term = fm.bias[0] + sum(
            value * fm.weights[feature] for feature, value in features
        )
        margin = linear_term + sum(left @ right for left, right in pairs)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-5)
