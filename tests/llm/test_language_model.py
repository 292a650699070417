"""Test the Pitman-Yor sampler against exact posteriors and the model on counts and held-out text."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from peerlake.llm.arrays import splitmix64
from peerlake.llm.language_model import score_documents
from peerlake.llm.queries import language_model_scores
from peerlake.llm.seating import Restaurants, log_stirling_numbers
from tests.llm.corpus import (
    make_documents_df,
    lower,
    make_document_rows,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, to_tuples

NUM_DRAWS = 40_000
NOISE = np.arange(NUM_DRAWS, dtype=np.uint64)
SHORT_CHAIN = {"burn_in": 1, "samples": 2}


def test_gibbs_sampler_converges_to_exact_posterior():
    level = Restaurants(0.6, 1.5)
    observations = "aababa"
    parent_probs = {"a": 0.5, "b": 0.2}
    exact = Counter()
    for new_table_flags in product([True, False], repeat=len(observations)):
        customers, tables, prob = Counter(), Counter(), 1.0
        for token, is_new in zip(observations, new_table_flags):
            new_table_weight = (
                level.strength + level.discount * tables.total()
            ) * parent_probs[token]
            prob *= (
                new_table_weight
                if is_new
                else customers[token] - level.discount * tables[token]
            )
            customers[token] += 1
            tables[token] += is_new
        exact[tables["a"], tables["b"]] += prob

    tables = [np.ones(NUM_DRAWS, int)] * 2
    for sweep in range(10):
        new_table_factor = level.draw_openness(
            sum(tables), splitmix64(NOISE, 3 * sweep)
        )
        tables = [
            level.draw_tables(
                customers=np.full(NUM_DRAWS, observations.count(token)),
                weight=new_table_factor * parent_probs[token],
                noise=splitmix64(NOISE, 3 * sweep + n),
            )
            for n, token in enumerate("ab", 1)
        ]
    sampled = Counter(zip(*tables))
    assert all(
        abs(sampled[t] / NUM_DRAWS - prob / exact.total()) < 0.01
        for t, prob in exact.items()
    )


@pytest.mark.parametrize("weight", [0.01, 3, 40, 900, 1e5])
def test_frequent_token_table_counts_match_stirling_distribution(weight):
    level, customers = Restaurants(0.8, 1.0), 300
    tables = np.arange(customers + 1)
    log_weights = log_stirling_numbers(level.discount, customers)[
        customers
    ] + tables * np.log(weight)
    mean = np.average(tables, weights=np.exp(log_weights - log_weights.max()))
    std = (
        np.average(
            (tables - mean) ** 2, weights=np.exp(log_weights - log_weights.max())
        )
        ** 0.5
    )
    samples = level.draw_tables(
        np.full(NUM_DRAWS, customers), np.full(NUM_DRAWS, weight), splitmix64(NOISE)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(std, rel=0.2, abs=0.15)


def test_token_counts_and_base_scores(spark):
    rng = random.Random(1)
    rows = make_document_rows(
        [
            " ".join(generate_words(rng, rng.randrange(200), 400)).title()
            for _ in range(40)
        ]
    )
    docs = [
        (doc_id, doc_id is None or doc_id % 3 == 0, [*split_words(lower(t)), None])
        for doc_id, t in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    scores_df = score_documents(
        make_documents_df(spark, rows),
        F.col("doc_id") % 3 == 0,
        block_bytes=9000,
        burn_in=0,
        samples=1,
    )
    assert_same_rows(
        scores_df.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
        [
            (doc_id, held_out, len(tokens), sum(t in counts for t in tokens), total)
            for doc_id, held_out, tokens in docs
        ],
    )
    expected_scores = {
        doc_id: sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        for doc_id, _, tokens in docs
    }
    assert dict(to_tuples(scores_df.select("doc_id", "base_score"))) == pytest.approx(
        expected_scores
    )
    assert all(
        -math.inf < score < 0 for (score,) in to_tuples(scores_df.select("score"))
    )


def test_probabilities_sum_to_one_and_are_independent_of_partitioning(spark):
    # Score all texts of up to eight words. The remaining probability mass decays geometrically.
    train_texts = [""] * 900 + ["a"] * 300 + ["b"] * 100 + ["a b"] * 30 + ["b b a"] * 2
    texts = [
        " ".join(words) for count in range(9) for words in product("ab?", repeat=count)
    ]
    docs_df = make_documents_df(
        spark, list(enumerate(train_texts + texts, -len(train_texts)))
    )

    def score_held_out(block_bytes):
        scores_df = score_documents(
            docs_df, F.col("doc_id") >= 0, block_bytes=block_bytes, **SHORT_CHAIN
        )
        return dict(to_tuples(scores_df.where("held_out").select("doc_id", "score")))

    scores = score_held_out(10**7)
    mass_by_length = Counter()
    for doc_id, score in scores.items():
        mass_by_length[len(texts[doc_id].split())] += 10**score
    tail_mass = mass_by_length[8] ** 2 / (mass_by_length[7] - mass_by_length[8])
    assert mass_by_length.total() + tail_mass == pytest.approx(1, abs=1e-8)
    assert score_held_out(14_000) == pytest.approx(scores, abs=1e-12)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    scores_df = language_model_scores(spark, str(data_root / "sf0.01")).where(
        "held_out"
    )
    model_score, base_score = scores_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < model_score < 0


def test_handles_empty_training_set(spark):
    sampler_options = {"burn_in": 0, "samples": 1}
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(True), **sampler_options
    )
    assert to_tuples(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(make_documents_df(spark, []), **sampler_options).count() == 0
