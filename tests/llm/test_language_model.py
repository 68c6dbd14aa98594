from math import log10

import numpy as np
import pyarrow as pa
import pytest

from curbflow.llm import queries
from curbflow.llm.language_model import Settings, fit_language_model, score_documents
from curbflow.llm.log_bilinear import LogBilinear, NoiseContrastiveTrainer
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    run_sql_file,
    with_clashing_columns,
)

TINY_SETTINGS = Settings(
    head_words=40, predicted_words=25, context_words=10, spelling_units=8, dimension=4
)


def reference_softmax(model: LogBilinear, prev2: int, prev1: int) -> np.ndarray:
    predicted = (
        model.context[prev2] @ model.positions[0]
        + model.context[prev1] @ model.positions[1]
    )
    weights = np.exp((model.target @ predicted + model.bias).astype(np.float64))
    return weights / weights.sum()


def test_probabilities_match_full_softmax():
    initial_model = LogBilinear.start(7, np.full(2500, 1 / 2500), 5)
    model = initial_model.with_values(
        np.random.default_rng(0).normal(0, 0.7, initial_model.flat().size)
    )
    log_probs = model.log_probabilities(
        np.tile([[2], [6]], 2500), np.arange(2500), model.log_normalisers()
    )
    assert np.exp(log_probs) == pytest.approx(reference_softmax(model, 2, 6), rel=1e-4)


def test_noise_contrastive_training_learns_lag_two_dependency():
    histories = np.random.default_rng(0).integers(6, size=(2, 1_000_000))
    unigram = np.full(6, 1 / 6)
    trainer = NoiseContrastiveTrainer(
        LogBilinear.start(6, unigram, 8), unigram, 10, seed=(0,)
    )
    trainer.train(histories, (histories[0] + 1) % 6)
    assert (
        min(
            reference_softmax(trainer.model, prev2, prev1)[(prev2 + 1) % 6]
            for prev2 in range(6)
            for prev1 in range(6)
        )
        > 0.9
    )


def test_count_baseline_matches_sql_and_model_outperforms_it_on_held_out_data(
    spark, medium_data
):
    scored = queries.language_model_scores(spark, medium_data).toArrow()
    assert_same_rows(
        scored.drop_columns("score"), run_sql_file("word_count_scores", medium_data)
    )
    held_out = scored.to_pandas().query("held_out")
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.1
    assert (held_out.score < 0).all()


def test_scores_sum_token_log_probabilities_when_most_words_are_not_broadcast(spark):
    text_gen = TextGenerator()
    training_texts = [*EDGE_CASE_TEXTS, *(text_gen.text() for _ in range(60))]
    model = fit_language_model(make_documents(spark, training_texts), TINY_SETTINGS)
    texts = [*EDGE_CASE_TEXTS, "unseen END", text_gen.text(3000), "ba ba", "ba ba"]
    ids = [*range(len(EDGE_CASE_TEXTS) + 2), None, None]
    scored = score_documents(
        with_clashing_columns(make_documents(spark, texts, ids)), model
    ).collect()
    assert 0 < len(model.head.words) <= 40 < model.n_distinct and len(scored) == len(
        texts
    )

    counts = dict(model.counts.select("word", "count").collect())
    assert model.head.unit_mass.sum() == pytest.approx(
        model.n_tokens + 0.1 * (len(counts) + TINY_SETTINGS.spelling_units)
    )
    for row in scored:
        examples = model.head.examples(pa.array([texts[ids.index(row.doc_id)] or ""]))
        tokens = examples.tokens.to_pylist()
        token_probs = [
            reference_softmax(model.network, *history)[unit]
            * (counts.get(token, 0) + 0.1)
            / model.head.unit_mass[unit]
            for token, history, unit in zip(
                tokens, examples.histories.T, examples.units
            )
        ]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.score == pytest.approx(sum(map(log10, token_probs)), rel=1e-5)


def test_all_tokens_are_out_of_vocabulary_with_empty_training_set(spark):
    model = fit_language_model(make_documents(spark, []), TINY_SETTINGS)
    assert score_documents(make_documents(spark, []), model).collect() == []
    (row,) = score_documents(make_documents(spark, ["a b"]), model).collect()
    assert row[1:] == pytest.approx(
        (3, 0, 0, 3 * log10(1 / TINY_SETTINGS.spelling_units)), abs=0.02
    )
