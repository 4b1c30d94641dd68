"""Tests for the masked language model's gradients, probabilities and training."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    create_documents_df,
    prose,
)
from wardlake.llm import pseudo_likelihood
from wardlake.llm import window_network as network
from wardlake.llm.pseudo_likelihood import (
    build_vocabulary,
    score_pseudo_likelihood,
    train_masked_model,
)
from wardlake.session import overridden


def generate_triplet_text(seed, num_triplets):
    """Generate a text of word triplets in which each word determines the other two."""
    return " ".join(
        f"left{n} middle{n} right{n}"
        for n in random.Random(seed).choices(range(30), k=num_triplets)
    )


def make_random_parameters():
    params = network.init_parameters(np.ones(network.VOCAB_SIZE), 0)
    return params + np.random.default_rng(0).normal(0, 0.2, len(params)).astype(
        np.float32
    )


def test_masked_token_probabilities_sum_to_one():
    token_ids = np.array(
        [[5, 900, token, 7, 3000] for token in range(network.VOCAB_SIZE)]
    )
    sequence, positions = network.pad_sequences(
        token_ids.ravel(), np.arange(0, token_ids.size + 1, 5)
    )
    assert np.exp(
        network.log_probabilities(make_random_parameters(), sequence, positions)[2::5]
    ).sum() == pytest.approx(1, 1e-4)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    params = make_random_parameters()
    sequence, positions = network.pad_sequences(
        rng.integers(0, network.VOCAB_SIZE, 60), np.array([0, 1, 1, 60])
    )
    gradient = np.zeros_like(params)
    network._ForwardPass(network.unflatten(params), sequence, positions).write_gradient(
        network.unflatten(gradient)
    )
    for tensor_idx, tensor_grad in enumerate(network.unflatten(gradient)):
        step = np.zeros_like(params)
        network.unflatten(step)[tensor_idx][:] = (
            0.01 * tensor_grad / np.linalg.norm(tensor_grad)
        )
        lower, higher = (
            network.log_probabilities(params + sign * step, sequence, positions).sum()
            for sign in (1, -1)
        )
        assert (higher - lower) / 2 == pytest.approx(gradient @ step, rel=0.01)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    corpus_df = create_documents_df(
        spark,
        [
            *(generate_triplet_text(seed, 200) for seed in range(100)),
            *EDGE_CASE_TEXTS[:-1],
            (None, "a"),
            (None, "a"),
        ],
    )
    model = train_masked_model(corpus_df, syncs=2)
    held_out_text = generate_triplet_text(-1, 100)
    texts = [
        held_out_text,
        " ".join(random.Random(0).sample(held_out_text.split(), 300)),
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        score_pseudo_likelihood(create_documents_df(spark, texts), model).collect()
    )
    assert rows[0].perplexity < 5 and rows[1].perplexity > 90
    assert [
        (row.n_tokens, row.log_likelihood, row.perplexity) for row in rows[2:7]
    ] == [(0, 0.0, None)] * 5
    assert rows[-1].n_tokens == 40_000 and all(
        -np.inf < row.log_likelihood < 0 for row in rows[7:]
    )
    assert_extra_columns_unchanged(rows)


def test_model_is_independent_of_input_partitioning(spark):
    texts = [generate_triplet_text(seed, 20) for seed in range(70)]
    model_a, model_b = (
        train_masked_model(
            create_documents_df(spark, texts, n), syncs=1, part_tokens=120
        )
        for n in (1, 5)
    )
    assert np.array_equal(model_a.vector, model_b.vector)


def test_each_task_aggregates_its_parts_into_one_update(spark, monkeypatch):
    update_counts = []
    monkeypatch.setattr(
        pseudo_likelihood,
        "_mean_update",
        lambda updates, _: update_counts.append(updates.count()) or 0,
    )
    corpus_df = create_documents_df(
        spark, [generate_triplet_text(seed, 10) for seed in range(630)]
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "200"}):
        train_masked_model(corpus_df, syncs=1, part_tokens=300)
    # The 18,900 words are split into 64 parts.
    assert update_counts == [16]


def test_model_is_independent_of_part_to_task_assignment(spark, monkeypatch):
    edge_case_rows = [
        *EDGE_CASE_TEXTS[:-1],
        (None, None),
        (None, "a b"),
        (None, "a b"),
        (3, "b a"),
        (3, generate_triplet_text(3, 20)),
    ]
    corpus_df = create_documents_df(
        spark,
        [*(generate_triplet_text(seed, 20) for seed in range(35)), *edge_case_rows],
    )
    param_vectors = []
    for parts_per_task, partitions in [(1, 200), (4, 200), (4, 1)]:
        monkeypatch.setattr(pseudo_likelihood, "_PARTS_PER_TASK", parts_per_task)
        with overridden(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
            param_vectors.append(
                train_masked_model(corpus_df, syncs=1, part_tokens=60).vector
            )
    assert all(np.array_equal(param_vectors[0], params) for params in param_vectors[1:])


def test_word_probabilities_sum_to_one_per_token(spark):
    vocabulary = build_vocabulary(
        create_documents_df(spark, [prose(0, 500), " ".join(map(str, range(7000)))]),
        6000,
    )
    assert len(vocabulary.words) == 6000 and vocabulary.token_counts.sum() == 7501
    assert np.bincount(
        vocabulary.tokens[:-1], np.exp(vocabulary.log_shares[:-1])
    ) == pytest.approx(1)


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_masked_model(create_documents_df(spark, []), syncs=1)
    assert (
        score_pseudo_likelihood(create_documents_df(spark, []), model).collect() == []
    )
    assert (
        score_pseudo_likelihood(create_documents_df(spark, ["a b"]), model)
        .first()
        .log_likelihood
        < 0
    )
