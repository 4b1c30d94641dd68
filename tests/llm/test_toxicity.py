"""Tests for the compression-based toxicity classifier on unseen text. All insults are synthetic."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    create_documents_df,
    get_executed_plan,
    prose,
)
from wardlake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from wardlake.sources.local import create_local_df

INSULTS = ["zwork", "zworks", "zworking", "Quoxhead", "wüxxel"]


def insulting(seed, length):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for pos in rng.sample(range(length), 2 + length // 40):
        words[pos] = rng.choice(INSULTS)
    return " ".join(words)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [(insulting if n % 4 == 0 else prose)(n, 40 + n % 90) for n in range(400)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (9999, 1),
        (400, 0),
        label_rows[0],
    ]
    return train_toxicity(
        create_documents_df(spark, [*texts, None]),
        labels(spark, label_rows + edge_case_labels),
        examples_per_class=250,
    )


def test_unseen_texts_are_classified_correctly(spark, model):
    texts = [(insulting if n % 2 else prose)(1000 + n, 30 + 3 * n) for n in range(100)]
    rows = sorted(score_toxicity(create_documents_df(spark, texts), model).collect())
    assert [row.score >= 0.5 for row in rows] == [n % 2 == 1 for n in range(100)]
    assert_extra_columns_unchanged(rows)


def test_detects_toxicity_at_document_end_and_ignores_substring_matches(spark, model):
    docs = create_documents_df(
        spark,
        [
            f"{prose(1, 20_000)} {insulting(2, 80)}",
            "bazwork bazworking " + prose(3, 60),
        ],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.collect() == docs.collect()[
        1:
    ] and "Exchange" not in get_executed_plan(filtered_df)


def test_edge_case_rows_score_below_threshold(spark, model):
    rows = score_toxicity(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, (None, None), (None, None)]),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score < 0.5 for row in rows
    )
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("marked", [[], [(0, 1)], [(1, 1), (2, 0)]])
def test_keeps_all_documents_when_training_data_is_unusable(spark, marked):
    docs = create_documents_df(spark, [insulting(0, 50), "...", ""])
    assert drop_toxic(docs, train_toxicity(docs, labels(spark, marked))).count() == 3
