"""Tests for suffix-array decontamination against a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    create_documents_df,
    get_executed_plan,
    prose,
    words_of,
)
from wardlake.llm.decontamination import drop_contaminated, find_contamination
from wardlake.llm.suffix_array import END_TOKEN, SuffixArray
from wardlake.sources.local import create_local_df


def create_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def brute_force_search(text, items):
    """Return the word count, matched word count, matched benchmark item IDs and longest match length."""
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    longest_match = 0
    for item_id, item in ((item_id, words_of(item)) for item_id, item in items):
        window_size = min(13, len(item))
        for doc_pos, item_pos in (
            (i, j)
            for j in range(len(item) - window_size + 1)
            if item
            for i in places(words, item[j])
        ):
            length = 0
            while (
                words[doc_pos + length : doc_pos + length + 1]
                == item[item_pos + length : item_pos + length + 1]
                != []
            ):
                length += 1
            if length >= window_size:
                hit_positions.update(range(doc_pos, doc_pos + window_size))
                matched_ids.add(item_id)
                longest_match = max(longest_match, length)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        longest_match,
    )


def places(words, target):
    return (
        [pos for pos, word in enumerate(words) if word == target]
        if target in words
        else []
    )


@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted_up_to_end_token(tokens):
    tokens = [*tokens, END_TOKEN]
    positions = SuffixArray(np.array(tokens, np.int32)).positions.tolist()
    suffixes = [tokens[pos : tokens.index(END_TOKEN, pos) + 1] for pos in positions]
    assert suffixes == sorted(suffixes) and sorted(positions) == list(
        range(len(tokens))
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 900, "block_bytes": 500}])
def test_find_contamination_matches_brute_force(spark, options):
    rng = random.Random(0)
    long_texts = [prose(seed, 40) for seed in range(4)]
    items = [
        *enumerate(long_texts, 8),
        (1, "Just THREE words"),
        (2, None),
        (3, "?!"),
        (8, long_texts[0]),
        (None, "no id at all"),
    ]
    items += [
        (4, "ha " * 20),
        (5, " ".join(long_texts[1].split()[20:] + long_texts[2].split()[:20])),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "just, three\nwords",
        "just three",
        "words",
        "No id at all",
        "ha " * 50,
        " ".join(long_texts),
    ]
    for seed in range(40):
        start = rng.randrange(25)
        passage = rng.choice(long_texts).split()
        texts.append(
            f"{prose(50 + seed, 20)} {' '.join(passage[start : start + rng.randint(11, 16)])} end"
        )
    rows = sorted(
        find_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            **options,
        ).collect()
    )
    assert [(r.n_words, r.n_hit, r.item_ids, r.longest_match) for r in rows] == [
        brute_force_search(t, items) for t in texts
    ]
    assert rows[len(EDGE_CASE_TEXTS) + 5].matches == [
        (0, 40),
        (40, 40),
        (60, 40),
        (80, 40),
        (120, 40),
    ]
    assert_extra_columns_unchanged(rows)


def test_drops_documents_at_five_percent_contamination_without_shuffle(spark):
    docs = create_documents_df(
        spark,
        [
            (1, "leak " + "x " * 19),
            (1, "leak " + "x " * 20),
            (None, None),
            (None, None),
        ],
    )
    filtered_df = drop_contaminated(docs, create_benchmark_df(spark, [(1, "leak")]))
    assert filtered_df.collect() == docs.collect()[1:]
    assert (
        "Exchange" not in get_executed_plan(filtered_df)
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    row = find_contamination(
        create_documents_df(spark, ["a"]), create_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit) == (1, 0)
