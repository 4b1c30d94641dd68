"""Tests for SimHash clustering against brute force, and for the recall guarantee of Golay keys."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    create_documents_df,
    brute_force_components,
    prose,
)
from tests.llm.test_components import partition
from wardlake.llm import golay
from wardlake.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    cluster_by_simhash,
)
from wardlake.sources.local import create_local_df


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hash_counts = Counter(
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    )
    return sum(
        1 << b
        for b in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> b & 1) > len(shingles)
    )


def near(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 3


@pytest.mark.parametrize("seed", range(4))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    flip_masks = np.array(
        [
            sum(1 << b for b in bits)
            for n in range(4)
            for bits in combinations(range(64), n)
        ],
        np.uint64,
    )
    fingerprint = np.random.default_rng(seed).integers(-(2**63), 2**63, 1)
    source_indices, keys = golay.compute_fuzzy_keys(
        fingerprint ^ flip_masks.view(np.int64)
    )
    assert len(
        set(source_indices[np.isin(keys, golay.compute_fuzzy_keys(fingerprint)[1])])
    ) == len(flip_masks)
    assert len(keys) <= 7 * 6 * len(flip_masks)


def test_dense_fingerprint_clusters_match_brute_force_with_small_slices(spark):
    rng = random.Random(1)
    fingerprints = sorted(
        {
            -12345 ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 5)))
            for _ in range(400)
        }
    )
    labels = brute_force_components(fingerprints, near)
    actual = find_fingerprint_components(
        create_local_df(spark, zip(fingerprints), "node long"), 3, slice_size=10
    ).collect()
    assert partition(actual) == [
        cluster for cluster in partition(zip(fingerprints, labels)) if len(cluster) > 1
    ]


def test_fingerprints_and_clusters_match_brute_force(spark):
    base_words = prose(0, 600).split()
    edited_texts = [
        " ".join([*base_words[:pos], "EDIT", *base_words[pos + 3 :]])
        for pos in range(0, 600, 15)
    ]
    texts = [*EDGE_CASE_TEXTS, *edited_texts, *(prose(seed, 40) for seed in range(20))]
    texts += ["Two\tWORDS", "two\x0bwords", "two\x1cwords"]
    fingerprints = list(map(plain_fingerprint, texts))
    rows_by_id = {
        row.doc_id: row
        for row in cluster_by_simhash(create_documents_df(spark, texts)).collect()
    }
    assert [
        rows_by_id[n].fingerprint % 2**64 for n in range(len(texts))
    ] == fingerprints
    assert [
        rows_by_id[n].component_id for n in range(len(texts))
    ] == brute_force_components(fingerprints, near)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a),
        (None, text_b),
        (None, text_b),
        (5, text_c),
        (1, None),
    ]
    docs = create_documents_df(spark, [*rows, (2, "")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(5, text_a), (None, text_b), (5, text_c), (1, None)]
    )
    assert_extra_columns_unchanged(deduped_df.collect())


def test_handles_empty_input_and_rejects_max_distance_above_three(spark):
    assert cluster_by_simhash(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        cluster_by_simhash(create_documents_df(spark, []), max_distance=4)
