"""Tests for the built-in report queries on sample tables, using reference implementations from the other tests."""

import os
import re
import struct
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import brute_force_components, words_of
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_simhash import near, plain_fingerprint
from tests.support.sequential import auc
from tests.support.tables import assert_rows, read_rows
from wardlake.llm import queries
from wardlake.llm.piece_tokens import load_model

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_rows(small_dir, "documents")
        )
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def test_embedding_duplicates(spark, small_dir):
    ids, vectors, labels = zip(
        *sorted(tuple(row.values()) for row in read_rows(small_dir, "embeddings"))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    roots = brute_force_components(range(len(ids)), lambda i, j: adjacency[i, j])
    expected = [
        (ids[n], adjacency[n].sum().item() - 1, ids[root], n == root)
        for n, root in enumerate(roots)
    ]
    assert_rows(queries.embedding_duplicates(spark, small_dir), expected)


def test_fluency_scores(spark, small_dir, texts):
    rows = sorted(queries.fluency_scores(spark, small_dir).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, len(words_of(text))) for doc_id, text in texts.items()
    ]
    assert all(
        row.log_likelihood < 0 and row.perplexity > 1 for row in rows if row.n_tokens
    )


def test_license_report(spark, small_dir, texts):
    expected = []
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        ngrams = (
            (pos, " ".join(words[pos : pos + n]))
            for n in (3, 4)
            for pos in range(len(words) - n + 1)
        )
        matches = {pos: PHRASES[ngram] for pos, ngram in ngrams if ngram in PHRASES}
        position_bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *position_bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    report_df = queries.license_report(spark, small_dir)
    assert_rows(report_df.drop("labels", "score"), expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in report_df.collect()
    )


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_rows(sample_dir, "labels")
        if row["toxic"] is not None
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
    assert (
        auc(
            [labels[row.doc_id] for row in held_out_rows],
            [row.score for row in held_out_rows],
        )
        >= 0.9
    )


def test_shard_plan(spark, small_dir, texts):
    plan_df = queries.shard_plan(spark, small_dir)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(plan_df.drop("shard", "slot"), expected)
    rows, shard_sizes = plan_df.collect(), Counter()
    assert_contiguous_slots(rows)
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40)
        <= max(row.size for row in rows)
        for shard in range(40)
    )


def test_simhash_duplicates(spark, small_dir, texts):
    fingerprints = list(map(plain_fingerprint, texts.values()))
    ids = list(texts)
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        (ids[n] for n in brute_force_components(fingerprints, near)),
    )
    assert_rows(queries.simhash_duplicates(spark, small_dir), expected)


def test_deduplicated_lines(spark, small_dir, texts):
    rows = sorted(queries.deduplicated_lines(spark, small_dir).collect())
    line_counts = Counter()
    for row, text in zip(rows, texts.values(), strict=True):
        retained_lines = [
            line
            for line_idx, line in enumerate(text.split("\n"))
            if line_idx not in row.removed_lines
        ]
        assert (row.text, row.n_lines - row.n_removed) == (
            "\n".join(retained_lines),
            len(retained_lines),
        )
        line_counts.update(filter(None, map(str.strip, retained_lines)))
    assert set(line_counts.values()) == {1}


def test_contamination_report(spark, small_dir, texts):
    items = {
        str(row["item_id"]): words_of(row["text"])
        for row in read_rows(small_dir, "benchmark")
    }
    ngram_index, expected = {}, []
    for item_id, words in items.items():
        for pos in range(len(words) - 12):
            ngram_index.setdefault(tuple(words[pos : pos + 13]), set()).add(item_id)
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        matches = {
            pos: ids
            for pos in range(len(words))
            if (ids := ngram_index.get(tuple(words[pos : pos + 13])))
        }
        n_hit, ids = len({pos + n for pos in matches for n in range(13)}), sorted(
            set().union(*matches.values())
        )
        expected.append(
            (
                doc_id,
                len(words),
                n_hit,
                len(ids),
                sha256_hex(",".join(ids)),
                0 < len(words) <= 20 * n_hit,
            )
        )
    assert_rows(
        queries.contamination_report(spark, small_dir).drop("longest_match", "matches"),
        expected,
    )


def test_token_round_trip(spark, small_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_proto=load_model(spark, queries.SENTENCEPIECE_MODEL).value
    )
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256_hex(tokenizer.decode(ids)),
            )
        )
    assert_rows(queries.token_round_trip(spark, small_dir), expected)
