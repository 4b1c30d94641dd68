"""Tests for tokenization via a distinct-word lookup table against SentencePiece's full-text encoding."""

import random
import struct
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, prose
from wardlake.llm.piece_tokens import decode, encode_documents, load_model
from wardlake.llm.queries import SENTENCEPIECE_MODEL


@pytest.fixture(scope="module")
def model(spark):
    return load_model(spark, SENTENCEPIECE_MODEL)


@pytest.mark.parametrize("block_bytes", [1, 1 << 25])
def test_token_ids_and_decoded_text_match_sentencepiece(spark, model, block_bytes):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "é",
        "😀",
        "<s>",
        "�",
        "7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)),
    ]
    rows = [
        *enumerate([*texts, prose(0, 500) * 400, prose(1, 300)]),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
    ]
    tokenizer = SentencePieceProcessor(model_proto=model.value)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]

    encoded_df = encode_documents(
        create_documents_df(spark, rows), model, block_bytes=block_bytes
    )
    actual = encoded_df.withColumn("decoded", decode("ids", model)).collect()
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual
    ) == Counter(
        (doc_id, tuple(ids), tokenizer.decode(ids)) for doc_id, ids in expected
    )


def test_packed_ids_and_round_trip_match_sentencepiece(spark, model):
    tokenizer = SentencePieceProcessor(model_proto=model.value)
    actual = encode_documents(
        create_documents_df(spark, EDGE_CASE_TEXTS), model, packed=True, round_trip=True
    ).collect()
    expected_ids = [
        tokenizer.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    assert sorted(actual) == [
        (doc_id, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids))
        for doc_id, ids in enumerate(expected_ids)
    ]


def test_handles_null_and_empty_inputs(spark, model):
    encoded_df = encode_documents(
        create_documents_df(spark, [None, ""]), model, add_bos=False, add_eos=False
    )
    assert sorted(encoded_df.collect()) == [(0, []), (1, [])]
    assert encode_documents(create_documents_df(spark, []), model).collect() == []
    assert (
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
        .select(decode("ids", model))
        .first()[0]
        == ""
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model):
    # Replace a real piece with a synthetic one of the same byte length.
    invalid_proto = model.value.replace(
        "▁information".encode(), "▁infor▁ion".encode(), 1
    )
    with pytest.raises(ValueError, match="crosses"):
        encode_documents(
            create_documents_df(spark, ["a"]),
            spark.sparkContext.broadcast(invalid_proto),
        )
