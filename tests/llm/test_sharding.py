"""Tests for histogram-sort sharding: balanced sizes, row ordering, contiguous slots and a single shuffle."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    create_documents_df,
    get_executed_plan,
    prose,
)
from wardlake.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(rows):
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize("shards", [3, 40])
def test_shards_are_balanced_despite_duplicate_text_skew(spark, shards):
    texts = ["the same é" if n % 3 == 0 else f"{n} " * (n % 11) for n in range(6000)]
    sharded_df = assign_shards(create_documents_df(spark, texts), shards)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    rows = sharded_df.collect()
    shard_sizes = Counter()
    for row in rows:
        assert row.size == len(row.text.encode()) + 16
        shard_sizes[row.shard] += row.size
    mean_size = sum(shard_sizes.values()) / shards
    assert all(
        abs(shard_sizes[shard] - mean_size) <= max(0.002 * mean_size, 66)
        for shard in range(shards)
    )
    assert_contiguous_slots(rows)
    assert_extra_columns_unchanged(rows)


def test_small_duplicate_groups_are_not_split_across_shards(spark):
    rows = assign_shards(
        create_documents_df(spark, ["x" * 200, *(str(n // 5) for n in range(1000))]), 40
    ).collect()
    assert len({(row.text, row.shard) for row in rows}) == 201


def test_rows_follow_sort_order_regardless_of_input_partitioning(spark):
    rows = [
        (doc_id, prose(n, 5))
        for n, doc_id in enumerate([None, -(2**62), 2**63 - 1, *range(-150, 150)])
    ]
    results = [
        assign_shards(create_documents_df(spark, rows, n), 4, [col("doc_id")]).collect()
        for n in (1, 5)
    ]
    first, second = (
        sorted((row.shard, row.slot, row.doc_id) for row in result)
        for result in results
    )
    assert first == second
    assert [doc_id for _, _, doc_id in first] == [
        None,
        -(2**62),
        *range(-150, 150),
        2**63 - 1,
    ]


def test_handles_edge_cases_duplicates_and_more_shards_than_rows(spark):
    rows = assign_shards(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, (1, ""), (None, None)]), 40
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.shard < 40 for row in rows
    )
    assert len({row.shard for row in rows if row.doc_id == 1}) == 1
    assert_contiguous_slots(rows)
    assert assign_shards(create_documents_df(spark, []), 40).collect() == []


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        create_documents_df(spark, [prose(n, 5) for n in range(400)]),
        str(tmp_path / "shards"),
        2,
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))
