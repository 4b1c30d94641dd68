"""Hot keys are distributed across tasks without changing the results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support.plans import get_shuffle_bytes
from tests.support.tables import assert_rows, write_tables
from tests.support.zips import make_zip
from wardlake.operators import joins, running
from wardlake.operators.joins import join_aggregate, salted_join
from wardlake.operators.latest import get_latest_per_key
from wardlake.operators.running import (
    running_max,
    running_min,
    position,
    total,
    with_running_aggregates,
)
from wardlake.operators.uploads import upsert_objects
from wardlake.plans import ingest, listings, monitoring, stays
from wardlake.sources.origins import RecordedOrigin
from wardlake.tasks import repartition_evenly, get_parallelism
from wardlake.workspace import materialize


@pytest.fixture
def small_groups_are_hot(monkeypatch):
    monkeypatch.setattr(running, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_SALTED_ROWS", 0)


@pytest.fixture
def as_on_large_data(spark):
    """Simulate large data by disabling auto-broadcast and partition coalescing, and lowering the skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def count_nonempty_partitions(df):
    return df.select(spark_partition_id(), *df.columns).toPandas().iloc[:, 0].nunique()


def test_running_aggregates_are_correct_across_hot_key_partitions(
    spark, small_groups_are_hot, as_on_large_data
):
    rng = random.Random(0)
    groups = [None] * 20 + ["hot"] * 20 + [f"g{n}" for n in range(20)]
    rows = [
        (rng.choice(groups), rng.randrange(3), n, rng.choice([None] * 200 + [n]))
        for n in range(3000)
    ]

    seen, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        seen[row[0]].append(row)
        marks = [seen_row[3] for seen_row in seen[row[0]] if seen_row[3] is not None]
        count_and_sum = len(seen[row[0]]), sum(seen_row[2] for seen_row in seen[row[0]])
        expected.append(
            (*row, *count_and_sum, max(marks, default=None), min(marks, default=None))
        )

    df = spark.createDataFrame(rows, "g string, tier int, n int, mark int")
    aggregates = {
        "place": position(),
        "sum": total("n"),
        "high": running_max("mark"),
        "low": running_min("mark"),
    }
    result = with_running_aggregates(df, ["g"], [desc("tier"), "n"], **aggregates)
    assert_rows(result, expected)
    assert count_nonempty_partitions(result.where("g = 'hot'")) > 1


def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, small_groups_are_hot, as_on_large_data
):
    left = spark.range(300).selectExpr("IF(id < 200, -1, id) AS k", "id AS target")
    right = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (250, "c"), (999, "d")], "k bigint, member string"
    )
    joined = salted_join(left, right, "k", ["target"])
    assert_rows(joined, map(tuple, left.join(right, "k").collect()))
    assert count_nonempty_partitions(joined.where("k = -1")) > 1


def test_hot_url_is_ingested_into_all_target_containers(
    spark, small_groups_are_hot, as_on_large_data, tmp_path
):
    tables_dir = write_tables(
        tmp_path,
        ingest_requests=[(i, "popular", f"c{i}") for i in range(60)]
        + [(99, "rare", "c0")],
        origin_responses=[
            ("popular", 200, None, make_zip(("a", b"1"), ("b", b"1"))),
            ("rare", 200, None, make_zip(("b", b"22"), ("c", b"22"))),
        ],
    )
    expected = [("c0", 3, 5, 0.0), *[(f"c{i}", 2, 2, 0.0) for i in range(1, 60)]]
    assert_rows(ingest.ingest_and_report(spark, tables_dir), expected)


@pytest.mark.parametrize(
    "job", [listings.largest_objects, monitoring.high_risk_worklist]
)
def test_top_ten_reports_apply_partial_limit_before_shuffle(
    spark, awkward_dir, capsys, job
):
    job(spark, awkward_dir).explain()
    assert "10, Partial" in capsys.readouterr().out


def test_older_versions_are_dropped_before_shuffle(spark, capsys):
    versions = spark.range(9, numPartitions=2).selectExpr(
        "id DIV 5 AS k", "id AS issued", "string(id) AS text"
    )
    get_latest_per_key(versions, ["k"], ["issued"]).explain()
    assert "1, Partial" in capsys.readouterr().out


def test_join_aggregate_allows_skew_join_optimization(spark, as_on_large_data, capsys):
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "IF(id < 40000, -1, id) AS k", "id"
    )
    joined = join_aggregate(df, df.groupBy("k").count(), ["k"])
    assert len(joined.collect()) == 50_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_small_url_set_is_distributed_across_all_tasks(spark):
    urls = spark.range(2000).selectExpr("string(id DIV 2) AS url").distinct()
    assert count_nonempty_partitions(repartition_evenly(urls)) == get_parallelism(spark)


def test_response_bodies_and_unchanged_content_are_not_shuffled(
    spark, as_on_large_data
):
    payloads = spark.range(1000, numPartitions=8).selectExpr(
        "string(id) AS name", "binary(repeat('x', 10000)) AS body"
    )
    responses = payloads.selectExpr(
        "name AS url", "200 AS status_code", "string(NULL) AS redirect_url", "body"
    )
    origin = RecordedOrigin(materialize(responses))
    bodies = origin.bodies(origin.answers(responses.where("url < '5'").select("url")))
    assert 445 <= len(bodies.collect()) < 460 and get_shuffle_bytes(bodies) == 0

    stored = materialize(
        payloads.selectExpr("'c' AS container", "name AS object_key", "body AS content")
    )
    uploads = stored.where("object_key = '7'").selectExpr(
        "*", "1L AS source_id", "0 AS entry_index"
    )
    merged = upsert_objects(uploads, stored)
    assert len(merged.collect()) == 1000 and 0 < get_shuffle_bytes(merged) < 300_000
