"""Tests that each pipeline stage removes exactly the test data it targets. All texts are synthetic."""

from hashlib import sha256

import corpus_pipeline
from tests.llm.support import assert_extra_columns_unchanged, create_documents_df, prose
from tests.llm.test_toxicity import insulting, labels
from wardlake.sources.local import create_local_df
from wardlake.workspace import materialize


def write_corpus(spark, corpus_dir, rows, label_rows=(), benchmark_rows=()):
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    benchmark_df = create_local_df(spark, benchmark_rows, "item_id long, text string")
    for name, df in {
        "documents": docs,
        "labels": labels(spark, label_rows),
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {n: (insulting if n % 4 == 0 else prose)(n, 80) for n in range(200)}
    label_rows = [(n, int(n % 4 == 0)) for n in texts]
    benchmark_text = prose(900, 20)
    texts |= {
        200: texts[1],
        201: f"{prose(901, 50)}\n{texts[2]}",
        202: texts[3].encode().upper().decode(),
    }
    texts |= {203: f"{prose(902, 60)} {benchmark_text}", 204: None, 205: ""}
    docs = write_corpus(
        spark, tmp_path, texts.items(), label_rows, [(1, benchmark_text)]
    )

    schema, removed_ids = docs.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, str(tmp_path)))
        removed_ids.append(
            sorted(
                {row.doc_id for row in docs.collect()}
                - {row.doc_id for row in filtered_df.collect()}
            )
        )
        assert (docs := filtered_df).schema == schema
    assert removed_ids == [list(range(0, 200, 4)), [200], [202, 205], [203]]

    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert (rows_by_id[201].text, rows_by_id[201].n_chars) == (
        prose(901, 50),
        len(prose(901, 50)),
    )
    assert_extra_columns_unchanged(rows_by_id.values())
    encoded_df = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert dict(encoded_df.collect()) == {
        n: sha256((row.text or "").encode()).hexdigest()
        for n, row in rows_by_id.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and encoded_df.isEmpty()
    )
