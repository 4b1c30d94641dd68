"""Corpus preprocessing pipeline: toxicity filtering, line and SimHash deduplication, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Its result is written to
shared storage before the next stage starts, so executor loss never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.documents import repartition_if_small
from wardlake.llm.line_dedup import drop_repeated_lines
from wardlake.llm.piece_tokens import encode_documents, load_model
from wardlake.llm.queries import SENTENCEPIECE_MODEL, read_corpus_table, toxicity_model
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.llm.toxicity import drop_toxic
from wardlake.workspace import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are retained."""
    return drop_toxic(repartition_if_small(docs), toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars`` if present. Documents with no remaining lines are dropped."""
    deduped_df = drop_repeated_lines(repartition_if_small(docs))
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. All texts without words form one cluster."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=3, max_distance=3
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages account for at least 5% of the words."""
    return drop_contaminated(
        repartition_if_small(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and decoded-text SHA-256. Null text is treated as empty."""
    encoded_df = encode_documents(
        repartition_if_small(docs),
        load_model(spark, SENTENCEPIECE_MODEL),
        round_trip=True,
    )
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
