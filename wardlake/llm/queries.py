"""Predefined reports, each applying one operator with its production settings to a full input table.

Large outputs, such as token ids, are reported as digests that can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from wardlake.llm.decontamination import find_contamination
from wardlake.llm.documents import repartition_if_small
from wardlake.llm.grid_join import cluster_embeddings
from wardlake.llm.license_templates import BASE_PHRASES
from wardlake.llm.licenses import scan_licenses
from wardlake.llm.line_dedup import dedup_lines
from wardlake.llm.personal_data import find_personal_data
from wardlake.llm.piece_tokens import encode_documents, load_model
from wardlake.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from wardlake.llm.sharding import assign_shards
from wardlake.llm.simhash import cluster_by_simhash
from wardlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
NUM_SHARDS = 40
BASE_KINDS = ("email", "ip", "card", "phone")

# Hold out 20% of the labels from training to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 5 = 0"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``labels`` or ``benchmark`` table."""
    table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return repartition_if_small(table) if name == "documents" else table


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, tables_dir, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    return train_toxicity(read_corpus_table(spark, tables_dir, "documents"), labels)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each vector's same-label matches at a cosine threshold of 0.98, its cluster, and whether to keep it."""
    return cluster_embeddings(read_corpus_table(spark, tables_dir, "embeddings"))


def fluency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's pseudo-log-likelihood and perplexity under a masked model trained on the same corpus."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    scored = score_pseudo_likelihood(docs, train_masked_model(docs))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's license labels and the positions of its base phrase matches."""
    scanned = scan_licenses(read_corpus_table(spark, tables_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's toxicity probability, prediction at a 0.5 threshold, and holdout flag."""
    scored = score_toxicity(
        read_corpus_table(spark, tables_dir, "documents"),
        toxicity_model(spark, tables_dir),
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def shard_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's shard and slot across 40 size-balanced shards, with a checksum of its text.

    ``grown_shard`` is null because adding a shard recomputes every boundary when shards are balanced by bytes.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    sharded = assign_shards(
        docs.withColumn("text_crc32", crc32(coalesce("text", lit("")))), NUM_SHARDS
    )
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
    return sharded.selectExpr(*columns)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's SimHash over three-word shingles, and its cluster at a maximum Hamming distance of 3."""
    clusters = cluster_by_simhash(read_corpus_table(spark, tables_dir, "documents"))
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's text after line deduplication, and the line numbers that were removed."""
    deduped = dedup_lines(read_corpus_table(spark, tables_dir, "documents"))
    return deduped.selectExpr(
        "doc_id",
        "text",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's personal data spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's benchmark overlaps of at least 13 words: their extent, matched items and positions."""
    docs, benchmark = (
        read_corpus_table(spark, tables_dir, name)
        for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
        to_json("matches").alias("matches"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    model = load_model(spark, SENTENCEPIECE_MODEL)
    return encode_documents(docs, model, packed=True, round_trip=True).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
