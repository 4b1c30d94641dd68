"""Corpus-wide removal of exact and near-duplicate lines.

Lines are split on line feeds and trimmed before comparison. Blank lines are never removed. Two lines are duplicates
if the Jaccard similarity of their character shingles meets a threshold. MinHash LSH generates candidate pairs, and
each pair is verified against the actual text. Only the first line of each connected component is kept, ordered by
document id and then by line number.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardlake.llm.batches import CHUNK_BYTES, chunk_by_size
from wardlake.llm.buckets import find_bucket_components
from wardlake.llm.components import with_component_min
from wardlake.llm.documents import document_key, unique_column_name
from wardlake.llm.minhash import MinHash, ShingleSets
from wardlake.llm.repeats import find_duplicate_hashes
from wardlake.operators.key_filter import build_bloom_filter, bloom_filter_join
from wardlake.workspace import materialize, scratch_scope

# Size in bytes of each chunk of line pairs whose shingles are dictionary-encoded together.
PAIR_BYTES = 1 << 15

_LINES_SCHEMA = "key struct<id: long, text_hash: long>, line_no int, high long, low long, bands array<long>"


def dedup_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    slice_chars: int = 250_000,
) -> DataFrame:
    """Return every row with duplicate lines removed from its ``text``.

    Adds or replaces the columns ``n_lines`` (the original line count, including blank lines) and ``removed_lines``
    (zero-based line numbers). Null text stays null; both null and empty text have zero lines. Rows with a null id
    rank last. Rows with the same id and text are treated as one document and get the same result.
    Each task compares two slices of lines, each totaling about ``slice_chars`` characters.
    """
    key_col = unique_column_name(docs, "key")
    removed_col = unique_column_name(docs, "removed")
    duplicates = _find_duplicate_lines(
        docs.select(document_key().alias("key"), "text"),
        threshold,
        minhash,
        slice_chars,
    )
    joined = docs.withColumn(key_col, document_key()).join(
        duplicates.toDF(key_col, removed_col), key_col, "left"
    )
    n_lines = when(col("text") != "", size(split("text", "\n"))).otherwise(0)
    return joined.withColumns(
        {
            "text": when(isnull(removed_col), col("text")).otherwise(
                _remove_lines(col("text"), col(removed_col))
            ),
            "n_lines": n_lines.cast("long"),
            "removed_lines": coalesce(removed_col, array().cast("array<int>")),
        }
    ).drop(key_col, removed_col)


def drop_repeated_lines(docs: DataFrame, **options: object) -> DataFrame:
    """Apply ``dedup_lines``, keeping only the input columns and dropping rows that deduplication left blank."""
    row_without_text = struct("*").withField("text", lit(""))
    deduped = dedup_lines(
        docs.select("doc_id", "text", row_without_text.alias("row")), **options
    )
    filtered = deduped.filter((size("removed_lines") == 0) | col("text").rlike(r"\S"))
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    # Bind the split result to a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _find_duplicate_lines(
    docs: DataFrame, threshold: float, minhash: MinHash, slice_chars: int
) -> DataFrame:
    """Return the ``key`` of each affected document and the line numbers to remove from it."""
    with scratch_scope(docs.sparkSession) as keep_result:
        lines = docs.mapInArrow(partial(_hash_lines, minhash), _LINES_SCHEMA)
        lines = materialize(lines.withColumn("node", monotonically_increasing_id()))
        lines, n_lines = (
            lines.withColumn("place", struct("key", "line_no")),
            lines.count(),
        )
        nodes = _group_exact_duplicates(lines, n_lines)
        shared_buckets = materialize(
            find_duplicate_hashes(nodes.select("bands"), n_lines * minhash.bands).toDF(
                "bucket"
            )
        )
        members = nodes.select("node", explode("bands").alias("bucket"))
        members = materialize(
            members.filter(build_bloom_filter(shared_buckets, ["bucket"]))
        )
        components = find_bucket_components(
            members, _JaccardVerifier(docs, nodes, threshold, minhash, slice_chars)
        )

        near_duplicates = bloom_filter_join(
            nodes.filter("copies = 1"), components, ["node"], "left_semi"
        )
        duplicate_nodes = (
            nodes.filter("copies > 1")
            .unionByName(near_duplicates)
            .select("node", "high", "low", "place")
        )
        canonical = materialize(
            with_component_min(duplicate_nodes, components, "place").select(
                "high", "low", "least"
            )
        )
        duplicates = bloom_filter_join(lines, canonical, ["high", "low"]).filter(
            "place != least"
        )
        return keep_result(
            duplicates.groupBy("key").agg(
                sort_array(collect_set("line_no")).alias("line_numbers")
            )
        )


def _group_exact_duplicates(lines: DataFrame, n_lines: int) -> DataFrame:
    """Return one graph node per 128-bit line digest, with its count (``copies``) and first position (``place``).

    Only lines that may have an exact duplicate are shuffled.
    """
    duplicate_hashes = materialize(
        find_duplicate_hashes(lines.select(array("high").alias("highs")), n_lines).toDF(
            "high"
        )
    )
    maybe_duplicate = build_bloom_filter(duplicate_hashes, ["high"])
    by_digest = lines.filter(maybe_duplicate).groupBy("high", "low")
    merged = by_digest.agg(
        F.min("place").alias("place"),
        count("*").alias("copies"),
        first("bands").alias("bands"),
        # A frequent line is likely the source of its near-duplicates, so give it a low node id to make it the pivot.
        expr("min(node) - shiftleft(bigint(log2(count(*))), 56) AS node"),
    )
    singletons = lines.filter(~maybe_duplicate).withColumn(
        "copies", lit(1).cast("long")
    )
    return materialize(merged).unionByName(singletons.select(*merged.columns))


def _hash_lines(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the position, digest and LSH band keys of every non-blank line."""
    for batch in batches:
        texts = batch["text"].cast(pa.string()).fill_null("")
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            doc_lines = pc.split_pattern(texts[chunk], "\n")
            lines = pc.ascii_trim_whitespace(doc_lines.flatten())
            non_blank = np.flatnonzero(pc.binary_length(lines))
            if not len(non_blank):
                continue
            lines = lines.take(non_blank)
            doc_indices = doc_lines.value_parent_indices().to_numpy()[non_blank]
            digests = b"".join(
                map(xxhash.xxh3_128_digest, lines.cast(pa.binary()).to_pylist())
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            bands = pa.FixedSizeListArray.from_arrays(
                minhash.band_keys(lines).ravel(), minhash.bands
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][chunk].take(doc_indices),
                    "line_no": (
                        non_blank - doc_lines.offsets.to_numpy()[doc_indices]
                    ).astype(np.int32),
                    "high": high,
                    "low": low,
                    "bands": bands.cast(pa.list_(pa.int64())),
                }
            )


@dataclass(frozen=True)
class _JaccardVerifier:
    docs: DataFrame
    nodes: DataFrame
    threshold: float
    minhash: MinHash
    slice_chars: int

    def load(self, nodes: DataFrame) -> DataFrame:
        positions = bloom_filter_join(self.nodes, materialize(nodes), ["node"]).select(
            "node", "place.*"
        )
        requests = materialize(
            positions.groupBy("key").agg(
                collect_list(struct("node", "line_no")).alias("wanted")
            )
        )
        matched_docs = bloom_filter_join(self.docs, requests, ["key"])
        extract_expr = "lines -> transform(wanted, one -> struct(one.node AS node, lines[one.line_no] AS item))"
        lines = matched_docs.selectExpr(
            f"inline(transform(array(split(text, '\\n')), {extract_expr})[0])"
        )
        lines = lines.withColumn("item", btrim("item", lit(" \t\v\f\r"))).distinct()
        return lines.withColumn("weight", length("item") / self.slice_chars)

    def accepts(self, left: Column, right: Column) -> Column:
        width = self.minhash.shingle_chars
        threshold = self.threshold

        def is_similar(left_lines: pa.Array, right_lines: pa.Array) -> pa.Array:
            matches = []
            for chunk in chunk_by_size(
                pc.add(pc.binary_length(left_lines), pc.binary_length(right_lines)),
                PAIR_BYTES,
            ):
                shingles = ShingleSets(
                    pa.concat_arrays([left_lines[chunk], right_lines[chunk]]).cast(
                        pa.string()
                    ),
                    width,
                )
                matches += (shingles.paired_similarities() >= threshold).tolist()
            return pa.array(matches, pa.bool_())

        return arrow_udf(is_similar, "boolean")(left, right)

    def comparer(self) -> Callable:
        width = self.minhash.shingle_chars
        threshold = self.threshold

        def build_matcher(
            lines: Sequence[str],
        ) -> Callable[[int, np.ndarray], np.ndarray]:
            shingles = ShingleSets(pa.array(lines, pa.string()), width)
            return (
                lambda index, candidate_indices: shingles.similarities(
                    index, candidate_indices
                )
                >= threshold
            )

        return build_matcher
