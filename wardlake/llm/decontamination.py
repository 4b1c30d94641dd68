"""Detect benchmark text in a training corpus with suffix arrays, and drop contaminated documents.

Each task splits its documents into shards of bounded size, builds a word-level suffix array per shard, and queries
it with every suffix of every benchmark item. The corpus is never shuffled, and frequent passages need no cutoff.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from wardlake.llm.batches import concat_ranges, split_words, make_text_udf
from wardlake.llm.documents import unique_column_name, with_struct_fields
from wardlake.llm.suffix_array import END_TOKEN, SuffixArray, append_end_tokens
from wardlake.operators.running import total, with_running_aggregates
from wardlake.workspace import materialize

SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_SEARCH_RESULT_SCHEMA = "n_words long, item_ids array<string>, matches array<struct<start: long, words: long>>"

# Count the words covered by the sorted matches, without double-counting overlaps.
_COVERED_WORDS_SQL = """aggregate(
    matches,
    struct(0L AS covered, 0L AS end),
    (seen, match) -> struct(
        seen.covered + greatest(0L, match.start + match.words - greatest(seen.end, match.start)) AS covered,
        greatest(seen.end, match.start + match.words) AS end
    )
).covered"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: float = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate every row of ``docs`` with its verbatim overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A match is at least ``window``
    consecutive words of an item, or the whole of a shorter item. The following columns are added or replaced:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by matches;
    - ``matches``: 0-based word offset and length of each maximal match; ``longest_match``: the maximum length, or 0;
    - ``item_ids``: the sorted, distinct ids of the matched items, as strings;
    - ``contaminated``: whether ``n_hit`` is nonzero and at least ``max_percent`` percent of ``n_words``.

    Texts and items that are null or have no words never match. An item with a null id counts toward ``n_hit`` but
    is omitted from ``item_ids``. Duplicate documents get identical results. The benchmark is broadcast in blocks of
    ``block_bytes``, with one pass over the corpus per block.
    """
    previous_col = unique_column_name(docs, "earlier")
    for block_idx, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        search_result = make_text_udf(
            partial(_search_shard, block, window), _SEARCH_RESULT_SCHEMA, shard_bytes
        )("text")
        if block_idx == 0:
            docs = with_struct_fields(docs, search_result)
        else:
            docs = with_struct_fields(
                materialize(docs).withColumn(
                    previous_col, struct("item_ids", "matches")
                ),
                search_result,
            )
            merged_cols = {
                name: array_union(name, f"{previous_col}.{name}")
                for name in ("item_ids", "matches")
            }
            is_contained = "exists(matches, o -> o != m AND o.start <= m.start AND o.start + o.words >= m.start + m.words)"
            docs = docs.withColumns(merged_cols).withColumn(
                "matches", expr(f"filter(matches, m -> NOT {is_contained})")
            )
    docs = docs.drop(previous_col).withColumns(
        {name: sort_array(name) for name in ("item_ids", "matches")}
    )
    longest_match = coalesce(array_max("matches.words"), lit(0))
    docs = docs.withColumns(
        {"n_hit": expr(_COVERED_WORDS_SQL), "longest_match": longest_match}
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return docs.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= max_percent * n_words)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated_df.filter("NOT contaminated").select("row.*")


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Broadcast the items as one or more Arrow tables, each exceeding ``block_bytes`` by at most one item."""
    items = benchmark.filter("text != ''").select(col("item_id").cast("string"), "text")
    item_bytes = octet_length(concat_ws("", "item_id", "text"))
    num_blocks = (items.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    blocks = [items]
    if num_blocks > 1:
        offsets_df = materialize(
            with_running_aggregates(items, [], ["text"], end=total(item_bytes))
        )
        blocks = [
            offsets_df.filter(floor((col("end") - item_bytes) / block_bytes) == i)
            for i in range(num_blocks)
        ]
    for block in blocks:
        yield benchmark.sparkSession.sparkContext.broadcast(block.toArrow())


def _search_shard(
    block: Broadcast, window: int, texts: pa.StringArray
) -> pa.StructArray:
    """Build a suffix array over the texts and find all matches against a block of benchmark items."""
    words, word_offsets = split_words(texts)
    words = words.dictionary_encode()
    tokens, token_offsets = append_end_tokens(
        words.indices.to_numpy() + 1, word_offsets
    )
    index = SuffixArray(tokens)

    item_words, item_offsets = split_words(
        block.value["text"].combine_chunks().cast(pa.string())
    )
    min_lengths = np.minimum(window, np.diff(item_offsets))
    # A word missing from the shard's vocabulary terminates a match, just like the end of an item.
    item_tokens = pc.add(pc.index_in(item_words, words.dictionary), 1).fill_null(
        END_TOKEN
    )
    queries, item_offsets = append_end_tokens(item_tokens.to_numpy(), item_offsets)
    position_to_item = np.repeat(np.arange(len(min_lengths)), np.diff(item_offsets))

    match_lengths = np.zeros(len(tokens), np.int32)
    text_item_pairs = [np.empty((2, 0), np.int64)]
    for length, starts, low, high in index.search(queries):
        items = position_to_item[starts]
        meets_min = length >= min_lengths[items]
        equals_min = length == min_lengths[items]
        range_starts, unique_idx = np.unique(low[meets_min], return_index=True)
        match_lengths[
            index.positions[concat_ranges(range_starts, high[meets_min][unique_idx])]
        ] = length
        if equals_min.any():
            items, low, high = np.unique(
                np.stack([items, low, high])[:, equals_min], axis=1
            )
            text_indices = (
                np.searchsorted(
                    token_offsets, index.positions[concat_ranges(low, high)], "right"
                )
                - 1
            )
            text_item_pairs.append(
                np.stack([text_indices, np.repeat(items, high - low)])
            )

    item_ids = _group_ids_by_text(
        np.concatenate(text_item_pairs, axis=1), block.value["item_id"], len(texts)
    )
    fields = [
        pa.array(np.diff(word_offsets)),
        item_ids,
        _find_maximal_matches(match_lengths, token_offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "item_ids", "matches"])


def _group_ids_by_text(
    text_item_pairs: np.ndarray, item_ids: pa.ChunkedArray, num_texts: int
) -> pa.ListArray:
    pairs = pa.table(
        {"text": text_item_pairs[0], "id": item_ids.take(text_item_pairs[1])}
    ).drop_null()
    pairs = (
        pairs.group_by(["text", "id"], use_threads=False).aggregate([]).sort_by("text")
    )
    offsets = np.searchsorted(pairs["text"].to_numpy(), np.arange(num_texts + 1))
    return pa.ListArray.from_arrays(offsets, pairs["id"].combine_chunks())


def _find_maximal_matches(
    match_lengths: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Given the longest match at each position, return each text's matches that no other match contains."""
    starts = np.flatnonzero(match_lengths)
    starts = starts[
        np.diff(np.maximum.accumulate(starts + match_lengths[starts]), prepend=0) > 0
    ]
    relative_starts = starts - offsets[np.searchsorted(offsets, starts, "right") - 1]
    matches = pa.StructArray.from_arrays(
        [relative_starts, match_lengths[starts]], ["start", "words"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), matches)
