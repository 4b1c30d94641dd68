"""SentencePiece encoding, using a lookup table of the corpus's distinct words, and decoding.

If no piece in the model crosses a word boundary, a text's token ids are the concatenated ids of its words (including
their whitespace markers). The expensive segmentation therefore only needs to run once per distinct word:

1. Each task splits a block of documents into its distinct words and a *layout* that records each word's positions.
   The layout is written to shared storage and is never shuffled.
2. The words are hash-partitioned, so identical words are colocated and segmented once.
3. The token ids are shuffled back to their blocks and reassembled into documents using the layouts.

Words are deduplicated within each block, so frequent words don't cause skew. All data sent from one block to one task
is packed into a single compressed row.
"""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from sentencepiece import SentencePieceProcessor

from wardlake.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    chunk_by_size,
    get_bytes_and_offsets,
)
from wardlake.llm.documents import get_shuffle_partitions
from wardlake.sources.store import ObjectStore
from wardlake.workspace import materialize, new_scratch_dir

WORD_BOUNDARY_MARKER = "▁"
BLOCK_BYTES = 32 << 20

# Approximate number of requested words that a task serves from one lookup table.
MAX_TABLE_WORDS = 2_000_000
ITEMS_PER_BATCH = 100_000

# Appending this to a serialized model protobuf disables normalization: no character map (field 2), no dummy
# prefix (field 3) and no whitespace collapsing (field 4).
_IDENTITY_NORMALIZER_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_MESSAGE_SCHEMA = "block long, bucket int, payload binary"
# Sentinel bucket for the message that holds the storage key of a block's layout.
_LAYOUT_BUCKET = -1
_LAYOUTS = "layouts"


def load_model(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast:
    """Broadcast a model file to the executors. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(
    docs: DataFrame,
    model: Broadcast,
    add_bos: bool = True,
    add_eos: bool = True,
    packed: bool = False,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, identical to encoding each text directly with the model.

    The ids are an array or, if ``packed``, a binary value of little-endian 32-bit integers (the token file format).
    ``round_trip`` adds a ``decoded`` text column, which is cheaper than calling ``decode`` separately.

    Null or empty text produces only the BOS and EOS ids. Null and duplicate document ids are passed through.
    Raises ``ValueError`` if the model has a piece that crosses a word boundary.
    """
    processor = SentencePieceProcessor(model_proto=model.value)
    vocabulary = processor.id_to_piece(list(range(processor.vocab_size())))
    if invalid_piece := next(
        filter(
            re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}").search,
            vocabulary,
        ),
        None,
    ):
        raise ValueError(f"the piece {invalid_piece!r} crosses a white-space marker")
    bos_ids = [processor.bos_id()] * add_bos
    eos_ids = [processor.eos_id()] * add_eos
    if -1 in bos_ids + eos_ids:
        raise ValueError("the model has no begin or end id")

    n_tasks = get_shuffle_partitions(docs)
    store = ObjectStore.at(new_scratch_dir(docs.sparkSession, "blocks"))
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    blocks = materialize(
        texts.mapInArrow(
            partial(_split_into_blocks, model, store, n_tasks, block_bytes),
            _MESSAGE_SCHEMA,
        )
    )
    requests = blocks.filter(col("bucket") != _LAYOUT_BUCKET).repartitionById(
        n_tasks, "bucket"
    )
    responses = requests.mapInArrow(partial(_segment_words, model), _MESSAGE_SCHEMA)
    messages = blocks.filter(col("bucket") == _LAYOUT_BUCKET).unionByName(responses)
    messages = messages.repartition(n_tasks, "block").sortWithinPartitions(
        "block", "bucket"
    )

    def build_output_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = None
        for doc_ids, ids in _assemble_token_ids(store, bos_ids, eos_ids, batches):
            columns = {"doc_id": doc_ids, "ids": _ids_to_binary(ids) if packed else ids}
            if round_trip:
                decoder = decoder or SentencePieceProcessor(model_proto=model.value)
                columns["decoded"] = _decode_ids(decoder, ids)
            yield pa.record_batch(columns)

    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}{', decoded string' if round_trip else ''}"
    return messages.mapInArrow(build_output_batches, schema)


def decode(ids: Column | str, model: Broadcast) -> Column:
    """Decode a column of token id arrays to text. A null array decodes to an empty string."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_ids(SentencePieceProcessor(model_proto=model.value), id_lists)

    return arrow_udf(decode_batch, "string")(ids)


def _decode_ids(
    processor: SentencePieceProcessor, id_lists: pa.ListArray
) -> pa.StringArray:
    # SentencePiece requires Python ints. Looking them up in a table is faster than allocating one per token.
    ids = np.arange(processor.vocab_size()).astype(object)
    rows = (
        ids[row.values.to_numpy()].tolist() if row.is_valid else [] for row in id_lists
    )
    return pa.array([processor.decode(row) for row in rows], pa.string())


def _ids_to_binary(id_lists: pa.ListArray) -> pa.BinaryArray:
    offsets = id_lists.offsets.to_numpy() * 4
    ids = id_lists.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _split_into_blocks(
    model: Broadcast,
    shelf: ObjectStore,
    buckets: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Store the layout of each block of documents, and yield its key plus one request per non-empty bucket."""
    processor = SentencePieceProcessor(model_proto=model.value)
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_size(pc.binary_length(batch["text"]), CHUNK_BYTES)
    )
    pretokenized = (
        (
            chunk["doc_id"].to_pylist(),
            *_pretokenize(processor, chunk["text"]),
            chunk.nbytes,
        )
        for chunk in chunks
    )
    for block_index, block in enumerate(
        _batch_by_size(pretokenized, itemgetter(3), block_bytes)
    ):
        doc_ids, words, counts, _ = zip(*block)
        words = pa.chunked_array(words).unify_dictionaries().combine_chunks()
        word_buckets = _assign_buckets(words.dictionary, buckets)
        layout = _pack(
            doc_ids=pa.chunked_array(doc_ids, pa.int64()).combine_chunks(),
            counts=pa.array(np.concatenate(counts)),
            slots=_to_byte_planes(_encode_first_occurrences(words.indices.to_numpy())),
            homes=_to_byte_planes(word_buckets),
        )
        by_bucket = words.dictionary.take(np.argsort(word_buckets, kind="stable"))
        bucket_ids, sizes = np.unique(word_buckets, return_counts=True)
        requests = [
            _pack_strings(by_bucket[start : start + size])
            for start, size in zip(sizes_to_offsets(sizes), sizes)
        ]
        partition_id = TaskContext.get().partitionId()
        key = shelf.add(_LAYOUTS, str(partition_id % buckets), [layout])
        yield _make_message_batch(
            [partition_id << 32 | block_index] * (len(bucket_ids) + 1),
            [_LAYOUT_BUCKET, *bucket_ids],
            [key.encode(), *requests],
        )


def _pretokenize(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalize the texts and split before each run of markers. Return the words and the word count per text."""
    data, text_offsets = get_bytes_and_offsets(
        pa.array([processor.normalize(text) for text in texts.to_pylist()], pa.string())
    )
    byte0, byte1, byte2 = WORD_BOUNDARY_MARKER.encode()
    markers = np.flatnonzero(
        (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = is_boundary[
        markers[np.diff(markers, prepend=-4) != 3]
    ] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def _assign_buckets(words: pa.BinaryArray, buckets: int) -> np.ndarray:
    word_iter = (
        word
        for start in range(0, len(words), ITEMS_PER_BATCH)
        for word in words[start:][:ITEMS_PER_BATCH].to_pylist()
    )
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, word_iter), np.uint32, len(words))
        % buckets
    ).astype(np.int32)


def _segment_words(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Segment a bucket's distinct words into a lookup table, and yield the token ids for each request."""
    requests = (
        (block, bucket, _unpack_strings(payload))
        for block, bucket, payload in _iter_rows(batches)
    )
    for request_batch in _batch_by_size(
        requests, lambda request: len(request[2]), MAX_TABLE_WORDS
    ):
        segmenter = SentencePieceProcessor(
            model_proto=model.value + _IDENTITY_NORMALIZER_PROTO
        )
        blocks, buckets, words = zip(*request_batch)
        encoded_requests = pa.chunked_array(words).dictionary_encode().chunks
        distinct = encoded_requests[-1].dictionary.cast(pa.string())
        chunks = (
            distinct[start:][:ITEMS_PER_BATCH].to_pylist()
            for start in range(0, len(distinct), ITEMS_PER_BATCH)
        )
        lookup = pa.concat_arrays(
            [
                pa.array(segmenter.encode(c, num_threads=1), pa.list_(pa.int32()))
                for c in chunks
            ]
        )
        ids_per_request = (lookup.take(request.indices) for request in encoded_requests)
        responses = [
            _pack(
                sizes=_to_byte_planes(ids.value_lengths()),
                ids=_to_byte_planes(ids.flatten()),
            )
            for ids in ids_per_request
        ]
        yield _make_message_batch(blocks, buckets, responses)


def _assemble_token_ids(
    shelf: ObjectStore,
    bos_ids: list[int],
    eos_ids: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, pa.ListArray]]:
    """Reassemble per-word token ids using each block's layout, and yield document ids and token ids in chunks."""
    for _, messages in groupby(_iter_rows(batches), itemgetter(0)):
        key, *payloads = (payload for _, _, payload in messages)
        layout, responses = _unpack(
            b"".join(shelf.chunks(_LAYOUTS, key.decode()))
        ), list(map(_unpack, payloads))
        # The BOS and EOS ids are the last two entries in the block's lookup table.
        sizes = np.concatenate(
            [
                *(_from_byte_planes(r["sizes"]) for r in responses),
                [len(bos_ids), len(eos_ids)],
            ]
        )
        ids = np.concatenate(
            [
                *(_from_byte_planes(r["ids"]) for r in responses),
                np.array(bos_ids + eos_ids, np.int32),
            ]
        )
        lookup = pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids)
        word_to_entry = np.argsort(
            np.argsort(_from_byte_planes(layout["homes"]), kind="stable")
        )
        word_ids = _decode_first_occurrences(_from_byte_planes(layout["slots"]))
        counts = layout["counts"].to_numpy()
        starts = sizes_to_offsets(counts)
        for chunk in chunk_by_size(counts + 2, ITEMS_PER_BATCH):
            bounds = sizes_to_offsets(counts[chunk])
            bos_eos_entries = np.tile(
                [len(lookup) - 2, len(lookup) - 1], len(bounds) - 1
            )
            entries = np.insert(
                word_to_entry[word_ids[starts[chunk.start] : starts[chunk.stop]]],
                np.repeat(bounds, 2)[1:-1],
                bos_eos_entries,
            )
            token_ids = lookup.take(entries)
            offsets = token_ids.offsets.take(sizes_to_offsets(counts[chunk] + 2))
            yield layout["doc_ids"][chunk], pa.ListArray.from_arrays(
                offsets, token_ids.values
            )


def _batch_by_size(items: Iterable, size_fn: Callable, limit: int) -> Iterator[list]:
    """Group items into batches, yielding each batch as soon as its total size reaches ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def _make_message_batch(
    blocks: Iterable[int], buckets: Iterable[int], payloads: list[bytes]
) -> pa.RecordBatch:
    columns = [
        pa.array(blocks, pa.int64()),
        pa.array(buckets, pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "bucket", "payload"])


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )


def _pack(**arrays: pa.Array) -> bytes:
    """Serialize named arrays, which may differ in length, into one zstd-compressed Arrow IPC payload."""
    row = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema) as writer:
        writer.write_batch(row)
    return zstandard.compress(sink.getvalue(), 1)


def _unpack(payload: bytes) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(zstandard.decompress(payload)).read_next_batch()
    return {name: row[name].values for name in row.schema.names}


def _pack_strings(words: pa.BinaryArray) -> bytes:
    data, offsets = get_bytes_and_offsets(words)
    return _pack(sizes=_to_byte_planes(np.diff(offsets)), data=pa.array(data))


def _unpack_strings(payload: bytes) -> pa.BinaryArray:
    arrays = _unpack(payload)
    offsets = sizes_to_offsets(_from_byte_planes(arrays["sizes"])).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(arrays["data"].to_numpy())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _to_byte_planes(values: np.ndarray | pa.Array) -> pa.Array:
    """Split 32-bit integers into byte planes (all first bytes, then all second bytes, etc.) to improve compression."""
    return pa.array(
        np.ascontiguousarray(values, np.int32).view(np.uint8).reshape(-1, 4).T.ravel()
    )


def _from_byte_planes(planes: pa.Array) -> np.ndarray:
    return planes.to_numpy().reshape(4, -1).T.ravel().view(np.int32)


def _encode_first_occurrences(word_ids: np.ndarray) -> np.ndarray:
    """Encode first occurrences as 0 and repeats as id + 1. Lossless because ids are assigned in first-seen order."""
    return np.where(
        np.diff(np.maximum.accumulate(word_ids), prepend=np.int32(-1)) > 0,
        0,
        word_ids + 1,
    )


def _decode_first_occurrences(encoded: np.ndarray) -> np.ndarray:
    word_ids = encoded - 1
    first_positions = np.flatnonzero(encoded == 0)
    word_ids[first_positions] = np.arange(len(first_positions))
    return word_ids
