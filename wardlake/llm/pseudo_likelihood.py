"""Score documents by pseudo-log-likelihood: how well each word is predicted from its left and right context.

The model is trained on the whole corpus. The most frequent words each get a dedicated token. Rarer words share tokens
and split the token's probability in proportion to their counts. All out-of-vocabulary words share one token
uniformly. This gives every word a probability while keeping the model size fixed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    exp,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from wardlake.llm import window_network as network
from wardlake.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    chunk_by_size,
    split_words,
    sum_segments,
    make_text_udf,
)
from wardlake.llm.documents import get_shuffle_partitions, with_struct_fields
from wardlake.tasks import small_arrow_batches
from wardlake.workspace import materialize, scratch_scope

SHARED_TOKENS = network.VOCAB_SIZE // 4
UNKNOWN_TOKEN = network.VOCAB_SIZE - 1
LEARNING_RATE = 0.1

# Each lookup builds a hash table of the vocabulary, so use large chunks to amortize the cost.
LOOKUP_BYTES = 4 * CHUNK_BYTES

# Updates are quantized to multiples of this step, so their sum doesn't depend on arrival order. The step is
# coarse enough for updates from trillions of tokens to fit in 64 bits.
_QUANTIZATION_STEP = 2.0**-16
_UPDATES_SCHEMA = "number long, tokens long, update binary"

# An update is almost as large as a part's token data, so each task trains on several parts and emits only their sum.
_PARTS_PER_TASK = 4
_UPDATES_PER_SUM = 8


@dataclass(frozen=True)
class Vocabulary:
    """Known words in descending frequency order. Per-word arrays have an extra entry for out-of-vocabulary words."""

    words: pa.StringArray
    tokens: np.ndarray
    log_shares: np.ndarray
    token_counts: np.ndarray

    def look_up(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vocabulary index of every word, and the offsets that delimit each text's words."""
        words, offsets = split_words(texts)
        return (
            pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy(),
            offsets,
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A vocabulary and the network's parameter vector."""

    vocabulary: Vocabulary
    vector: np.ndarray


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 100_000,
    epochs: int = 1,
    syncs: int = 4,
    part_tokens: int = 1_000_000,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Build a vocabulary and train a masked language model on every word in the corpus for ``epochs`` epochs.

    Documents are hash-partitioned into parts of about ``part_tokens`` words. Each epoch has ``syncs`` steps, in which
    tasks train on their parts from the same parameters and the updates are averaged. The result depends only on the
    documents and arguments, not on the input partitioning. Duplicate rows all contribute to word counts, but are
    deduplicated within each part for training. A corpus with no words produces an untrained model.
    """
    with scratch_scope(docs.sparkSession):
        vocabulary = build_vocabulary(docs, vocabulary_size)
        params = network.init_parameters(vocabulary.token_counts, seed)
        n_parts = math.ceil(vocabulary.token_counts.sum() / syncs / part_tokens)
        n_tasks = _num_training_tasks(docs, n_parts)
        tokens = make_text_udf(
            partial(_encode_texts, vocabulary), "binary", LOOKUP_BYTES
        )("text")
        encoded = materialize(
            docs.select(xxhash64("doc_id", "text").alias("key"), tokens.alias("tokens"))
        )
        for step in range(epochs * syncs):
            step_docs = encoded.filter(pmod("key", syncs) == step % syncs)
            step_docs = step_docs.withColumn(
                "part", pmod(F.hash("key", lit(step)), n_parts)
            )
            step_docs = step_docs.repartitionById(n_tasks, "part").sortWithinPartitions(
                "part", "key"
            )
            train_fn = partial(
                _train_parts, params, LEARNING_RATE / math.sqrt(1 + step), seed + step
            )
            with small_arrow_batches(docs.sparkSession):
                params = params + _mean_update(
                    step_docs.mapInArrow(train_fn, _UPDATES_SCHEMA), n_tasks
                )
        return MaskedLanguageModel(vocabulary, params)


def score_pseudo_likelihood(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Add or replace the ``n_tokens``, ``log_likelihood`` and ``perplexity`` columns.

    ``log_likelihood`` is the sum of each word's natural log probability given its context. Text that is null or
    has no words gets a log-likelihood of 0 and a null perplexity. Document ids are ignored.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        vocabulary = model.vocabulary
        word_ids, offsets = vocabulary.look_up(texts)
        token_log_probs = network.log_probabilities(
            model.vector, *network.pad_sequences(vocabulary.tokens[word_ids], offsets)
        )
        log_likelihoods = sum_segments(
            token_log_probs + vocabulary.log_shares[word_ids], offsets
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), log_likelihoods], ["n_tokens", "log_likelihood"]
        )

    scored = with_struct_fields(
        docs,
        make_text_udf(
            score_texts, "n_tokens long, log_likelihood double", LOOKUP_BYTES
        )("text"),
    )
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def build_vocabulary(docs: DataFrame, size: int) -> Vocabulary:
    """Build a vocabulary of the ``size`` most frequent words in the corpus, breaking ties alphabetically."""
    counts = docs.select(coalesce("text", lit("")).alias("text")).mapInArrow(
        _count_words, "word string, uses long"
    )
    counts = materialize(counts.groupBy("word").agg(F.sum("uses").alias("uses")))
    n_distinct, n_total = counts.agg(
        F.count("*"), coalesce(F.sum("uses"), lit(0))
    ).first()
    top_words = counts.orderBy(desc("uses"), "word").limit(size).toArrow()
    frequencies = top_words["uses"].to_numpy()

    ranks = np.arange(len(frequencies))
    n_dedicated = UNKNOWN_TOKEN - SHARED_TOKENS
    tokens = np.append(
        np.where(
            ranks < n_dedicated,
            ranks,
            n_dedicated + (ranks - n_dedicated) % SHARED_TOKENS,
        ),
        UNKNOWN_TOKEN,
    ).astype(np.int16)
    # Add one occurrence and one distinct word to reserve probability mass for unseen words.
    token_counts = np.bincount(
        tokens,
        np.append(frequencies, n_total - frequencies.sum() + 1),
        network.VOCAB_SIZE,
    )
    shares = np.append(
        frequencies / token_counts[tokens[:-1]], 1 / (n_distinct - len(frequencies) + 1)
    )
    return Vocabulary(
        top_words["word"].combine_chunks(), tokens, np.log(shares), token_counts
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"]
        words = [
            split_words(texts[chunk]).words
            for chunk in chunk_by_size(pc.binary_length(texts), CHUNK_BYTES)
        ]
        yield pa.record_batch(
            pa.chunked_array(words, pa.string()).value_counts().flatten(),
            ["word", "uses"],
        )


def _encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> list[bytes]:
    word_ids, offsets = vocabulary.look_up(texts)
    return [
        tokens.tobytes()
        for tokens in np.split(vocabulary.tokens[word_ids], offsets[1:-1])
    ]


def _num_training_tasks(docs: DataFrame, n_parts: int) -> int:
    """Return a task count that gives each task a few parts, rounded up to avoid idle cores."""
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return min(
        n_parts,
        get_shuffle_partitions(docs),
        n_cores * math.ceil(n_parts / _PARTS_PER_TASK / n_cores),
    )


def _train_parts(
    start: np.ndarray, rate: float, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train on each of a task's parts and yield the sum of the parameter deltas, weighted by token count."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in ("part", "key", "tokens")))
    )
    n_tokens, update = 0, 0
    for _, documents in groupby(rows, itemgetter(0)):
        doc_tokens = [
            np.frombuffer(tokens, np.int16) for (_, _, tokens), _ in groupby(documents)
        ]
        sequence, positions = network.pad_sequences(
            np.concatenate(doc_tokens), sizes_to_offsets(list(map(len, doc_tokens)))
        )
        delta = network.train_epoch(start, sequence, positions, rate, seed) - start
        n_tokens += len(positions)
        update += np.rint(delta / _QUANTIZATION_STEP).astype(np.int64) * len(positions)
    if n_tokens:
        yield _make_update_batch(TaskContext.get().partitionId(), n_tokens, update)


def _make_update_batch(number: int, tokens: int, update: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"number": [number], "tokens": [tokens], "update": [update.tobytes()]}
    )


def _mean_update(updates: DataFrame, count: int) -> np.ndarray | int:
    """Average the updates using tree aggregation, so neither a task nor the driver holds more than a few."""

    def sum_group(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_make_update_batch(table["number"][0].as_py(), *_sum_updates(table))]
        )

    while count > _UPDATES_PER_SUM:
        updates = updates.withColumn("number", expr(f"number DIV {_UPDATES_PER_SUM}"))
        updates = updates.groupBy("number").applyInArrow(sum_group, _UPDATES_SCHEMA)
        count = math.ceil(count / _UPDATES_PER_SUM)
    n_tokens, update = _sum_updates(updates.toArrow())
    return (
        (update * (_QUANTIZATION_STEP / n_tokens)).astype(np.float32) if n_tokens else 0
    )


def _sum_updates(updates: pa.Table) -> tuple[int, np.ndarray]:
    vectors = (
        np.frombuffer(update.as_buffer(), np.int64) for update in updates["update"]
    )
    return sum(updates["tokens"].to_pylist()), sum(vectors)
