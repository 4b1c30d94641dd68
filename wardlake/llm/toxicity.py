"""Classify documents as toxic or ordinary by compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. A short window of words is a *hit* if the
toxic dictionary compresses it better by a calibrated margin. A document's score increases with the maximum hit count
of any passage, so a toxic passage isn't diluted by a long harmless text around it.

Toxic text is mostly ordinary words, so Zstandard's built-in trainer would fill both dictionaries with the same ones.
Instead, each dictionary holds the *stems* (word prefixes) that are far more frequent in its class. The ordinary
dictionary also holds the prefixes of toxic stems that occur in ordinary text, so these yield no compression gain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
)

from wardlake.llm.batches import CHUNK_BYTES, chunk_by_size, split_words, make_text_udf
from wardlake.llm.compression import (
    MIN_STEM_CHARS,
    WORD_END,
    build_dictionary,
    encode_chars,
    compute_window_gains,
)
from wardlake.llm.documents import get_shuffle_partitions
from wardlake.workspace import materialize, scratch_scope

WINDOW_WORDS = 8
PASSAGE_WINDOWS = 32
MARGINS = (2, 3, 4, 5, 6, 8, 12)
NUM_FOLDS = 4
# Upper bound on the logit of a text with no hits, regardless of class balance.
NO_HIT_LOGIT = -1.0

STEM_LENGTHS = range(MIN_STEM_CHARS, 17)
MIN_RATE_RATIO = 20
MAX_STEMS = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class dictionaries, the minimum compression gain in bytes for a hit, and the logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    margin: int = MARGINS[0]
    weights: tuple[float, float, float] = (NO_HIT_LOGIT, 0.0, 0.0)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            gains, offsets = compute_window_gains(
                split_words(texts), WINDOW_WORDS, self.toxic, self.ordinary
            )
            features = _build_features(
                _max_passage_hits(gains >= self.margin, offsets), np.diff(offsets)
            )
            return pa.array(_sigmoid(features @ self.weights))

        return make_text_udf(predict_probabilities, "double", CHUNK_BYTES // 4)(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_class: int = 5000
) -> ToxicityModel:
    """Train and calibrate a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``examples_per_class`` ids per class are sampled by hash. Other labels, null ids and ids without a
    document are ignored, and an id with both labels counts as toxic. Identical texts are deduplicated. The margin
    and weights are fitted on out-of-fold scores. If either class has no examples, the model classifies nothing
    as toxic.
    """
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, labels, examples_per_class)
        )
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel(build_dictionary([]), build_dictionary([]))
        stem_counts = _count_stems(examples)
        fold_models = [
            _train_dictionaries(stem_counts, without=fold) for fold in range(NUM_FOLDS)
        ]
        return replace(
            _train_dictionaries(stem_counts), **_calibrate(examples, fold_models)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, overwriting any existing column of that name.

    The score depends only on the full text. A null or empty text has no hits and gets a low score.
    """
    return docs.withColumn("score", model.score("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score("text") < threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        "doc_id", "toxic"
    )
    toxic, ordinary = (
        labels.filter(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (1, 0)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples = (
        texts.join(broadcast(toxic.union(ordinary)), "doc_id")
        .groupBy("text")
        .agg(expr("max(toxic) toxic"))
    )
    return examples.withColumn("fold", pmod(F.hash("text"), NUM_FOLDS)).repartition(
        get_shuffle_partitions(docs)
    )


def _count_stems(examples: DataFrame) -> dict[str, np.ndarray]:
    """Count the top discriminative stems and their prefixes by fold and class. The empty stem holds the totals.

    A word is counted once per distinct pair of neighbours, so near-duplicate texts don't inflate its frequency.
    """
    count_cols = [f"n{cell}" for cell in range(2 * NUM_FOLDS)]
    occurrences = examples.selectExpr("text", "int(2 * fold + toxic) AS cell")
    occurrences = occurrences.mapInArrow(
        _count_word_occurrences, "word string, context long, cell int"
    )
    occurrences = occurrences.groupBy("word", "context", col("cell") % 2).agg(
        F.min("cell").alias("cell")
    )
    word_counts = occurrences.groupBy("word").agg(
        *(count_if(col("cell") == i).alias(name) for i, name in enumerate(count_cols))
    )
    prefix_lengths = word_counts.selectExpr(
        "*",
        f"explode(sequence(0, least(length(word) + 1, {STEM_LENGTHS[-1]}))) AS chars",
    )
    stems = prefix_lengths.groupBy(expr(f"left(word || '{WORD_END}', chars) AS stem"))
    stems = materialize(stems.agg(*(F.sum(name).alias(name) for name in count_cols)))

    totals = np.reshape(
        (stems.filter("stem = ''").first() or [0] * (len(count_cols) + 1))[1:],
        (NUM_FOLDS, 2),
    )
    rates = [
        expr(" + ".join(count_cols[label::2])) / max(1, int(totals[:, label].sum()))
        for label in (0, 1)
    ]
    # Filter at half the threshold, since a stem may reach the full ratio once a fold is held out.
    discriminative = stems.filter(
        greatest(*rates) >= MIN_RATE_RATIO / 2 * least(*rates)
    )
    top_stems = discriminative.orderBy(greatest(*rates).desc(), "stem").limit(MAX_STEMS)
    prefixes = top_stems.selectExpr(
        "explode(transform(sequence(1, length(stem)), chars -> left(stem, chars))) AS stem"
    )
    matched = stems.join(broadcast(prefixes), "stem", "left_semi").toArrow()
    counts = np.column_stack([matched[name].to_numpy() for name in count_cols]).reshape(
        -1, NUM_FOLDS, 2
    )
    return {"": totals, **dict(zip(matched["stem"].to_pylist(), counts))}


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch["text"]), CHUNK_BYTES):
            words, text_offsets = split_words(batch["text"][chunk])
            codes, word_offsets = encode_chars(words, from_char=1)
            hashes = (codes[word_offsets[1:] - 1] >> 32).astype(np.int64)
            prev_hashes = np.append(0, hashes)
            next_hashes = np.append(hashes, 0)
            prev_hashes[text_offsets] = next_hashes[text_offsets] = 0
            cells = np.repeat(batch["cell"][chunk], np.diff(text_offsets))
            yield pa.record_batch(
                [words, prev_hashes[:-1] << 32 | next_hashes[1:], cells],
                ["word", "context", "cell"],
            )


def _train_dictionaries(
    stem_counts: dict[str, np.ndarray], without: int | None = None
) -> ToxicityModel:
    class_counts = np.stack(list(stem_counts.values()))[
        :, np.arange(NUM_FOLDS) != without
    ].sum(axis=1)
    ordinary_counts = dict(zip(stem_counts, class_counts[:, 0]))
    toxic = _select_discriminative_stems(list(stem_counts), *class_counts.T[::-1])
    ordinary = _select_discriminative_stems(list(stem_counts), *class_counts.T)
    for stem in toxic:
        prefixes = (stem[:length] for length in reversed(range(len(stem))))
        ordinary.add(next(filter(ordinary_counts.get, prefixes), ""))
    return ToxicityModel(build_dictionary(toxic), build_dictionary(ordinary))


def _select_discriminative_stems(
    stems: list[str], target_counts: np.ndarray, other_counts: np.ndarray
) -> set[str]:
    """Select a prefix-free set of stems that are significantly overrepresented in the target class.

    The first entry of ``stems`` must be the empty stem, whose counts are the class totals.
    """
    if not (target_counts[0] and other_counts[0]):
        return set()
    prior = target_counts[0] / (target_counts[0] + other_counts[0])
    combined_counts = np.maximum(target_counts + other_counts, 1)
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (combined_counts * p))
        for n, p in ((target_counts, prior), (other_counts, 1 - prior))
    )
    is_discriminative = (
        target_counts / target_counts[0]
        >= MIN_RATE_RATIO * other_counts / other_counts[0]
    ) & (log_likelihood_ratio >= math.log(target_counts[0]))
    selected, selected_prefixes = set(), set()
    for index in sorted(
        np.flatnonzero(is_discriminative),
        key=lambda i: (-log_likelihood_ratio[i], -len(stems[i]), stems[i]),
    ):
        stem = stems[index]
        prefixes = {stem[:length] for length in range(len(stem))}
        if (
            len(stem) in STEM_LENGTHS
            and stem not in selected_prefixes
            and selected.isdisjoint(prefixes)
        ):
            selected.add(stem)
            selected_prefixes |= prefixes
    return selected


def _calibrate(examples: DataFrame, fold_models: list[ToxicityModel]) -> dict:
    """Return the margin and weights that maximise the likelihood of the training labels."""
    schema = "toxic int, windows long, " + ", ".join(
        f"peak_{margin} long" for margin in MARGINS
    )
    stats = examples.mapInArrow(
        partial(_compute_out_of_fold_stats, fold_models), schema
    ).toArrow()
    stats = stats.sort_by([(name, "ascending") for name in stats.column_names])
    labels, window_counts, *max_hits = (column.to_numpy() for column in stats.columns)
    fits = [
        (*_fit_logistic(_build_features(hits, window_counts), labels), margin)
        for hits, margin in zip(max_hits, MARGINS)
    ]
    _, (intercept, *coefficients), margin = min(fits)
    return {"margin": margin, "weights": (min(intercept, NO_HIT_LOGIT), *coefficients)}


def _compute_out_of_fold_stats(
    fold_models: list[ToxicityModel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[chunk]
        for batch in batches
        for chunk in chunk_by_size(pc.binary_length(batch["text"]), CHUNK_BYTES)
    )
    for sub_batch in sub_batches:
        for fold, model in enumerate(fold_models):
            held_out = sub_batch.filter(pc.equal(sub_batch["fold"], fold))
            gains, offsets = compute_window_gains(
                split_words(held_out["text"]), WINDOW_WORDS, model.toxic, model.ordinary
            )
            max_hits = {
                f"peak_{margin}": _max_passage_hits(gains >= margin, offsets)
                for margin in MARGINS
            }
            yield pa.record_batch(
                {
                    "toxic": held_out["toxic"].cast(pa.int32()),
                    "windows": np.diff(offsets),
                    **max_hits,
                }
            )


def _max_passage_hits(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's maximum hit count over any ``PASSAGE_WINDOWS`` consecutive windows."""
    hit_positions = np.flatnonzero(hits)
    max_hits = np.zeros(len(offsets) - 1, np.int64)
    text_indices = np.searchsorted(offsets, hit_positions, "right") - 1
    passage_ends = np.minimum(
        hit_positions + PASSAGE_WINDOWS, offsets[text_indices + 1]
    )
    np.maximum.at(
        max_hits,
        text_indices,
        np.searchsorted(hit_positions, passage_ends) - np.arange(len(hit_positions)),
    )
    return max_hits


def _build_features(max_hits: np.ndarray, window_counts: np.ndarray) -> np.ndarray:
    """Build intercept, hit count and length features. Length controls for chance hits in longer texts."""
    return np.column_stack(
        [
            np.ones(len(max_hits)),
            np.log1p(max_hits),
            np.log1p(window_counts) * (max_hits > 0),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
) -> tuple[float, tuple]:
    """Fit Platt scaling and return the loss and weights. The L2 penalty keeps weights finite for separable classes."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * weights
        )
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum(), tuple(
        weights.tolist()
    )
