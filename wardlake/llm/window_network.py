"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is factored into a class and
an index within that class (``place``), so a prediction costs two small softmaxes instead of one over the vocabulary.
"""

from typing import NamedTuple

import numpy as np

NUM_CLASSES = PER_CLASS = 64
VOCAB_SIZE = NUM_CLASSES * PER_CLASS
# Pads the start and end of each text.
PAD_TOKEN = VOCAB_SIZE

CONTEXT_RADIUS = 2
CONTEXT_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)
EMBEDDING, HIDDEN = 12, 32
BATCH_SIZE = 2048


class Weights(NamedTuple):
    """The network's parameters, as views of one flat vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    places: np.ndarray
    place_bias: np.ndarray


_SHAPES = Weights(
    embeddings=(VOCAB_SIZE + 1, EMBEDDING),
    hidden=(len(CONTEXT_OFFSETS) * EMBEDDING, HIDDEN),
    hidden_bias=(HIDDEN,),
    classes=(HIDDEN, NUM_CLASSES),
    class_bias=(NUM_CLASSES,),
    places=(NUM_CLASSES, HIDDEN, PER_CLASS),
    place_bias=(NUM_CLASSES, PER_CLASS),
)
_END_OFFSETS = np.cumsum([np.prod(shape) for shape in _SHAPES])


def unflatten(params: np.ndarray) -> Weights:
    """Split a flat parameter vector into named, reshaped views."""
    return Weights(
        *(
            part.reshape(shape)
            for part, shape in zip(np.split(params, _END_OFFSETS[:-1]), _SHAPES)
        )
    )


def init_parameters(token_counts: np.ndarray, seed: int) -> np.ndarray:
    """Return initial parameters that predict the unigram distribution."""
    rng = np.random.default_rng(seed)
    params = np.zeros(_END_OFFSETS[-1], np.float32)
    weights = unflatten(params)
    counts = token_counts.reshape(NUM_CLASSES, PER_CLASS) + 0.01
    weights.embeddings[:] = rng.normal(0, 0.1, weights.embeddings.shape)
    weights.hidden[:] = rng.normal(0, len(weights.hidden) ** -0.5, weights.hidden.shape)
    weights.class_bias[:] = np.log(counts.sum(axis=1) / counts.sum())
    weights.place_bias[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return params


def pad_sequences(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``PAD_TOKEN`` around each text and return the padded sequence and the non-padding positions."""
    sequence = np.insert(
        tokens.astype(np.int16), np.repeat(offsets, CONTEXT_RADIUS), PAD_TOKEN
    )
    return sequence, np.flatnonzero(sequence != PAD_TOKEN)


def log_probabilities(
    params: np.ndarray, sequence: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the log-probability of the token at each position, given its context."""
    weights = unflatten(params)
    result = np.empty(len(sequence), np.float32)
    for start in range(0, len(positions), BATCH_SIZE):
        batch = _ForwardPass(weights, sequence, positions[start : start + BATCH_SIZE])
        result[batch.positions] = batch.log_probabilities()
    return result[positions]


def train_epoch(
    params: np.ndarray,
    sequence: np.ndarray,
    positions: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Run one Adagrad epoch over the positions in random order and return the updated parameters."""
    params, gradient, grad_sq_sum = (
        params.copy(),
        np.empty_like(params),
        np.ones_like(params),
    )
    weights = unflatten(params)
    grads = unflatten(gradient)
    positions = np.random.default_rng(seed).permutation(positions)
    for start in range(0, len(positions), BATCH_SIZE):
        gradient.fill(0)
        _ForwardPass(
            weights, sequence, positions[start : start + BATCH_SIZE]
        ).write_gradient(grads)
        grad_sq_sum += gradient * gradient
        params -= learning_rate * gradient / np.sqrt(grad_sq_sum)
    return params


class _ForwardPass:
    """Forward pass over a batch of positions, sorted so that each class's targets are contiguous."""

    def __init__(
        self, weights: Weights, sequence: np.ndarray, positions: np.ndarray
    ) -> None:
        self.weights = weights
        self.positions = positions[np.argsort(sequence[positions], kind="stable")]
        class_ids, place_ids = np.divmod(sequence[self.positions], PER_CLASS)
        rows = np.arange(len(positions))
        class_offsets = np.searchsorted(class_ids, np.arange(NUM_CLASSES + 1)).tolist()
        self.true_class = (rows, class_ids)
        self.true_place = (rows, place_ids)
        self.runs = [
            (class_id, slice(*bounds))
            for class_id, bounds in enumerate(zip(class_offsets, class_offsets[1:]))
            if bounds[0] < bounds[1]
        ]

        self.context = sequence[self.positions[:, None] + CONTEXT_OFFSETS].astype(
            np.intp
        )
        self.inputs = weights.embeddings.take(self.context, axis=0).reshape(
            len(positions), -1
        )
        self.hidden = np.tanh(self.inputs @ weights.hidden + weights.hidden_bias)
        place_logits = np.empty((len(positions), PER_CLASS), np.float32)
        for class_id, run in self.runs:
            np.dot(self.hidden[run], weights.places[class_id], out=place_logits[run])
        self.class_chances = _softmax(self.hidden @ weights.classes, weights.class_bias)
        self.place_chances = _softmax(
            place_logits, weights.place_bias.take(class_ids, axis=0)
        )

    def log_probabilities(self) -> np.ndarray:
        return np.log(self.class_chances[self.true_class]) + np.log(
            self.place_chances[self.true_place]
        )

    def write_gradient(self, grads: Weights) -> None:
        """Backpropagate the summed negative log-likelihood into ``grads``, which must be zeroed first."""
        class_errors = self.class_chances
        place_errors = self.place_chances
        class_errors[self.true_class] -= 1
        place_errors[self.true_place] -= 1
        ones = np.ones(len(self.hidden), np.float32)
        hidden_errors = np.empty_like(self.hidden)
        for class_id, run in self.runs:
            errors = place_errors[run]
            np.dot(self.hidden[run].T, errors, out=grads.places[class_id])
            np.dot(ones[run], errors, out=grads.place_bias[class_id])
            np.dot(errors, self.weights.places[class_id].T, out=hidden_errors[run])
        grads.classes[:], grads.class_bias[:] = (
            self.hidden.T @ class_errors,
            ones @ class_errors,
        )

        hidden_errors += class_errors @ self.weights.classes.T
        hidden_errors *= 1 - self.hidden * self.hidden
        grads.hidden[:], grads.hidden_bias[:] = (
            self.inputs.T @ hidden_errors,
            ones @ hidden_errors,
        )
        flat_indices = self.context.reshape(-1, 1) * EMBEDDING + np.arange(EMBEDDING)
        np.add.at(
            grads.embeddings.ravel(),
            flat_indices.ravel(),
            (hidden_errors @ self.weights.hidden.T).ravel(),
        )


def _softmax(logits: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Add the bias and apply softmax in place. Biases are log-probabilities, so clipping can replace max subtraction."""
    logits += bias
    np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
    logits /= (logits @ np.ones(logits.shape[1], np.float32))[:, None]
    return logits
