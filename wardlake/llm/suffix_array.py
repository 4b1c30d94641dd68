"""A suffix array over token ids, with batched phrase search."""

from collections.abc import Iterator

import numpy as np

# Sentinel that terminates every text. Matches never cross it.
END_TOKEN = 0


def append_end_tokens(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``END_TOKEN`` to each text and return the new tokens and offsets. Input tokens must be positive."""
    return np.insert(tokens, offsets[1:], END_TOKEN), offsets + np.arange(len(offsets))


class SuffixArray:
    """Positions in ``tokens``, sorted by suffix up to the end of each text. ``tokens`` must end with ``END_TOKEN``."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.positions = _sort_suffixes(tokens)

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Match every suffix of ``queries``, which must end with ``END_TOKEN``, extending by one token per step.

        Yields the match length, the start offsets of the suffixes that match to that length, and the lower and
        upper bounds of each one's matches in ``positions``.
        """
        starts, length = np.arange(len(queries)), 0
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.tokens))
        while len(starts):
            next_tokens = queries[starts + length]
            low = self._first_at_least(next_tokens, length, low, high)
            high = self._first_at_least(next_tokens + 1, length, low, high)
            matched = (low < high) & (next_tokens != END_TOKEN)
            starts = starts[matched]
            low = low[matched]
            high = high[matched]
            length = length + 1
            yield length, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for each target token's lower bound in a range of suffixes sharing a ``depth``-token prefix."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_less = self.tokens[self.positions[middle] + depth] < targets[active]
            low[active[is_less]] = middle[is_less] + 1
            high[active[~is_less]] = middle[~is_less]
        return low


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, starting with as many tokens as fit in a sort key and re-sorting only ties."""
    size = len(tokens)
    bits_per_token = max(1, int(tokens.max(initial=0)).bit_length())
    prefix_length = min(4, 63 // bits_per_token)
    keys = np.zeros(size, np.int64)
    for offset in range(min(prefix_length, size)):
        keys <<= bits_per_token
        keys[: size - offset] |= tokens[offset:]

    ends = np.flatnonzero(tokens == END_TOKEN).astype(np.int32)
    text_ends = np.repeat(ends, np.diff(ends, prepend=-1))
    positions = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    tied = positions.copy()
    while len(tied):
        order = np.argsort(keys)
        positions[tied] = suffixes = positions[tied][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(np.where(is_group_start[:-1], tied, 0))
        # Suffixes that are equal up to the end of their texts can be left in any order.
        unresolved = ~(is_group_start[:-1] & is_group_start[1:])
        tied = tied[unresolved]
        suffixes = suffixes[unresolved]
        unresolved = suffixes + prefix_length <= text_ends[suffixes]
        tied = tied[unresolved]
        suffixes = suffixes[unresolved]
        keys = ranks[suffixes].astype(np.int64) * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return positions
