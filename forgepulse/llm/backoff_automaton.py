"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history of fewer than ``order`` tokens. Each n-gram seen in training is an arc from its
history, weighted by its smoothed probability. A token with no matching arc follows the state's failure
arc, which drops the oldest token from the history and applies the backoff weight.

Tokens are small integers. A token stream starts with ``END_TOKEN``, which also terminates each text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from forgepulse.llm.words import extend_hashes

END_TOKEN = 0
PSEUDOCOUNT = 0.1

_EMPTY_NGRAM = 0
_LANE_TOKENS = 128


class Ngrams:
    """Index of a stream's distinct n-grams, with IDs ordered by length: 0 is empty and 1 + t is token t.

    ``history`` maps each n-gram to the one without its ``last`` token, and ``suffix`` to the one without
    its first. An n-gram may start or end with ``END_TOKEN``, but never crosses a text boundary.
    """

    def __init__(self, stream: np.ndarray, order: int) -> None:
        self.order = order
        self.tokens = int(stream.max()) + 1
        self.history = self.suffix = np.zeros(self.tokens + 1, np.int32)
        self.last = np.arange(-1, self.tokens, dtype=np.int32)
        self.levels = [slice(0, 1), slice(1, self.tokens + 1)]
        # ID of the current-order n-gram ending at each position, or the empty n-gram if there is none.
        self._ending = stream.astype(np.int64) + 1
        for length in range(2, order + 1):
            self._add_level(stream, length)

    def _add_level(self, stream: np.ndarray, length: int) -> None:
        is_extendable = (self._ending[:-1] != _EMPTY_NGRAM) & (
            (stream[:-1] != END_TOKEN) | (length == 2)
        )
        ends = np.flatnonzero(is_extendable) + 1
        keys, inverse = np.unique(
            self._ending[ends - 1] * self.tokens + stream[ends], return_inverse=True
        )
        suffix = np.empty(len(keys), np.int32)
        suffix[inverse] = self._ending[ends]
        first_id = len(self.last)
        self.levels.append(slice(first_id, first_id + len(keys)))
        self.history = np.append(self.history, (keys // self.tokens).astype(np.int32))
        self.last = np.append(self.last, (keys % self.tokens).astype(np.int32))
        self.suffix = np.append(self.suffix, suffix)
        self._ending = np.zeros_like(self._ending)
        self._ending[ends] = first_id + inverse

    def hashes(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return a hash for each n-gram that is stable across streams."""
        hashes = np.zeros(len(self.last), np.uint64)
        for level in self.levels[1:]:
            hashes[level] = extend_hashes(
                hashes[self.history[level]], token_hashes[self.last[level]]
            )
        return hashes

    def longest_counts(self, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each highest-order n-gram that end at the selected ``positions``."""
        return np.bincount(self._ending[positions], minlength=len(self.last))[
            self.levels[-1]
        ]


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing with the lower-order model as prior: P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m).

    Witten-Bell smoothing sets m to the number of distinct tokens after h. Estimating it with Heaps' law as
    ``strength * c(h) ** exponent`` avoids having to group all continuations of a frequent history.
    """

    strength: float = 4.0
    exponent: float = 0.75

    def prior_weights(self, counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(counts, 1) ** self.exponent


def unigram_probabilities(
    counts: np.ndarray, num_train_tokens: int, vocab_size: int
) -> np.ndarray:
    """Compute additively smoothed unigram probabilities, reserving one entry for out-of-vocabulary tokens."""
    return (counts + PSEUDOCOUNT) / (num_train_tokens + PSEUDOCOUNT * (vocab_size + 1))


class BackoffAutomaton:
    """The subset of a model reachable from the stream indexed by ``ngrams``, built from training counts."""

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> None:
        self._order = ngrams.order
        self._tokens = ngrams.tokens
        states = slice(0, ngrams.levels[-1].start)
        priors = smoothing.prior_weights(counts[states])
        totals = counts[states] + priors
        self._failure_targets = ngrams.suffix[states]
        self._failure_weights = np.log10(priors / totals)

        probabilities = np.ones(len(counts))
        probabilities[ngrams.levels[1]] = unigram_probs
        for level in ngrams.levels[2:]:
            history = ngrams.history[level]
            lower_order_probs = probabilities[ngrams.suffix[level]]
            probabilities[level] = (
                counts[level] + priors[history] * lower_order_probs
            ) / totals[history]

        is_arc = counts > 0
        is_arc[ngrams.levels[1]] = True
        arcs = np.flatnonzero(is_arc).astype(np.int32)
        self._keys = self._key(ngrams.history[arcs], ngrams.last[arcs])
        self._weights = np.log10(probabilities[arcs])
        target_ngrams = np.where(ngrams.last[arcs] == END_TOKEN, END_TOKEN + 1, arcs)
        self._targets = np.where(
            target_ngrams < states.stop, target_ngrams, ngrams.suffix[target_ngrams]
        )

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Score a stream left to right and return the log10 probability of each token after the first.

        A state depends only on the last ``order - 1`` tokens, so the stream is split into overlapping lanes
        that advance in lockstep. Each lane initialises its state from that many preceding tokens.
        """
        context_size = self._order - 1
        num_scored = len(stream) - 1
        padded = np.pad(
            stream[1:],
            (context_size, -num_scored % _LANE_TOKENS),
            constant_values=END_TOKEN,
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, context_size + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), _EMPTY_NGRAM)
        weights = np.empty(lanes.shape)
        for step, tokens in enumerate(lanes.T):
            states, weights[:, step] = self._advance(states, tokens)
        return weights[:, context_size:].ravel()[:num_scored]

    def _advance(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = self._key(states, tokens)
        arcs = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        targets = self._targets[arcs]
        weights = self._weights[arcs]
        misses = np.flatnonzero(self._keys[arcs] != keys)
        if len(misses):
            targets[misses], lower_order_weights = self._advance(
                self._failure_targets[states[misses]], tokens[misses]
            )
            weights[misses] = (
                self._failure_weights[states[misses]] + lower_order_weights
            )
        return targets, weights

    def _key(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._tokens + tokens
