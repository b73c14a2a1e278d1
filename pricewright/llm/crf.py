"""A linear-chain conditional random field (Lafferty et al., 2001) that tags each word as inside a span or not."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import GOLDEN_GAMMA, HashIndex, sizes_to_offsets
from pricewright.llm.fitting import minimise, sample_by_smallest_hash
from pricewright.llm.tokens import Words

# Prefix lengths in bytes. A word's features are the word and its prefixes, which generalise to unseen inflections.
STEM_SIZES = (4, 5, 6, 7, 8)

_PRIOR_BIAS = -8.0
_MAX_SCORE = 60.0
_BLOCK_SIZE = 64


def extract_word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature hashes."""
    prefixes = words.load(words.starts, words.sizes)
    word_idx = [np.arange(len(prefixes))]
    hashes = [words.hashes]
    for size in STEM_SIZES:
        word_idx.append(np.flatnonzero(words.sizes >= size))
        hashes.append(
            ((prefixes[word_idx[-1]] & ((1 << 8 * size) - 1)) + size) * GOLDEN_GAMMA
        )
    return np.concatenate(word_idx), np.concatenate(hashes)


class TagOdds(NamedTuple):
    """The odds that each word is tagged, given the words up to it (``forward``) or its whole sequence (``overall``)."""

    forward: np.ndarray
    overall: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        return self.overall / (1 + self.overall)


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transition: float
) -> TagOdds:
    """Run exact inference. A tagging's score sums its tagged words' ``scores`` and ``transition`` per adjacent tagged pair."""
    emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    in_same_sequence = np.ones(len(scores) + 1, bool)
    in_same_sequence[bounds] = False
    transition_factor = np.exp(np.clip(transition, -_MAX_SCORE, _MAX_SCORE))
    forward = emissions * _compute_forward_messages(
        emissions * in_same_sequence[1:], transition_factor
    )
    return TagOdds(
        forward,
        forward
        * _compute_forward_messages(
            (emissions * in_same_sequence[:-1])[::-1], transition_factor
        )[::-1],
    )


def _compute_forward_messages(
    emissions: np.ndarray, transition_factor: float
) -> np.ndarray:
    """Return the factor by which the preceding words scale each word's odds. A zero emission resets the chain.

    The chain is split into blocks that are processed in one vectorised pass. The pass repeats, usually running twice,
    until each block's input message matches the previous block's output, so the cost per word does not grow with
    text length.
    """
    blocks = (
        np.pad(emissions, (0, -len(emissions) % _BLOCK_SIZE))
        .reshape(-1, _BLOCK_SIZE)
        .T.copy()
    )
    messages = np.ones((_BLOCK_SIZE + 1, blocks.shape[1]))
    while True:
        for position in range(_BLOCK_SIZE):
            odds = blocks[position] * messages[position]
            messages[position + 1] = (1 + transition_factor * odds) / (1 + odds)
        if np.allclose(messages[0, 1:], messages[-1, :-1], rtol=1e-13, atol=0):
            return messages[:-1].T.ravel()[: len(emissions)]
        messages[0, 1:] = messages[-1, :-1]


@dataclass(frozen=True)
class Tagger:
    features: HashIndex
    weights: np.ndarray
    bias: float
    transition: float

    def odds(self, words: Words) -> TagOdds:
        word_idx, hashes = extract_word_features(words)
        hits, feature_idx = self.features.find(hashes)
        scores = self.bias + np.bincount(
            word_idx[hits], self.weights[feature_idx], len(words.starts)
        )
        return forward_backward(scores, words.bounds, self.transition)


def fit_tagger(
    sequences: DataFrame,
    features: np.ndarray | None = None,
    max_words: int = 400_000,
    penalty: float = 0.05,
) -> Tagger:
    """Fit a tagger by maximum likelihood to rows of ``tokens`` and boolean ``tags``, sampling up to ``max_words`` tokens.

    Only the hashes in ``features`` get a weight, defaulting to the features of the tagged words. Rows with nulls or
    mismatched array lengths are dropped. An empty input produces a tagger that tags nothing.
    """
    valid_sequences = sequences.select(
        "tokens", "tags", F.xxhash64("tokens", "tags").alias("draw")
    ).filter(
        (F.size("tokens") == F.size("tags"))
        & F.size("tags").between(1, max_words)
        & F.forall("tags", F.isnotnull)
    )
    n_rows = int(
        max_words / (valid_sequences.agg(F.avg(F.size("tags"))).first()[0] or 1)
    )
    sample = sample_by_smallest_hash(valid_sequences, n_rows)
    tokens, tags = (sample[name].combine_chunks() for name in ("tokens", "tags"))
    offsets = sizes_to_offsets(tags.value_lengths().to_numpy())
    offsets = offsets[offsets <= max_words]
    words = Words.terms(tokens.flatten()[: offsets[-1]])
    is_tagged = np.repeat(
        tags.flatten()[: offsets[-1]].to_numpy(zero_copy_only=False), words.counts
    )
    return _fit(words, words.bounds[offsets], is_tagged, features, penalty)


def _fit(
    words: Words,
    bounds: np.ndarray,
    is_tagged: np.ndarray,
    features: np.ndarray | None,
    penalty: float,
) -> Tagger:
    word_idx, hashes = extract_word_features(words)
    vocabulary = HashIndex(
        np.unique(hashes[is_tagged[word_idx]] if features is None else features)
    )
    hits, feature_idx = vocabulary.find(hashes)
    hit_word_idx = word_idx[hits]
    in_same_sequence = ~np.isin(np.arange(1, len(is_tagged)), bounds)
    n_tagged_pairs = np.count_nonzero(is_tagged[:-1] & is_tagged[1:] & in_same_sequence)

    def compute_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias = parameters[0]
        transition = parameters[1]
        weights = parameters[2:]
        scores = bias + np.bincount(hit_word_idx, weights[feature_idx], len(is_tagged))
        if max(np.abs(scores).max(initial=0), abs(transition)) > _MAX_SCORE:
            return np.inf, parameters
        odds = forward_backward(scores, bounds, transition)
        marginals = odds.marginals
        transition_odds = np.exp(transition) * odds.forward[:-1]
        expected_pairs = (marginals[1:] * in_same_sequence) @ (
            transition_odds / (1 + transition_odds)
        )
        errors = marginals - is_tagged
        loss = (
            np.log1p(odds.forward).sum()
            - scores[is_tagged].sum()
            - transition * n_tagged_pairs
        )
        weight_gradient = np.bincount(
            feature_idx, errors[hit_word_idx], len(vocabulary)
        )
        return loss, np.concatenate(
            ([errors.sum(), expected_pairs - n_tagged_pairs], weight_gradient)
        )

    fitted_parameters = minimise(
        compute_loss, np.append(_PRIOR_BIAS, np.zeros(1 + len(vocabulary))), penalty
    )
    return Tagger(
        vocabulary, fitted_parameters[2:], fitted_parameters[0], fitted_parameters[1]
    )
