"""Score documents with an n-gram model represented as a weighted backoff automaton.

Each context seen in training is a state, and each observed n-gram is an arc weighted by its smoothed log-probability.
Every state has a failure arc to its lower-order context, weighted by the probability mass reserved for backoff.

The model contains every n-gram in the training data, so it is too large for one machine. Each block of documents
fetches counts for only the states and arcs it can reach, then builds and traverses that part of the automaton.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradmart.llm.block_counts import BLOCK_BYTES, Blocks, KeyCounts, GlobalCounts
from gradmart.llm.storage import stored
from gradmart.llm.words import combine, segment_ids, segment_sums, split_words

# The end-of-text token, which also serves as the context for the next document's first word.
_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
_EMPTY_CONTEXT = 0
_LANE_TOKENS = 128

# Hash bits that identify bigrams and longer n-grams within a shard. With a million n-grams per shard, about one in a
# million collides and shares a count. Unigrams keep their full hash.
_LABEL_BITS = 40

_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, score double, log_counts double, word_shares double"


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation, using Heaps' law to estimate a context's distinct continuations from its count.

    ``P(word | context) = (count(context, word) + r * P(word | shorter context)) / (count(context) + r)``, where
    ``r = strength * count(context) ** growth``. At the unigram level, all unknown words count as one extra token.
    """

    strength: float = 25.0
    growth: float = 0.7

    def failure_mass(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass that each context reserves for backoff."""
        return self.strength / (
            self.strength + np.maximum(context_counts, 1) ** (1 - self.growth)
        )


def score_documents(
    documents: DataFrame,
    train: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Fit an n-gram model of the given ``order`` on the rows where ``train`` is true, then score every row.

    Tokens are ASCII-lowercased words plus one end-of-text token per document. Returns ``doc_id``, ``trained``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10 probability of the text) and
    ``unigram_score`` (the baseline score under a unigram model with add-one smoothing).

    Null or empty text has only the end-of-text token. Duplicate rows are each counted and returned; IDs may be null.
    With no training rows, every token is the unknown word with probability 1, so all scores are 0.
    """
    df = documents.select(
        F.col("doc_id").cast("long"),
        "text",
        F.coalesce(train, F.lit(False)).alias("trained"),
    )
    blocks = Blocks.at_random(df, block_bytes)
    label_shift = max(0, 64 - _LABEL_BITS - blocks.shards.bit_length())
    counts = blocks.add_up(lambda block: _count_ngrams(block, order, label_shift))
    scores = stored(
        blocks.apply(
            lambda block, totals: _score_block(block, totals, order, smoothing),
            _SCORES_SCHEMA,
            counts,
        )
    )

    # A word with count c contributes 1/c per occurrence, so word_shares sums to the vocabulary size.
    n_tokens, vocab_size = (
        scores.where("trained").agg(F.sum("n_tokens"), F.sum("word_shares")).first()
    )
    n_tokens = n_tokens or 0
    vocab_size = round(vocab_size or 0)
    unigram_score = F.col("log_counts") - F.col("n_tokens") * F.log10(
        F.lit(n_tokens + vocab_size + 1)
    )
    return scores.withColumns(
        {"train_tokens": F.lit(n_tokens).cast("long"), "unigram_score": unigram_score}
    ).drop("log_counts", "word_shares")


class _Ngrams(NamedTuple):
    """Distinct n-gram ``keys`` of one order, with each occurrence's end position (``ends``) and index (``which``)."""

    keys: np.ndarray
    ends: np.ndarray
    which: np.ndarray


class _Automaton(NamedTuple):
    """Backoff automaton with arcs indexed by ``state * vocabulary + word_id`` and one failure arc per state."""

    vocabulary: int
    arcs: pd.Index
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    def traverse(self, word_ids: np.ndarray, lookback: int) -> np.ndarray:
        """Return the log-probability of each word given the preceding words.

        A state depends only on the last ``lookback`` words, so traversal is vectorized across lanes. Each lane
        starts ``lookback`` words early to initialize its state.
        """
        lane_starts = np.arange(0, len(word_ids), _LANE_TOKENS)
        states = np.full(len(lane_starts), _EMPTY_CONTEXT)
        weights = [
            self.step(states, word_ids[(lane_starts + i) % len(word_ids)])
            for i in range(-lookback, _LANE_TOKENS)
        ]
        return np.stack(weights[lookback:], axis=1).ravel()[: len(word_ids)]

    def step(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one word, backing off until an arc matches, and return the summed weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.vocabulary + word_ids[pending]
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self.arc_weight[matched_arcs]
            states[matched] = self.arc_target[matched_arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights


def _hash_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's token hashes and the document offsets into them."""
    words = split_words(pc.ascii_lower(block["text"]))
    return np.insert(
        words.hashes(), words.bounds[1:], _END_TOKEN_HASH
    ), words.bounds + np.arange(len(words.bounds))


def _extract_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[_Ngrams]:
    """Yield the n-grams of each length up to ``order``. Context stops at the preceding end-of-text token, inclusive."""
    positions = np.arange(len(tokens)) - offsets[segment_ids(offsets)]
    hashes = tokens
    for length in range(1, order + 1):
        ends = np.flatnonzero(positions >= length - 2)
        keys, key_indices = np.unique(hashes[ends], return_inverse=True)
        yield _Ngrams(keys, ends.astype(np.int32), key_indices.astype(np.int32))
        hashes = combine(np.roll(hashes, 1), tokens)


def _count_ngrams(
    block: pa.Table, order: int, label_shift: int
) -> dict[int, KeyCounts]:
    """Return the block's n-gram training counts by length. Length 0 holds the number of training tokens."""
    tokens, offsets = _hash_tokens(block)
    train_mask = np.repeat(block["trained"].to_numpy(), np.diff(offsets))
    counts_by_length = {
        0: KeyCounts(np.array([_END_TOKEN_HASH]), np.array([train_mask.sum()]))
    }
    for length, ngrams in enumerate(_extract_ngrams(tokens, offsets, order), 1):
        counts = np.bincount(
            ngrams.which[train_mask[ngrams.ends]], minlength=len(ngrams.keys)
        )
        counts_by_length[length] = KeyCounts(
            ngrams.keys, counts, ngrams.keys >> label_shift if length > 1 else None
        )
    return counts_by_length


def _score_block(
    block: pa.Table, totals: GlobalCounts, order: int, smoothing: Smoothing
) -> pa.Table:
    tokens, offsets = _hash_tokens(block)
    ngram_levels = list(_extract_ngrams(tokens, offsets, order))
    word_ids = ngram_levels[0].which
    log_probs = _build_automaton(ngram_levels, totals, smoothing).traverse(
        word_ids, order - 1
    )
    counts = totals.of(1)[word_ids]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts > 0, offsets),
            "score": segment_sums(log_probs, offsets),
            "log_counts": segment_sums(np.log10(counts + 1), offsets),
            "word_shares": segment_sums(1 / np.maximum(counts, 1), offsets),
        }
    )


def _build_automaton(
    ngram_levels: list[_Ngrams], totals: GlobalCounts, smoothing: Smoothing
) -> _Automaton:
    """Build the automaton for a block's n-grams. IDs are assigned in order of length, after the empty context."""
    word_ids = ngram_levels[0].which
    vocab_size = len(ngram_levels[0].keys)
    counts = np.concatenate(
        [totals.of(length) for length in range(len(ngram_levels) + 1)]
    )
    last_word, context, suffix = np.zeros((3, len(counts)), np.int32)
    probs = np.maximum(counts, 1) / (counts[_EMPTY_CONTEXT] + 1)
    n_states = len(counts) - len(ngram_levels[-1].keys)
    failure_mass = smoothing.failure_mass(counts[:n_states])

    first_id = 1
    ids_by_end = np.full(len(word_ids), _EMPTY_CONTEXT, np.int32)
    for length, ngrams in enumerate(ngram_levels, 1):
        ids = slice(first_id, first_id + len(ngrams.keys))
        ends = np.empty(len(ngrams.keys), np.int32)
        ends[ngrams.which] = ngrams.ends
        last_word[ids], context[ids], suffix[ids] = (
            word_ids[ends],
            ids_by_end[ends - 1],
            ids_by_end[ends],
        )
        if length > 1:
            backoff_mass = failure_mass[context[ids]]
            observed_probs = np.minimum(
                counts[ids] / np.maximum(counts[context[ids]], 1), 1
            )
            probs[ids] = (1 - backoff_mass) * observed_probs + backoff_mass * probs[
                suffix[ids]
            ]
        ids_by_end[ngrams.ends] = first_id + ngrams.which
        first_id = ids.stop

    # Unknown words get a self-loop on the empty context, so backoff always terminates.
    arcs = 1 + np.flatnonzero((counts[1:] > 0) | (context[1:] == _EMPTY_CONTEXT))
    targets = np.where((arcs < n_states) & (counts[arcs] > 0), arcs, suffix[arcs])
    end_token_id = word_ids[-1]
    targets[last_word[arcs] == end_token_id] = targets[end_token_id]
    arc_index = pd.Index(context[arcs].astype(np.int64) * vocab_size + last_word[arcs])
    return _Automaton(
        vocab_size,
        arc_index,
        targets,
        np.log10(probs[arcs]),
        suffix,
        np.log10(failure_mass),
    )
