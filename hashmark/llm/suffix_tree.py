"""Per-block n-gram counting and scoring for a probabilistic suffix tree.

A *context* is a short token sequence identified by its hash. It is a candidate if it is frequent enough in the
training data, in which case its prefixes and suffixes are too. Candidates at each depth are therefore selected from
the n-grams counted at the previous depth, and rare contexts are never counted.

An n-gram's key is a hash of its context plus the ID of its last word, so the keys of one context are clustered and
compress well. Frequent contexts are salted across several clusters to avoid task skew.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hashmark.llm.batches import lengths_to_offsets, segment_sums
from hashmark.llm.key_sums import KeyCounts, factorize_keys, unpack_responses
from hashmark.llm.packing import pack_keys, pack_longs, unpack_keys, unpack_longs
from hashmark.llm.words import TokenizedTexts

BLOCK_SCHEMA = """
    doc_ids array<long>, trains array<boolean>, lengths binary, words array<binary>, positions binary, n_train long
"""
SCORE_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, mean_depth double
"""

# Additive smoothing constant for the unigram baseline.
BASE_PSEUDO_COUNT = 0.1

# Words are never empty, so this hash is unused. It terminates each text and is the context of the next text's first word.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
_ROOT_CONTEXT_HASH = np.uint64(0)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Fixed-point scale for divergences, so that their sums are independent of token order.
_UNITS_PER_NAT = 1 << 10


class CorpusParams(NamedTuple):
    """Corpus-wide parameters shared by all blocks."""

    n_blocks: int
    n_train: int
    min_count: int
    tokens_per_cluster: int

    @property
    def follower(self) -> int:
        """Fixed-point units per distinct follower, enough that per-block rounding does not affect the total."""
        return 2 * self.n_blocks


class _ContextLevel(NamedTuple):
    """The positions with a candidate context at one depth, and the (context, token) n-grams at those positions."""

    places: np.ndarray
    context_of: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray
    ngrams: np.ndarray
    ngram_of: np.ndarray


def num_count_passes(depth: int) -> int:
    """Return the number of counting passes for `depth`.

    Unigrams and bigrams dominate the shuffle, so counting them in two passes halves the shuffle files held at once.
    """
    return 2 if depth < 2 else 1


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text token counts, with A-Z lower-cased and an end token after each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    return np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH), words.counts + 1


def pack_block(
    docs: pa.RecordBatch, tokens: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Pack documents into one `BLOCK_SCHEMA` row. Frequent words get small IDs so that `positions` compresses well."""
    words, word_ids = factorize_keys(tokens)
    order = np.argsort(-np.bincount(word_ids), kind="stable")
    block = {
        "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
        "trains": pa.ListArray.from_arrays([0, len(docs)], docs["trains"]),
        "lengths": [pack_longs(lengths)],
        "words": [pack_keys(words.take(order))],
        "positions": [pack_longs(np.argsort(order).take(word_ids))],
        "n_train": [int(lengths @ docs["trains"].to_numpy(zero_copy_only=False))],
    }
    return pa.record_batch(block)


def retained_followers(
    contexts: np.ndarray, sums: np.ndarray, corpus: CorpusParams, min_divergence: float
) -> np.ndarray:
    """Return each context's distinct follower count from the `Block.context_tally` sums, or 0 if it is pruned."""
    followers, divergence = sums
    is_state = (divergence >= min_divergence * _UNITS_PER_NAT) | (
        contexts == _ROOT_CONTEXT_HASH
    )
    return np.where(is_state, (followers + corpus.follower // 2) // corpus.follower, 0)


class Block:
    """A `BLOCK_SCHEMA` row with the corpus-wide `counts` of its n-grams for each depth aggregated so far."""

    def __init__(self, row: dict, corpus: CorpusParams) -> None:
        self.row, self.corpus = row, corpus
        self.lengths = unpack_longs(row["lengths"])
        self.words, word_ids = factorize_keys(unpack_keys(row["words"]))
        self.tokens = word_ids.take(unpack_longs(row["positions"]))
        self.trains = np.repeat(row["trains"], self.lengths)
        responses = [unpack_responses(packed) for packed in row["counts"]]
        self.counts = [response[0] for response in responses]
        if responses:
            # Each pass assigns word IDs independently, so combine them with the pass index to make them unique.
            self.word_numbers = responses[0][1].view(np.uint64) * num_count_passes(
                0
            ) + _assign_count_pass(self.words, 0)

    def ngram_tally(self, turn: int) -> KeyCounts:
        """Return the next depth's n-grams assigned to pass `turn`, with their counts in the block's training texts."""
        level = next(itertools.islice(self._levels(), len(self.counts), None))
        train_ngram_ids = level.ngram_of[self.trains.take(level.places)]
        in_pass = _assign_count_pass(level.ngrams, len(self.counts)) == turn
        return (
            level.ngrams[in_pass],
            np.bincount(train_ngram_ids, minlength=len(level.ngrams))[None, in_pass],
        )

    def context_tally(self) -> KeyCounts:
        """Return the candidate contexts of all depths, with partial sums of their distinct followers and divergence.

        A context's divergence is its count times the Kullback-Leibler divergence of its next-token distribution from
        that of its suffix. Raw frequencies would make every sparse context look informative, so leave-one-out
        estimates are used, and both predictions are smoothed by equal-weight interpolation with the unigram frequency.
        """
        contexts, followers, divergences = [], [], []
        unigram_freqs = self.counts[0] / max(self.corpus.n_train, 1)
        predictions = np.zeros(len(self.tokens))
        for ngram_counts, level in zip(self.counts, self._levels()):
            is_train = self.trains.take(level.places)
            positions = level.places[is_train]
            context_ids = level.context_of[is_train]
            counts = ngram_counts.take(level.ngram_of[is_train])
            p_suffix = predictions.take(positions)
            predictions[positions] = p_context = (counts - 1) / np.maximum(
                level.context_counts - 1, 1
            ).take(context_ids)
            p_unigram = unigram_freqs.take(self.tokens.take(positions))
            log_ratios = np.rint(
                np.log((p_context + p_unigram) / (p_suffix + p_unigram))
                * _UNITS_PER_NAT
            )
            contexts.append(level.contexts)
            followers.append(
                np.rint(
                    np.bincount(
                        context_ids, self.corpus.follower / counts, len(level.contexts)
                    )
                )
            )
            divergences.append(
                np.bincount(context_ids, log_ratios, len(level.contexts))
            )
        keys, key_ids = factorize_keys(np.concatenate(contexts))
        sums = [
            np.bincount(key_ids, np.concatenate(parts))
            for parts in (followers, divergences)
        ]
        return keys, np.array(sums).astype(np.int64)

    def scores(self, states: Sequence[list[bytes]], discount: float) -> pa.RecordBatch:
        """Score the block's documents as `SCORE_SCHEMA` rows, given the responses to `context_tally` in `states`."""
        levels = list(itertools.islice(self._levels(), len(self.counts)))
        _, key_ids = factorize_keys(
            np.concatenate([level.contexts for level in levels])
        )
        followers = np.split(
            unpack_responses(states).take(key_ids),
            np.cumsum([len(level.contexts) for level in levels]),
        )
        n_symbols = followers[0][0] + 1
        probs = np.full(len(self.tokens), 1 / n_symbols)
        depths = np.zeros(len(self.tokens), dtype=np.uint8)
        for depth, (level, n_followers) in enumerate(zip(levels, followers)):
            in_state = (n_followers > 0).take(level.context_of)
            positions = level.places[in_state]
            context_ids = level.context_of[in_state]
            backoff_mass = (discount * n_followers).take(context_ids) * probs.take(
                positions
            )
            discounted = np.maximum(
                self.counts[depth].take(level.ngram_of[in_state]) - discount, 0
            )
            probs[positions], depths[positions] = (
                discounted + backoff_mass
            ) / level.context_counts.take(context_ids), depth

        counts = self.counts[0].take(self.tokens)
        offsets = lengths_to_offsets(self.lengths)
        base_probs = (counts + BASE_PSEUDO_COUNT) / (
            self.corpus.n_train + BASE_PSEUDO_COUNT * n_symbols
        )
        columns = {
            "doc_id": pa.array(self.row["doc_ids"], pa.int64()),
            "held_out": np.logical_not(self.row["trains"]),
            "n_tokens": self.lengths,
            "n_known": segment_sums(counts > 0, offsets),
            "base_score": segment_sums(np.log10(base_probs), offsets, np.float64),
            "score": segment_sums(np.log10(probs), offsets, np.float64),
            "mean_depth": segment_sums(depths, offsets) / self.lengths,
        }
        return pa.record_batch(columns)

    def _levels(self) -> Iterator[_ContextLevel]:
        """Yield levels from the root to one depth past the known counts. Each n-gram is the next position's context."""
        positions = np.arange(len(self.tokens), dtype=np.int32)
        root = np.array([_ROOT_CONTEXT_HASH]), np.array([self.corpus.n_train])
        yield (
            level := _ContextLevel(
                positions, np.zeros_like(positions), *root, self.words, self.tokens
            )
        )
        is_end = self.words == _END_TOKEN_HASH
        for depth, ngram_counts in enumerate(self.counts):
            is_candidate = ngram_counts >= self.corpus.min_count
            can_extend = is_candidate.take(level.ngram_of)
            if depth:
                can_extend &= ~is_end.take(self.tokens.take(level.places))
            positions = (level.places[can_extend] + 1) % len(self.tokens)
            context_ids = (np.cumsum(is_candidate, dtype=np.int32) - 1).take(
                level.ngram_of[can_extend]
            )
            # Give single-word contexts clustered keys too.
            context_keys = (
                level.ngrams
                if depth
                else _mix_hashes(~(self.word_numbers >> 8)) + self.word_numbers
            )
            contexts = context_keys[is_candidate]
            counts = ngram_counts[is_candidate]
            tokens = self.tokens.take(positions)
            n_clusters = (counts // self.corpus.tokens_per_cluster + 1).view(np.uint64)
            keys = _mix_hashes(contexts).take(context_ids) + self.words.take(
                tokens
            ) % n_clusters.take(context_ids)
            keys = _mix_hashes(keys) + self.word_numbers.take(tokens)
            yield (
                level := _ContextLevel(
                    positions, context_ids, contexts, counts, *factorize_keys(keys)
                )
            )


def _assign_count_pass(keys: np.ndarray, depth: int) -> np.ndarray:
    return (keys >> 32) * num_count_passes(depth) >> 32


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIER
