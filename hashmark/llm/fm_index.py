"""A bidirectional FM-index over delimited words (Lam et al., 2009), with vectorized search over many patterns.

A pattern is represented by its *interval*: the first rank of the suffixes that start with it, the same rank for its
reverse in the reversed text, and the number of occurrences. Extending a pattern at either end takes a few rank
queries and no string comparisons.
"""

from collections.abc import Sequence

import numpy as np

from hashmark.llm.batches import lengths_to_offsets

LEFT, RIGHT = -1, 1
DELIMITER = 0
ANY_SYMBOL = -1


class BidirectionalIndex:
    """An FM-index of the circular text `$word$word...`, with letters encoded as integers starting at 1."""

    def __init__(self, words: Sequence[str]) -> None:
        self.lengths = np.array([len(word) for word in words])
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
        symbols = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32).take(
            code_points
        )
        offsets = lengths_to_offsets(self.lengths)
        # The trailing delimiter repeats the leading one, so that every word is delimited on both sides.
        self.text = np.insert(symbols, offsets, DELIMITER)
        self.starts = offsets[:-1] + np.arange(len(words)) + 1
        forward = self.text[:-1]
        backward = self.text[:0:-1]
        depth = self.lengths.max() + 2
        self.suffixes = _build_suffix_array(forward, depth)
        self.neighbours = {
            LEFT: _WaveletMatrix(forward.take(self.suffixes - 1)),
            RIGHT: _WaveletMatrix(
                backward.take(_build_suffix_array(backward, depth) - 1)
            ),
        }

    def empty_patterns(self, count: int) -> np.ndarray:
        """Return `count` intervals, one per column, that each span all suffixes."""
        return np.tile([[0], [0], [len(self.suffixes)]], count)

    def extend(
        self, intervals: np.ndarray, symbols: np.ndarray, side: int
    ) -> tuple[np.ndarray, ...]:
        """Extend each pattern on `side` by its symbol, or by every possible symbol for `ANY_SYMBOL`.

        Returns the source pattern index, the added symbol and the interval of each extended pattern that occurs.
        """
        start, opposite_start = intervals[:2] if side == LEFT else intervals[1::-1]
        source_indices, added_symbols, first_rank, n_smaller, size = self.neighbours[
            side
        ].follow(start, start + intervals[2], symbols)
        # In the opposite direction, the extended patterns partition the previous interval in symbol order.
        ranks = (first_rank, opposite_start.take(source_indices) + n_smaller)
        return (
            source_indices,
            added_symbols,
            np.array([*(ranks if side == LEFT else ranks[::-1]), size]),
        )

    def word_of(self, intervals: np.ndarray) -> np.ndarray:
        """Return the word index for each pattern of the form `$word$`."""
        return np.searchsorted(self.starts, self.suffixes.take(intervals[0]))


class _WaveletMatrix:
    """The Burrows-Wheeler transform stored one bit level at a time, so rank queries need no per-symbol table."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.ones_before = {}
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols >> bit & 1).astype(bool)
            self.ones_before[bit] = lengths_to_offsets(is_set).astype(np.int32)
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        # Equal symbols are now contiguous. The shifts map each run to the ranks of the suffixes starting with it.
        alphabet, run_starts, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self.shifts = np.zeros(alphabet[-1] + 1, dtype=np.int64)
        self.shifts[alphabet] = lengths_to_offsets(counts)[:-1] - run_starts

    def follow(
        self, low: np.ndarray, high: np.ndarray, query_symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the LF mapping to each range for its query symbol, or for all its symbols given `ANY_SYMBOL`.

        Returns each match's range index, symbol, first rank, count of smaller symbols in the range, and own count.
        """
        range_indices = np.arange(len(low))
        symbols = np.zeros(len(low), np.int32)
        n_smaller = np.zeros(len(low), np.int32)
        for bit, ones_before in self.ones_before.items():
            ones_low = ones_before.take(low)
            ones_high = ones_before.take(high)
            targets = query_symbols.take(range_indices)
            n_zeros = high - low - ones_high + ones_low
            is_set = (targets >> bit & 1).astype(bool)
            zero_branch = np.flatnonzero(
                (n_zeros > 0) & (~is_set | (targets == ANY_SYMBOL))
            )
            one_branch = np.flatnonzero((ones_high > ones_low) & is_set)
            total_zeros = len(ones_before) - 1 - ones_before[-1]
            low = np.concatenate(
                [
                    (low - ones_low).take(zero_branch),
                    total_zeros + ones_low.take(one_branch),
                ]
            )
            high = np.concatenate(
                [
                    (high - ones_high).take(zero_branch),
                    total_zeros + ones_high.take(one_branch),
                ]
            )
            n_smaller = np.concatenate(
                [n_smaller.take(zero_branch), (n_smaller + n_zeros).take(one_branch)]
            )
            symbols = np.concatenate(
                [symbols.take(zero_branch), symbols.take(one_branch) | 1 << bit]
            )
            range_indices = np.concatenate(
                [range_indices.take(zero_branch), range_indices.take(one_branch)]
            )
        return (
            range_indices,
            symbols,
            low + self.shifts.take(symbols),
            n_smaller,
            high - low,
        )


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a circular text's suffix array by prefix doubling, sorting on the first `depth` symbols."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 1 << 31:
            keys = np.unique(keys, return_inverse=True)[1]
            if keys.max() == len(keys) - 1:
                break
        keys = keys * (keys.max() + 1) + np.roll(keys, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)


def find_single_edit_pairs(
    index: BidirectionalIndex, words: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query word, indexed word) pairs where one substitution or deletion turns the first into the second.

    The edit must fall in the word's window from `starts` to `stops`, which lies within one half of the word. The
    search scheme (Kucherov, Salikhov and Tsur, 2016) starts at the midpoint, matches the other half exactly up to its
    delimiter, then reverses direction and searches the half containing the window. Only the first letter of a run of
    equal letters can be deleted, so each pair has a unique edit position and is found once.
    """
    midpoints = index.starts[words] + index.lengths[words] // 2
    window_starts = index.starts[words] + starts
    window_stops = index.starts[words] + stops

    def extend_to_delimiter(
        query_ids: np.ndarray, intervals: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search from the midpoint to the delimiter. A cursor holds a query id, position, edit count and interval."""
        cursors = np.vstack(
            [
                query_ids,
                midpoints[query_ids] - (side == LEFT),
                np.zeros_like(query_ids),
                intervals,
            ]
        )
        completed = [cursors[:, :0]]
        while cursors.size:
            query_id, position, n_edits = cursors[:3]
            symbols = index.text.take(position)
            can_edit = (
                (n_edits == 0)
                & (window_starts.take(query_id) <= position)
                & (position < window_stops.take(query_id))
            )
            source_indices, added_symbols, new_intervals = index.extend(
                cursors[3:], np.where(can_edit, ANY_SYMBOL, symbols), side
            )
            advanced = np.vstack(
                [
                    cursors[:3].take(source_indices, axis=1) + [[0], [side], [0]],
                    new_intervals,
                ]
            )
            advanced[2] += added_symbols != symbols.take(source_indices)
            completed.append(advanced[:, symbols.take(source_indices) == DELIMITER])
            deletions = cursors[
                :, can_edit & (symbols != index.text.take(position - 1))
            ]
            deletions[1:3] += [[side], [1]]
            cursors = np.hstack([advanced[:, added_symbols != DELIMITER], deletions])
        final_cursors = np.hstack(completed)
        return final_cursors[0], final_cursors[3:]

    pairs = []
    for side in (LEFT, RIGHT):
        query_ids = np.flatnonzero((window_starts >= midpoints) == (side == RIGHT))
        query_ids, intervals = extend_to_delimiter(
            *extend_to_delimiter(
                query_ids, index.empty_patterns(len(query_ids)), -side
            ),
            side
        )
        pairs.append([words.take(query_ids), index.word_of(intervals)])
    query_words, matched_words = np.hstack(pairs)
    return (
        query_words[query_words != matched_words],
        matched_words[query_words != matched_words],
    )
