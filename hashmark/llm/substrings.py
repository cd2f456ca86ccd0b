"""Deduplicate passages across documents using difference-cover anchors, keeping the earliest document's copy.

A difference cover modulo a period contains a pair of residues for every difference. Whenever two texts share a
window, some shift smaller than the period therefore moves both start positions onto the cover, and the words from
there form a shared *anchor* (Burkhardt and Kärkkäinen, 2003). Only anchors are hashed across the whole corpus. Shared
anchors are then extended to the full windows around them, which determine what is removed.

Documents are partitioned into shards once. Each shard then makes two lookups, each by shuffling fingerprints into
buckets: which of its anchors occur in another shard, and which of its extended windows occur in an earlier document.
Fingerprints are deduplicated per shard, and on a large corpus relays merge the requests of many shards. Frequent
passages therefore cause no bucket skew, and document pairs are never generated.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    to_binary_array,
    limit_batch_bytes,
    lengths_to_offsets,
    run_starts,
    segment_sums,
)
from hashmark.llm.fingerprints import (
    FAN_OUT,
    REQUEST_SCHEMA,
    ComparisonResult,
    Route,
    route_and_compare,
    unpack_flags,
)
from hashmark.llm.tables import select_id_and_text, get_shuffle_partitions
from hashmark.llm.words import TokenizedTexts

SHARD_BYTES = 6 << 20
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
# The bucket ID adds further fingerprint bits. An anchor collision only costs time; window fingerprints exceed 96 bits.
_ANCHOR_DTYPE = np.dtype([("key", np.uint32)])
_WINDOW_DTYPE = np.dtype(
    [("key", np.uint32), ("check", np.uint64), ("doc_id", np.int64)]
)
_MAX_DOC_ID = np.iinfo(np.int64).max


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose pairwise differences cover every value modulo `period`."""
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in itertools.combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    period: int = 7,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller doc_id.

    Returns `doc_id`, the remaining `text`, `n_words`, `n_removed`, and `removed`, the removed word index ranges
    (zero-based, end exclusive). Each word is removed with its trailing whitespace; other whitespace is preserved.
    Windows are matched against the original input. A longer `period` hashes fewer and shorter anchors without changing
    the result. `shard_bytes` and `fan_out` (the maximum messages a shard sends at a time) only affect work distribution.

    Null texts are treated as empty, texts shorter than the window are unchanged, and long texts are never truncated.
    Repeats within one doc_id are kept, so duplicate rows get identical results. A null doc_id sorts last. Other
    columns are ignored, and empty input gives empty output.
    """
    if not 1 <= period <= min(window, 31):
        raise ValueError(
            "The period must be from 1 to 31, and no longer than the window."
        )
    if fan_out < 2:
        raise ValueError("The fan-out must be 2 or more.")
    limit_batch_bytes(docs.sparkSession)
    texts = select_id_and_text(docs)
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    )
    n_shards = max(math.ceil(total_bytes / shard_bytes), get_shuffle_partitions(docs))
    route = Route.between(n_shards, fan_out)
    layout = _ShardLayout(window, period, difference_cover(period), route.n_buckets)
    # All three passes group the same rows by the same key, so Spark shuffles the texts only once.
    shards = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int")
    )

    def build_anchor_requests(rows: pa.Table) -> pa.Table:
        keys = _Shard(rows, layout).anchor_keys
        return route.questions(
            rows["shard"][0].as_py(), keys, keys.astype(np.uint32).view(_ANCHOR_DTYPE)
        )

    def build_window_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _Shard(rows, layout).extend(_unpack_topic_flags(responses, "anchors"))
        return route.questions(rows["shard"][0].as_py(), windows.keys, windows.entries)

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        shard = _Shard(rows, layout)
        return shard.without(
            shard.extend(_unpack_topic_flags(responses, "anchors")).repeats(
                _unpack_topic_flags(responses, "windows")
            )
        )

    def cogroup_with_shards(responses: DataFrame):
        return shards.groupBy("shard").cogroup(responses.groupBy("asker"))

    anchors = shards.groupBy("shard").applyInArrow(
        build_anchor_requests, REQUEST_SCHEMA
    )
    anchor_flags = route_and_compare(
        anchors, route, _ANCHOR_DTYPE, _flag_duplicate_anchors
    ).withColumn("topic", F.lit("anchors"))
    windows = cogroup_with_shards(anchor_flags).applyInArrow(
        build_window_requests, REQUEST_SCHEMA
    )
    window_flags = route_and_compare(
        windows, route, _WINDOW_DTYPE, _flag_repeated_windows
    ).withColumn("topic", F.lit("windows"))
    return cogroup_with_shards(anchor_flags.unionByName(window_flags)).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _ShardLayout:
    window: int
    period: int
    cover: tuple[int, ...]
    n_buckets: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Reduce hashes to keys made of a bucket ID followed by 32 hash bits."""
        return hashes % np.uint64(self.n_buckets << 32)


@dataclass(frozen=True)
class _Windows:
    """A shard's distinct extended windows in key order, plus each occurrence's start, doc_id and window index."""

    keys: np.ndarray
    entries: np.ndarray
    starts: np.ndarray
    doc_ids: np.ndarray
    numbers: np.ndarray

    def repeats(self, has_earlier_remote: np.ndarray) -> np.ndarray:
        """Return the start positions of windows that also occur in an earlier document, in any shard."""
        return self.starts[
            has_earlier_remote[self.numbers]
            | (self.doc_ids > self.entries["doc_id"][self.numbers])
        ]


class _Shard:
    """A shard's documents and their anchors. Requests are sorted by key, so they are independent of row order."""

    def __init__(self, rows: pa.Table, layout: _ShardLayout):
        self.rows, self.layout = rows, layout
        self.words = words = TokenizedTexts(rows["text"])
        anchor_width = layout.window - layout.period + 1
        starts = words.window_starts(anchor_width)
        starts = starts[
            np.isin(
                (starts - words.offsets[words.text_of[starts]]) % layout.period,
                layout.cover,
            )
        ]
        keys = layout.keys(words.window_hashes(starts, anchor_width))
        order = np.argsort(keys)
        self.anchor_starts = starts[order]
        keys = keys[order]
        self.is_first = run_starts(keys)
        self.anchor_keys = keys[self.is_first]

    def extend(self, in_other_shard: np.ndarray) -> _Windows:
        """Return the full windows around every anchor that occurs in more than one document."""
        words, layout = self.words, self.layout
        text_ids = words.text_of[self.anchor_starts]
        group_starts = np.flatnonzero(self.is_first)
        is_shared = in_other_shard | (
            np.minimum.reduceat(text_ids, group_starts)
            != np.maximum.reduceat(text_ids, group_starts)
        )
        anchors_before = lengths_to_offsets(
            words.covered(
                self.anchor_starts[is_shared[np.cumsum(self.is_first) - 1]], 1
            )
        )
        starts = words.window_starts(layout.window)
        starts = starts[anchors_before[starts + layout.period] > anchors_before[starts]]

        keys = layout.keys(words.window_hashes(starts, layout.window))
        checksums = words.window_hashes(starts, layout.window, lane=1)
        order = np.lexsort((checksums, keys))
        starts = starts[order]
        keys = keys[order]
        checksums = checksums[order]
        doc_ids = (
            self.rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[words.text_of[starts]]
        )
        is_first = run_starts(keys, checksums)
        entries = np.empty(is_first.sum(), dtype=_WINDOW_DTYPE)
        entries["key"], entries["check"] = keys[is_first], checksums[is_first]
        entries["doc_id"] = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
        return _Windows(
            keys[is_first], entries, starts, doc_ids, np.cumsum(is_first) - 1
        )

    def without(self, window_starts: np.ndarray) -> pa.Table:
        """Build the result rows, removing the words covered by the given windows."""
        words = self.words
        removed = np.flatnonzero(words.covered(window_starts, self.layout.window))
        is_range_start = run_starts(
            removed - np.arange(len(removed)), words.text_of[removed]
        )
        starts = removed[is_range_start]
        stops = removed[np.roll(is_range_start, -1)] + 1
        text_ids = words.text_of[starts]
        byte_stops = np.minimum(
            np.append(words.starts, len(words.data))[stops],
            words.byte_offsets[text_ids + 1],
        )
        deltas = np.zeros(len(words.data) + 1, dtype=np.int8)
        deltas[words.starts[starts]] += 1
        deltas[byte_stops] -= 1
        range_offsets = np.searchsorted(starts, words.offsets)
        lengths = np.diff(words.byte_offsets) - segment_sums(
            byte_stops - words.starts[starts], range_offsets
        )
        remaining_texts = to_binary_array(
            words.data[np.cumsum(deltas[:-1], dtype=np.int8) == 0],
            lengths_to_offsets(lengths),
        )
        text_offsets = words.offsets[text_ids]
        ranges = pa.StructArray.from_arrays(
            [starts - text_offsets, stops - text_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"].combine_chunks(),
                "text": remaining_texts.view(pa.string()),
                "n_words": words.counts,
                "n_removed": segment_sums(stops - starts, range_offsets),
                "removed": pa.ListArray.from_arrays(range_offsets, ranges),
            }
        )


def _unpack_topic_flags(responses: pa.Table, topic: str) -> np.ndarray:
    """Unpack a shard's response flags for one topic, in request order."""
    return unpack_flags(responses.filter(pc.equal(responses["topic"], topic)))


def _flag_duplicate_anchors(keys: np.ndarray, anchors: np.ndarray) -> ComparisonResult:
    _, first_indices, group_ids, counts = np.unique(
        keys, return_index=True, return_inverse=True, return_counts=True
    )
    return ComparisonResult(first_indices, group_ids, counts[group_ids] > 1)


def _flag_repeated_windows(keys: np.ndarray, windows: np.ndarray) -> ComparisonResult:
    """Flag windows that occur in an earlier document. The entry with the smallest doc_id represents each window."""
    order = np.lexsort((windows["check"], keys))
    is_first = run_starts(keys[order], windows["check"][order])
    doc_ids = windows["doc_id"][order]
    sorted_group_ids = np.cumsum(is_first) - 1
    group_ids = np.empty(len(windows), dtype=np.int64)
    group_ids[order] = sorted_group_ids
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
    min_indices = np.flatnonzero(doc_ids == min_doc_ids[sorted_group_ids])
    return ComparisonResult(
        order[min_indices[run_starts(sorted_group_ids[min_indices])]],
        group_ids,
        windows["doc_id"] > min_doc_ids[group_ids],
    )
