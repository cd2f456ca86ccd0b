"""Sum per-block counts by 64-bit hash key, and return to each block of documents the global totals for its keys.

This combines a grouped sum with the join back to its input. A block's keys are sorted and shuffled as packed ranges,
and the response holds only the totals, in the same order. Each block sends a key once regardless of its frequency,
which avoids skew from hot keys.

A block is split into at most `fan_out` key ranges, and each task aggregates ranges from about that many senders. With
more blocks than that, the partial sums are split and forwarded in the same way, and responses return along the same
route. This keeps messages large and tasks block-sized at any corpus size.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import lengths_to_offsets, release_memory, run_starts
from hashmark.llm.packing import pack_keys, pack_longs, unpack_keys, unpack_longs

FAN_OUT = 1024
_REQUEST_SCHEMA = (
    "sender long, receiver long, keys array<binary>, tallies array<binary>"
)
_RESPONSE_SCHEMA = "receiver long, sender long, answers array<binary>"

# Distinct keys in ascending order, and an integer matrix with one row per metric to sum by key.
KeyCounts = tuple[np.ndarray, np.ndarray]


class _Router(NamedTuple):
    """Route requests between `n_hops`-digit addresses. Each hop shifts one digit out and the key's next digit in."""

    base: int
    n_hops: int

    def requests(
        self, sender: int, address: int, hop: int, key_counts: KeyCounts
    ) -> pa.Table:
        keys, values = key_counts
        digits = ((keys >> 32) * np.uint64(self.base ** (hop + 1)) >> 32).astype(
            np.int64
        ) % self.base
        range_starts = np.flatnonzero(run_starts(digits))
        key_ranges = list(
            itertools.starmap(slice, itertools.pairwise([*range_starts, len(keys)]))
        )
        columns = {
            "sender": np.full(len(key_ranges), sender),
            "receiver": address * self.base % self.base**self.n_hops
            + digits[range_starts],
            "keys": [pack_keys(keys[key_range]) for key_range in key_ranges],
            "tallies": [
                [pack_longs(row[key_range]) for row in values]
                for key_range in key_ranges
            ],
        }
        return pa.table(columns)


class _RequestGroup:
    """All requests sent to one address, summed by key."""

    def __init__(self, requests: pa.Table) -> None:
        self.address = requests["receiver"][0].as_py()
        self.senders = requests["sender"]
        keys = [unpack_keys(packed) for packed in requests["keys"].to_pylist()]
        self.offsets = lengths_to_offsets([len(sender_keys) for sender_keys in keys])
        self.keys, self.numbers = factorize_keys(np.concatenate(keys))
        columns = list(zip(*requests["tallies"].to_pylist()))
        self.sums = np.zeros((len(columns), len(self.keys)), dtype=np.int64)
        for sums, column in zip(self.sums, columns):
            np.add.at(
                sums,
                self.numbers,
                np.concatenate([unpack_longs(packed) for packed in column]),
            )

    def replies(self, results: np.ndarray) -> pa.Table:
        results_by_sender = np.split(
            results.take(self.numbers, axis=1), self.offsets[1:-1], axis=1
        )
        packed = [
            [pack_longs(row) for row in sender_results]
            for sender_results in results_by_sender
        ]
        return pa.table(
            {
                "receiver": self.senders,
                "sender": np.full(len(packed), self.address),
                "answers": packed,
            }
        )


def sum_by_key(
    blocks: DataFrame,
    n_blocks: int,
    count_fn: Callable[[dict], KeyCounts],
    finalize_fn: Callable[
        [np.ndarray, np.ndarray], np.ndarray
    ] = lambda keys, sums: sums,
    numbered: bool = False,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return packed per-key `answers` for each `block` that emits any keys. Decode them with `unpack_responses`.

    `count_fn` receives a block's row. `finalize_fn` maps keys and their global sums to rows of results. If
    `numbered` is set, an extra row assigns each key a unique ID, with smaller IDs for keys whose first sum is large.
    """
    n_hops = next(hops for hops in itertools.count(1) if fan_out**hops >= n_blocks)
    router = _Router(max(math.ceil(n_blocks ** (1 / n_hops)), 1), n_hops)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            address = xxhash.xxh32_intdigest(row["block"].to_bytes(8))
            yield from filter(
                len,
                router.requests(row["block"], address, 0, count_fn(row)).to_batches(),
            )
        release_memory()

    def build_responses(requests: pa.Table) -> pa.Table:
        group = _RequestGroup(requests)
        results = [finalize_fn(group.keys, group.sums)]
        if numbered:
            results.append(
                np.argsort(np.argsort(-group.sums[0], kind="stable"))
                * router.base**n_hops
                + group.address
            )
        return group.replies(np.vstack(results))

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _RequestGroup(requests).replies(
            unpack_responses(responses.sort_by("sender")["answers"].to_pylist())
        )

    def resolve_requests(requests: DataFrame, hop: int) -> DataFrame:
        def forward_partial_sums(received: pa.Table) -> pa.Table:
            group = _RequestGroup(received)
            return router.requests(
                group.address, group.address, hop, (group.keys, group.sums)
            )

        by_receiver = requests.groupBy("receiver")
        if hop == n_hops:
            return by_receiver.applyInArrow(build_responses, _RESPONSE_SCHEMA)
        responses = resolve_requests(
            by_receiver.applyInArrow(forward_partial_sums, _REQUEST_SCHEMA), hop + 1
        )
        return by_receiver.cogroup(responses.groupBy("receiver")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    by_block = resolve_requests(
        blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), 1
    ).groupBy(F.col("receiver").alias("block"))
    return by_block.agg(
        F.expr("sort_array(collect_list(struct(sender, answers))).answers AS answers")
    )


def unpack_responses(packed: Sequence[list[bytes]] | None) -> np.ndarray:
    """Decode a block's responses into rows of results, ordered like the keys it sent."""
    return (
        np.hstack([[*map(unpack_longs, rows)] for rows in packed])
        if packed
        else np.zeros((1, 0), dtype=np.int64)
    )


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the index of each input key among them."""
    # Sorting values is several times faster than argsort, so pack the indices into the low bits. The second sort
    # then only has to reorder keys that match in all the remaining bits.
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = order.take(np.argsort(sorted_keys, kind="stable"))
        sorted_keys = keys.take(order)
    is_run_start = run_starts(sorted_keys)
    codes = np.empty(len(keys), dtype=np.int32)
    codes[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_keys[is_run_start], codes
