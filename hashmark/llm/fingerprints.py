"""Compare fingerprints across shards, and return to each shard a flag for every entry it sent.

A key is a bucket number followed by 32 bits, and an entry is a record whose `key` field holds those bits. Entries
are packed into one message per receiver, and a shard sends to at most `fan_out` receivers. With more buckets than
that, the receivers act as relays: each compares the entries of about `fan_out` senders, forwards one entry per
fingerprint, and ORs the returned flags with its own. The message count thus grows linearly with the shard count
rather than quadratically, and even a fingerprint present in every shard reaches a task at most `fan_out` times.
"""

import itertools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.llm.batches import to_binary_array, to_byte_buffer, run_starts

# Each hop adds a shuffle, which only pays off once a message would otherwise hold just a few dozen entries.
FAN_OUT = 16_384
REQUEST_SCHEMA = "sender int, receiver int, buckets binary, entries binary"
_RESPONSE_SCHEMA = "asker int, answerer int, flags binary"


class ComparisonResult(NamedTuple):
    """The representative entry of each fingerprint in key order, and each entry's fingerprint index and flag."""

    representatives: np.ndarray
    numbers: np.ndarray
    flags: np.ndarray


class Route(NamedTuple):
    """A routing scheme with `n_hops`-digit addresses. Each hop shifts a sender digit out and a bucket digit in."""

    base: int
    n_hops: int

    @classmethod
    def between(cls, n_shards: int, fan_out: int = FAN_OUT) -> "Route":
        """Return the route with the fewest hops that has at least one bucket per shard."""
        n_hops = next(hops for hops in itertools.count(1) if fan_out**hops >= n_shards)
        min_base = math.floor(n_shards ** (1 / n_hops))
        return cls(
            next(
                base for base in itertools.count(min_base) if base**n_hops >= n_shards
            ),
            n_hops,
        )

    @property
    def n_buckets(self) -> int:
        return self.base**self.n_hops

    def questions(
        self, sender: int, keys: np.ndarray, entries: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Build `REQUEST_SCHEMA` rows from entries sorted by key. On the last hop, the receiver is their bucket."""
        buckets = (keys >> np.uint64(32)).astype(np.int32)
        digits = buckets // self.base ** (self.n_hops - hop) % self.base
        message_starts = np.flatnonzero(run_starts(digits))
        offsets = np.append(message_starts, len(keys))
        columns = {
            "sender": np.full(len(message_starts), sender, dtype=np.int32),
            "receiver": sender * self.base % self.n_buckets + digits[message_starts],
            "buckets": to_binary_array(
                buckets, offsets if hop < self.n_hops else np.zeros_like(offsets)
            ),
            "entries": to_binary_array(entries, offsets),
        }
        return pa.table(columns)


class _RequestGroup:
    """The requests sent to one receiver, and the result of comparing their entries."""

    def __init__(
        self,
        requests: pa.Table,
        entry_dtype: np.dtype,
        compare: Callable[..., ComparisonResult],
    ) -> None:
        self.questions = requests
        self.address = requests["receiver"][0].as_py()
        data, offsets = to_byte_buffer(requests["entries"])
        self.entries = data.view(entry_dtype)
        self.offsets = offsets // entry_dtype.itemsize
        explicit_buckets = to_byte_buffer(requests["buckets"])[0].view(np.int32)
        buckets = (
            explicit_buckets.astype(np.uint64)
            if len(explicit_buckets)
            else np.uint64(self.address)
        )
        self.keys = buckets << np.uint64(32) | self.entries["key"]
        self.comparison = compare(self.keys, self.entries)

    def answers(self, flags: np.ndarray) -> pa.Table:
        senders = self.questions["sender"]
        receivers = self.questions["receiver"]
        return pa.table(
            {
                "asker": senders,
                "answerer": receivers,
                "flags": to_binary_array(flags, self.offsets),
            }
        )


def route_and_compare(
    requests: DataFrame,
    route: Route,
    entry_dtype: np.dtype,
    compare: Callable[[np.ndarray, np.ndarray], ComparisonResult],
    hop: int = 1,
) -> DataFrame:
    """Return the `asker` and packed `flags` for each request. An entry is flagged if any hop's comparison flags it.

    `compare` receives keys and their entries. The representatives it selects must not depend on the input order.
    """

    def respond(received: pa.Table) -> pa.Table:
        group = _RequestGroup(received, entry_dtype, compare)
        return group.answers(group.comparison.flags)

    def forward_requests(received: pa.Table) -> pa.Table:
        group = _RequestGroup(received, entry_dtype, compare)
        representatives = group.comparison.representatives
        return route.questions(
            group.address,
            group.keys[representatives],
            group.entries[representatives],
            hop + 1,
        )

    def merge_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        group = _RequestGroup(received, entry_dtype, compare)
        return group.answers(
            group.comparison.flags | unpack_flags(responses)[group.comparison.numbers]
        )

    by_receiver = requests.groupBy("receiver")
    if hop == route.n_hops:
        return by_receiver.applyInArrow(respond, _RESPONSE_SCHEMA)
    next_hop_responses = route_and_compare(
        by_receiver.applyInArrow(forward_requests, REQUEST_SCHEMA),
        route,
        entry_dtype,
        compare,
        hop + 1,
    )
    return by_receiver.cogroup(next_hop_responses.groupBy("asker")).applyInArrow(
        merge_responses, _RESPONSE_SCHEMA
    )


def unpack_flags(responses: pa.Table) -> np.ndarray:
    """Unpack the flags from the responses to one sender, in the order of its entries."""
    return to_byte_buffer(responses.sort_by("answerer")["flags"])[0].view(bool)
