"""Build an inverted index from trigrams to documents and run Boolean queries against it.

Each posting is a 64-bit bitmap over one block of document ids, so posting lists are merged and intersected with
bitwise aggregates. Even the most frequent trigram is spread across all blocks and never becomes a hot key.
"""

from collections.abc import Collection, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    limit_batch_bytes,
    to_byte_buffer,
    run_starts,
    iter_text_slices,
)
from hashmark.llm.tables import select_id_and_text
from hashmark.llm.trigram_queries import AllOf, Query, trigrams_of

BLOCK_BITS = 6
_BIT_OFFSET_MASK = (1 << BLOCK_BITS) - 1


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Index full texts as rows of `trigram`, `block` and `docs`, a bitmap of the block's documents with that trigram.

    All trigrams are indexed by default, as needed for a stored index serving future queries. If the queries are
    known, pass `trigrams` to skip posting lists they would never read. Rows with the same doc_id share a bit, and a
    null doc_id uses the bit of id 0, which can only add false positives.
    """
    codes = (
        None if trigrams is None else [_encode_trigram(trigram) for trigram in trigrams]
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(1 << 24, dtype=bool)
        trigram_mask[slice(None) if codes is None else codes] = True
        for batch in iter_text_slices(batches):
            yield _build_postings(
                batch["doc_id"].fill_null(0).to_numpy(), batch["text"], trigram_mask
            )

    limit_batch_bytes(docs.sparkSession)
    partial_postings = select_id_and_text(docs).mapInArrow(
        index_partition, "trigram int, block long, docs long"
    )
    return partial_postings.groupBy("trigram", "block").agg(
        F.bit_or("docs").alias("docs")
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` with a document matching any query, and `matches`, an array with one bitmap per query."""
    codes = sorted(
        _encode_trigram(trigram) for query in queries for trigram in trigrams_of(query)
    )
    block_postings = (
        index.filter(F.col("trigram").isin(codes))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "docs"))).alias(
                "postings"
            )
        )
    )
    matches = F.array(
        *(_query_bitmap(query, F.col("postings")) for query in queries)
    ).cast("array<long>")
    return block_postings.select("block", matches.alias("matches")).filter(
        F.exists("matches", lambda bitmap: bitmap != 0)
    )


def doc_block_id(doc_id: Column) -> Column:
    """Return the id of the block that contains a document's bit."""
    return F.shiftright(_indexed_id(doc_id), BLOCK_BITS)


def is_in_bitmap(doc_id: Column, bitmap: Column) -> Column:
    """Return whether a document's bit is set in its block's bitmap, or false if the bitmap is null."""
    return F.getbit(
        bitmap, _indexed_id(doc_id).bitwiseAND(_BIT_OFFSET_MASK).cast("int")
    ).eqNullSafe(1)


def _indexed_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(0))


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "big")


def _query_bitmap(query: Query, postings: Column) -> Column:
    if isinstance(query, bytes):
        return F.coalesce(
            F.try_element_at(postings, F.lit(_encode_trigram(query))), F.lit(0)
        )
    bitmaps = [_query_bitmap(subquery, postings) for subquery in query.parts]
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def _build_postings(
    doc_ids: np.ndarray, texts: pa.Array, trigram_mask: np.ndarray
) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    data = data.astype(np.int32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    positions = np.flatnonzero(trigram_mask[codes])
    rows = np.searchsorted(offsets, positions, side="right") - 1
    packed_pairs = np.sort(
        (codes[positions].astype(np.int64) << 32 | rows)[
            positions + 3 <= offsets[rows + 1]
        ]
    )
    trigrams = (packed_pairs >> 32).astype(np.int32)
    ids = doc_ids[packed_pairs & 0xFFFFFFFF]
    blocks = ids >> BLOCK_BITS
    group_starts = np.flatnonzero(run_starts(trigrams, blocks))
    bitmaps = np.bitwise_or.reduceat(
        np.int64(1) << (ids & _BIT_OFFSET_MASK), group_starts
    )
    return pa.record_batch(
        {
            "trigram": trigrams[group_starts],
            "block": blocks[group_starts],
            "docs": bitmaps,
        }
    )
