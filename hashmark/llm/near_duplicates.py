"""Cluster near-duplicates with a multi-index Hamming join on MinHash signatures (Norouzi, Punjani and Fleet, 2012).

1. Deduplicate documents with identical shingle sets, using the smallest doc_id as the representative.
2. Split each signature into radius // 2 + 1 chunks. By the pigeonhole principle, two signatures within the radius
   differ in at most one symbol of some chunk. Generating one join key per omitted symbol covers those mismatches, so
   every such pair shares a key.
3. Group signatures that share a key and are within the radius into candidate clusters.
4. Verify edges within each candidate cluster on the full shingle sets, and return their connected components.

The principle holds for any assignment of symbols to chunks, so an oversized bucket can be split on the keys of a
different assignment without losing any pair within the radius. An oversized candidate cluster is split by prefix
filtering on its members' rarest shingles, without losing any pair that meets the similarity threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    to_binary_array,
    limit_batch_bytes,
    to_object_array,
    iter_text_slices,
)
from hashmark.llm.components import connected_components
from hashmark.llm.group_links import MAX_BLOCK_MEMBERS, find_spanning_edges
from hashmark.llm.minhash import (
    SYMBOL_DTYPE,
    JaccardCriterion,
    HammingCriterion,
    hamming_radius,
    shingle_sets,
    compute_signatures,
)
from hashmark.llm.prefix_filter import split_by_prefixes
from hashmark.llm.tables import (
    column,
    select_id_and_text,
    materialize_bucketed,
    get_shuffle_partitions,
)
from hashmark.toolkit.joins import broadcast_if_small, hint_by_size, null_safe_join
from hashmark.toolkit.scratch import materialize

# Full shingle sets are large, so even groups of only a few blocks are prefix-filtered before comparison.
SKEW_THRESHOLD_SET_BLOCKS = 2


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    n_hashes: int = 128,
    false_negative_rate: float = 1e-6,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest doc_id in the cluster) and `kept` for each row.

    Two documents match if the Jaccard similarity of their shingle sets is at least `similarity`. There are no false
    positives. The Hamming radius is chosen so that a pair exactly at the threshold is missed with probability
    `false_negative_rate`, and more similar pairs far less often.

    Null texts and texts with no words match nothing. A text shorter than one shingle is treated as a single shingle,
    and long texts are not truncated. Rows with the same doc_id count as one document, but each gets an output row.
    Rows with a null doc_id match nothing and are kept. Other columns are ignored, and empty input gives empty output.
    """
    radius = hamming_radius(n_hashes, similarity, false_negative_rate)
    if n_hashes < 3 * (radius // 2 + 1):
        raise ValueError(
            f"{n_hashes} hashes leave too little to join on at a similarity of {similarity}."
        )
    limit_batch_bytes(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketches = materialize(
        _compute_sketches(texts, shingle_words, n_hashes), "sketches"
    )
    representative = F.min(
        F.struct(F.col("doc_id").alias("id"), F.col("signature").alias("payload"))
    ).alias("first")
    distinct_sets = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(representative)
    )
    distinct_sets = materialize_bucketed(
        _repartition_for_bucketing(distinct_sets.select("digest", "first.*"), "id"),
        "distinct-sets",
        "id",
    )

    signatures = distinct_sets.drop("digest")
    candidate_clusters = connected_components(
        find_hamming_edges(signatures, n_hashes, radius, block_members)
    )
    candidate_ids = candidate_clusters.selectExpr(
        "explode(array(id, root)) AS doc_id"
    ).distinct()
    candidate_texts = _repartition_for_bucketing(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"), "doc_id"
    ).distinct()
    candidate_sets = materialize_bucketed(
        _compute_shingle_sets(candidate_texts, shingle_words), "shingle-sets", "id"
    )
    criterion = JaccardCriterion(Fraction(similarity).limit_denominator(1_000_000))
    members = candidate_clusters.selectExpr("root AS leader", "id")

    def split_skewed_groups(skewed_members: DataFrame, _: int) -> DataFrame:
        return split_by_prefixes(skewed_members, candidate_sets, criterion.similarity)

    edges = find_spanning_edges(
        members,
        candidate_sets,
        criterion,
        block_members,
        split_skewed_groups,
        SKEW_THRESHOLD_SET_BLOCKS,
    )
    components = connected_components(edges)

    digest_roots = distinct_sets.join(components, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("root")
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("root", "doc_id"))
    clustered = null_safe_join(sketches, digest_roots, ["digest"], "left").withColumn(
        "component_id", component_id
    )
    return clustered.selectExpr(
        "doc_id", "n_shingles", "component_id", "component_id <=> doc_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, preserving all columns regardless of their names.

    Rows that share a doc_id are deduplicated to the one whose text sorts first in code point order, nulls first.
    Ties are broken by the row's JSON representation.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, similarity).filter(
        F.isnotnull("doc_id")
    )
    id_summary = clusters.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_summary.filter("NOT kept OR n_rows > 1"), "copies")
    unique_docs = docs.join(
        hint_by_size(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_id_docs = docs.join(
        hint_by_size(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    columns = [column(name) for name in docs.columns]
    first_row = F.min_by(
        F.struct(*columns), F.struct("text", F.to_json(F.struct(*columns)))
    ).alias("first")
    return unique_docs.select(*columns).union(
        repeated_id_docs.groupBy("doc_id").agg(first_row).select("first.*")
    )


def find_hamming_edges(
    signed: DataFrame,
    n_hashes: int,
    radius: int,
    block_members: int = MAX_BLOCK_MEMBERS,
) -> DataFrame:
    """Return edges that connect all ids whose signatures (`payload`) differ in at most `radius` symbols."""
    # Near-duplicates share most keys. Merge buckets with the same leader to compare them once, not once per key.
    members = (
        _assign_candidate_buckets(signed, n_hashes, radius)
        .filter("id != lowest")
        .selectExpr("lowest AS leader", "id")
        .distinct()
    )
    split_fn = partial(split_by_chunks, signed=signed, n_hashes=n_hashes, radius=radius)
    return find_spanning_edges(
        materialize(members, "bucket-members"),
        signed,
        HammingCriterion(radius),
        block_members,
        split_fn,
    )


def split_by_chunks(
    members: DataFrame, turn: int, signed: DataFrame, n_hashes: int, radius: int
) -> DataFrame:
    """Split each `leader` group into subgroups (`part`) so that any two members within `radius` share a subgroup.

    `turn` seeds the permutation that assigns symbols to chunks, so each iteration uses different chunks. Members
    that share no key with another member are dropped.
    """
    positions = (
        np.random.default_rng(turn).permutation(n_hashes) * SYMBOL_DTYPE.itemsize + 1
    )
    symbols_sql = ", ".join(
        f"substring(payload, {position}, {SYMBOL_DTYPE.itemsize})"
        for position in positions
    )
    permuted = members.join(signed, "id").selectExpr(
        "leader", "id", f"concat({symbols_sql}) AS payload"
    )
    # Buckets of templated documents overlap little, so only merge those with the same minimum and maximum id.
    subgroups = _assign_candidate_buckets(
        permuted, n_hashes, radius, "leader"
    ).selectExpr("leader", "id", "xxhash64(lowest, highest) part")
    return subgroups.distinct().join(members, ["leader", "id"])


def _assign_candidate_buckets(
    signed: DataFrame, n_hashes: int, radius: int, *group_cols: str
) -> DataFrame:
    """Return a row per `id` and key shared within its `group_cols` group, with the key's `lowest` and `highest` id."""
    # The keys are many times larger than the signatures, so repartition before exploding.
    keys = _chunk_keys(
        _repartition_for_bucketing(signed, "id"), n_hashes, radius // 2 + 1, *group_cols
    )
    buckets = keys.groupBy("key").agg(
        F.min("id").alias("lowest"), F.max("id").alias("highest")
    )
    return null_safe_join(keys, buckets.filter("lowest < highest"), ["key"])


def _repartition_for_bucketing(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` into one partition per table bucket, so that each task writes a single file."""
    return df.repartition(get_shuffle_partitions(df), key)


def _chunk_keys(
    signed: DataFrame, n_hashes: int, n_chunks: int, *group_cols: str
) -> DataFrame:
    """Generate one join key per signature symbol by hashing `group_cols`, its position and the rest of its chunk."""
    width = SYMBOL_DTYPE.itemsize
    chunks = np.array_split(np.arange(n_hashes) * width + 1, n_chunks)
    gaps_sql = ", ".join(
        f"({chunk[0]}, {gap}, {chunk[-1]})" for chunk in chunks for gap in chunk
    )
    remainder_sql = f"substring(payload, first, gap - first), substring(payload, gap + {width}, last - gap)"
    exploded = signed.selectExpr(
        *group_cols, "id", "payload", f"inline(array({gaps_sql})) AS (first, gap, last)"
    )
    return exploded.selectExpr(
        f"xxhash64({', '.join([*group_cols, 'gap', remainder_sql])}) AS key",
        *group_cols,
        "id",
    )


def _compute_sketches(texts: DataFrame, shingle_words: int, n_hashes: int) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            symbols = compute_signatures(shingles, offsets, n_hashes).ravel()
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    *map(
                        xxhash.xxh3_128_digest,
                        to_object_array(to_binary_array(shingles, offsets)),
                    )
                ],
                "signature": to_binary_array(
                    symbols, np.arange(len(offsets)) * n_hashes
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            payloads = to_binary_array(*shingle_sets(batch["text"], shingle_words))
            yield pa.record_batch({"id": batch["doc_id"], "payload": payloads})

    return texts.mapInArrow(shingle_batches, "id long, payload binary")
