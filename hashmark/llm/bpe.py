"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Texts are pre-tokenized one block of documents at a time. Each block is dictionary-encoded: it is stored as its
   distinct words plus the word index at every position.
2. The words of all blocks are hash-partitioned into buckets, where each distinct word is encoded.
3. The token ids are shuffled back, joined to their block, and reassembled by position.

A word therefore enters the shuffle once per block regardless of its frequency, so no word is a hot key. The
positions, which are most of the data, are never shuffled. The bucket count scales with the number of distinct words,
far more slowly than the corpus, so a block has many words per bucket and they are shuffled in packed form.
"""

import itertools
import math
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from hashmark.llm.batches import (
    split_ranges_by_size,
    to_binary_array,
    byte_lengths,
    limit_batch_bytes,
    lengths_to_offsets,
    to_object_array,
    to_byte_buffer,
    release_memory,
    run_starts,
    iter_text_slices,
)
from hashmark.llm.packing import pack_ints, pack_words, unpack_ints, unpack_words
from hashmark.llm.tables import (
    select_id_and_text,
    materialize_bucketed,
    get_shuffle_partitions,
)
from hashmark.llm.vocabularies import (
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    split_at_safe_spaces,
)

BLOCK_BYTES = 8 << 20
BUCKET_WORDS = 250_000
# One in this many words is sampled by hash as a probe. The distinct probe count determines the number of buckets.
_WORDS_PER_PROBE = 256
# Blocks are stored and joined to their token ids in groups of this size, keeping files large and joined rows bounded.
_BLOCKS_PER_PARTITION = 16
_PIECE_LENGTH = 1 << 16
_POSITIONS_PER_CHUNK = 1 << 18
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_BLOCK_SCHEMA = "doc_ids array<long>, n_positions binary, positions binary, n_words int, words binary, probes array<long>"


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    block_bytes: int = BLOCK_BYTES,
    bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Return each `doc_id` with the token `ids` of its full `text`, matching tiktoken's output for the rank file.

    A task holds about `block_bytes` of text, or the token ids of up to about `bucket_words` distinct words.

    Special-token strings are treated as ordinary text. A null or empty text yields no ids, and a text larger than
    `block_bytes` produces a larger block. Every input row yields one output row, even with a null or duplicate
    doc_id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _encode_blocks(docs, ranks_path, block_bytes, bucket_words).mapInArrow(
        _reassemble_documents, _ENCODED_SCHEMA
    )


def encode_and_decode(
    docs: DataFrame,
    ranks_path: str,
    block_bytes: int = BLOCK_BYTES,
    bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents`. Chaining them would need two Python workers per task."""
    tokens_broadcast = docs.sparkSession.sparkContext.broadcast(
        load_token_bytes(docs.sparkSession, ranks_path)
    )

    def reassemble_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _reassemble_documents(batches):
            yield batch.append_column(
                "decoded", _decode_ids(batch["ids"], tokens_broadcast.value)
            )

    blocks = _encode_blocks(docs, ranks_path, block_bytes, bucket_words)
    return blocks.mapInArrow(
        reassemble_and_decode, f"{_ENCODED_SCHEMA}, decoded binary"
    )


def _encode_blocks(
    docs: DataFrame, ranks_path: str, block_bytes: int, bucket_words: int
) -> DataFrame:
    """Return one row per block with its doc ids, its positions and the token ids of its distinct words."""
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    split_pattern = _compile_split_pattern()
    ranks = parse_ranks(read_vocabulary(spark, ranks_path))
    word_encoder = Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder_broadcast = spark.sparkContext.broadcast(word_encoder)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _group_into_blocks(
            iter_text_slices(batches, max(block_bytes // 8, 1)), block_bytes
        ):
            yield _build_block_row(rows, split_pattern)
            release_memory()

    # Block contents and ids depend on how the input rows arrive, so materialize them before two steps read them.
    blocks = (
        select_id_and_text(docs)
        .mapInArrow(build_blocks, _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    blocks = materialize_bucketed(
        blocks.withColumn("part", _block_partition_id("block")), "word-blocks", "part"
    )
    n_probes = (
        blocks.select(F.explode("probes").alias("probe"))
        .agg(F.approx_count_distinct("probe"))
        .first()[0]
    )
    n_buckets = max(
        math.ceil(n_probes * _WORDS_PER_PROBE / bucket_words),
        get_shuffle_partitions(docs),
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, words in zip(batch["block"].to_pylist(), batch["words"]):
                yield _split_words_by_bucket(
                    block_id, unpack_words(words.as_py()), n_buckets
                )
        release_memory()

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_cache: dict[bytes, list[int]] = {}
        for batch in batches:
            yield _encode_bucket_words(batch, word_cache, encoder_broadcast.value)
        word_cache.clear()
        release_memory()

    encoded = (
        blocks.filter(F.col("n_words") > 0)
        .select("block", "words")
        .mapInArrow(
            assign_buckets, "bucket int, owner long, numbers binary, words binary"
        )
        .groupBy("bucket")
        .applyInArrow(
            encode_bucket, "owner long, numbers binary, n_ids binary, ids binary"
        )
    )
    encoded_by_partition = encoded.groupBy(
        _block_partition_id("owner").alias("part")
    ).agg(F.collect_list(F.struct("*")).alias("encoded"))
    block_encodings = F.filter(
        "encoded", lambda entry: entry["owner"] == F.col("block")
    ).alias("encoded")
    return blocks.join(encoded_by_partition, "part", "left").select(
        "doc_ids", "n_positions", "positions", block_encodings
    )


def load_token_bytes(spark: SparkSession, ranks_path: str) -> pa.Table:
    """Load a rank file as a lookup table of token `id` and `bytes`."""
    ranks = parse_ranks(read_vocabulary(spark, ranks_path))
    return pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks.keys(), pa.large_binary()),
        }
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace the `decoded` column with the bytes that the token `ids` decode to.

    The token lookup table is broadcast and hash-joined to the ids within each batch, which preserves their order
    without a shuffle. Null or empty ids decode to empty bytes. An id missing from the table raises an error.
    Duplicate rows and other columns are preserved, and empty input returns an empty DataFrame.
    """
    spark = encoded.sparkSession
    limit_batch_bytes(spark)
    tokens_broadcast = spark.sparkContext.broadcast(load_token_bytes(spark, ranks_path))

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_ids(ids, tokens_broadcast.value)

    return encoded.withColumn("decoded", decode_udf(F.col("ids").cast("array<int>")))


def _decode_ids(ids: pa.ListArray, tokens: pa.Table) -> pa.Array:
    matches = pc.index_in(ids.flatten(), tokens["id"])
    if matches.null_count:
        raise ValueError(
            f"The rank file has no token {ids.flatten().filter(matches.is_null())[0]}."
        )
    data, offsets = to_byte_buffer(tokens["bytes"].take(matches))
    return to_binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )


def _block_partition_id(block_col: str) -> Column:
    return F.expr(f"{block_col} DIV {_BLOCKS_PER_PARTITION}")


@cache
def _compile_split_pattern() -> re.Pattern:
    """Compile the split pattern using tiktoken's own character classes, since these vary by Unicode version."""
    characters = "".join(
        map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000)))
    )
    single_bytes = {bytes([value]): value for value in range(256)}

    def expand_char_class(name: str) -> str:
        matcher = Encoding(
            name, pat_str=f"{name}+", mergeable_ranks=single_bytes, special_tokens={}
        )
        code_points = np.array(
            [*map(ord, bytes(matcher.encode_ordinary(characters)).decode())]
        )
        is_start = run_starts(code_points - np.arange(len(code_points)))
        return "".join(
            rf"\U{low:08x}-\U{high:08x}"
            for low, high in zip(
                code_points[is_start], code_points[np.roll(is_start, -1)]
            )
        )

    classes = {name: expand_char_class(name) for name in (r"\s", r"\p{L}", r"\p{N}")}
    pattern = SPLIT_PATTERN.replace("".join(classes), "".join(classes.values()))
    for name, char_ranges in {**classes, r"\S": "^" + classes[r"\s"]}.items():
        pattern = pattern.replace(name, f"[{char_ranges}]")
    return re.compile(pattern)


def _group_into_blocks(
    slices: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in slices:
        buffer.append(batch)
        size += byte_lengths(batch["text"]).sum() + 16 * len(batch)
        if size >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pre_tokenize(
    texts: pa.ChunkedArray, split_pattern: re.Pattern
) -> tuple[pa.Array, list[int]]:
    """Return the pre-tokens of all texts in order, and the pre-token count of each text."""
    by_text = [
        [
            pa.array(split_pattern.findall(piece), pa.binary())
            for piece in split_at_safe_spaces(text.as_py(), _PIECE_LENGTH)
        ]
        for text in texts
    ]
    return pa.concat_arrays([*itertools.chain.from_iterable(by_text)]), [
        sum(map(len, pieces)) for pieces in by_text
    ]


def _build_block_row(rows: pa.Table, split_pattern: re.Pattern) -> pa.RecordBatch:
    """Build a block's single row: its doc ids, its distinct words, and the word index at each position."""
    pre_tokens, n_positions = _pre_tokenize(rows["text"], split_pattern)
    pre_tokens = pre_tokens.dictionary_encode()
    positions = pre_tokens.indices.to_numpy()
    lexical_order = pc.sort_indices(pre_tokens.dictionary).to_numpy()
    # Sort by descending frequency, breaking ties lexicographically, so that both positions and words pack tightly.
    order = lexical_order[
        np.argsort(-np.bincount(positions)[lexical_order], kind="stable")
    ]
    words = to_object_array(pre_tokens.dictionary.take(order))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64).view(
        np.int64
    )
    columns = {
        "doc_ids": pa.ListArray.from_arrays(
            [0, len(rows)], rows["doc_id"].combine_chunks()
        ),
        "n_positions": [pack_ints(n_positions)],
        "positions": [pack_ints(np.argsort(order).astype(np.uint32)[positions])],
        "n_words": pa.array([len(order)], pa.int32()),
        "words": [pack_words(words)],
        "probes": pa.array(
            [hashes[hashes % _WORDS_PER_PROBE == 0]], pa.list_(pa.int64())
        ),
    }
    return pa.record_batch(columns)


def _split_words_by_bucket(
    block_id: int, words: list[bytes], n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a block's words into one row per non-empty bucket, with their indices delta-encoded."""
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, words), dtype=np.int64) % n_buckets
    )
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_starts(buckets[order]))
    indices_by_bucket = np.split(order, bucket_starts[1:])
    columns = {
        "bucket": buckets[order[bucket_starts]].astype(np.int32),
        "owner": np.full(len(indices_by_bucket), block_id),
        "numbers": [
            pack_ints(np.diff(indices, prepend=0)) for indices in indices_by_bucket
        ],
        "words": [
            pack_words(map(words.__getitem__, indices.tolist()))
            for indices in indices_by_bucket
        ],
    }
    return pa.record_batch(columns)


def _encode_bucket_words(
    batch: pa.RecordBatch, word_cache: dict[bytes, list[int]], encoder: Encoding
) -> pa.RecordBatch:
    """Replace each row's words with token ids. `word_cache` holds the words already encoded in this bucket."""
    n_ids, ids = [], []
    for packed in to_object_array(batch["words"]):
        words = unpack_words(packed)
        word_cache.update(
            {
                word: encoder.encode_ordinary(word.decode())
                for word in words
                if word not in word_cache
            }
        )
        ids_by_word = [word_cache[word] for word in words]
        n_ids.append(pack_ints([*map(len, ids_by_word)]))
        ids.append(pack_ints([*itertools.chain.from_iterable(ids_by_word)]))
    return pa.record_batch(
        {
            "owner": batch["owner"],
            "numbers": batch["numbers"],
            "n_ids": n_ids,
            "ids": ids,
        }
    )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the token ids of every document in each encoded block."""

    def unpack_field(block: dict, name: str) -> list[np.ndarray]:
        return [unpack_ints(entry[name]) for entry in block["encoded"] or ()] or [
            np.zeros(0, dtype=np.uint32)
        ]

    for block in (block for batch in batches for block in batch.to_pylist()):
        word_indices = np.concatenate(
            [np.cumsum(deltas) for deltas in unpack_field(block, "numbers")]
        )
        n_ids, ids = (
            np.concatenate(unpack_field(block, name)).astype(np.int32)
            for name in ("n_ids", "ids")
        )
        ids_by_word = pa.ListArray.from_arrays(lengths_to_offsets(n_ids), ids).take(
            np.argsort(word_indices)
        )
        n_positions = unpack_ints(block["n_positions"])
        positions = unpack_ints(block["positions"])
        offsets = lengths_to_offsets(n_positions)
        for doc_slice in split_ranges_by_size(n_positions, _POSITIONS_PER_CHUNK):
            ids_by_position = ids_by_word.take(
                positions[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            )
            doc_offsets = ids_by_position.offsets.take(
                lengths_to_offsets(n_positions[doc_slice])
            )
            ids_by_doc = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"][doc_slice], pa.int64()),
                    "ids": ids_by_doc,
                }
            )
    release_memory()
