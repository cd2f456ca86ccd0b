"""Count tokens using each tokenizer's native library. Python workers return only counts, and no shuffle is needed."""

import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from hashmark.llm.batches import (
    split_ranges_by_size,
    apply_in_slices,
    limit_batch_bytes,
    lengths_to_offsets,
    to_object_array,
    segment_sums,
)
from hashmark.llm.vocabularies import (
    SAFE_SPLIT_PATTERN,
    SPLIT_PATTERN,
    parse_ranks,
    read_vocabulary,
    split_at_safe_spaces,
)

# Tokenizer libraries allocate hundreds of bytes per token in a call. Calls of this size fit in the CPU cache.
BYTES_PER_CALL = 1 << 10
MAX_CACHE_BYTES = 8 << 20
_SEGMENT_LENGTH = 1 << 16
_PROBE_TEXT = (
    "Of the 2 in the room, one is a man of the world and he was born in New York"
)


@dataclass(frozen=True)
class _TokenizerBackend:
    load: Callable[[bytes], object]
    lengths: Callable[[object, list[str]], Iterable[int]]
    adds_leading_space: bool = False


class _CachingTokenCounter:
    """Counts tokens by splitting texts into pieces and encoding only those whose token count is not cached."""

    def __init__(self, backend: _TokenizerBackend, max_cache_bytes: int):
        self.library = backend
        self.remembered_bytes = max_cache_bytes
        self.lengths: dict[str, int] = {}
        self.n_bytes = 0

    def count(self, tokenizer: object, texts: Iterable[str | None]) -> list[int]:
        pieces_by_text = [self._pieces(text or "") for text in texts]
        pieces = pa.concat_arrays(
            [pa.array([], pa.string()), *pieces_by_text]
        ).dictionary_encode()
        if self.n_bytes > self.remembered_bytes:
            self.lengths, self.n_bytes = {}, 0
        distinct = to_object_array(pieces.dictionary)
        uncached = [piece for piece in distinct if piece not in self.lengths]
        byte_sizes = np.array([len(piece.encode()) for piece in uncached])
        for batch in split_ranges_by_size(byte_sizes, BYTES_PER_CALL):
            self.lengths.update(
                zip(uncached[batch], self.library.lengths(tokenizer, uncached[batch]))
            )
        self.n_bytes += byte_sizes.sum()
        lengths = np.fromiter(map(self.lengths.get, distinct), dtype=np.int64)[
            pieces.indices.to_numpy()
        ]
        return segment_sums(
            lengths, lengths_to_offsets([*map(len, pieces_by_text)])
        ).tolist()

    def _pieces(self, text: str) -> pa.Array:
        """Split `text` at every safe space, prepending the space to the next piece unless the backend adds its own."""
        first, *rest = split_at_safe_spaces(text, _SEGMENT_LENGTH)
        segments = [first, *(segment[1:] for segment in rest)]
        pieces = pa.concat_arrays(
            [
                pa.array(SAFE_SPLIT_PATTERN.split(segment), pa.string())
                for segment in segments
            ]
        )
        if self.library.adds_leading_space:
            return pieces
        return pa.concat_arrays(
            [pieces[:1], pc.binary_replace_slice(pieces[1:], 0, 0, " ")]
        )


def _load_untruncated_tokenizer(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_tiktoken_encoding(content: bytes) -> Encoding:
    return Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(content),
        special_tokens={},
    )


_TOKENIZER_BACKENDS = {
    "json": _TokenizerBackend(
        _load_untruncated_tokenizer,
        lambda tokenizer, texts: map(
            len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ),
    ),
    "model": _TokenizerBackend(
        lambda content: SentencePieceProcessor(model_proto=content),
        lambda tokenizer, texts: map(len, tokenizer.encode(texts, num_threads=1)),
        adds_leading_space=True,
    ),
    "tiktoken": _TokenizerBackend(
        _load_tiktoken_encoding,
        lambda tokenizer, texts: map(len, map(tokenizer.encode_ordinary, texts)),
    ),
}


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_cache_bytes: int = MAX_CACHE_BYTES
) -> DataFrame:
    """Add or replace the `n_bytes` and `n_tokens` columns for `text`, using a .json, .model or .tiktoken tokenizer.

    No special tokens are added, and special-token strings within a text get the library's default handling. Texts are
    split at safe boundaries and the pieces are encoded in batches of similar byte size. Each task caches token counts
    for about `max_cache_bytes` of pieces. Tokenizers whose tokens span words have no safe boundaries and raise an error.

    Both counts are 0 for a null or empty text, and long texts are never truncated. Rows are counted independently,
    including duplicates. Other columns are preserved, and empty input gives empty output.
    """
    backend = _TOKENIZER_BACKENDS.get(tokenizer_path.rpartition(".")[2])
    if backend is None:
        raise ValueError(
            f"Expected a tokenizer file ending in one of {list(_TOKENIZER_BACKENDS)}: {tokenizer_path}"
        )
    spark = docs.sparkSession
    tokenizer = backend.load(read_vocabulary(spark, tokenizer_path))
    if _CachingTokenCounter(backend, 0).count(tokenizer, [_PROBE_TEXT]) != list(
        backend.lengths(tokenizer, [_PROBE_TEXT])
    ):
        raise ValueError(
            f"The tokens of {tokenizer_path} change when a text is cut between words."
        )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    counter = _CachingTokenCounter(backend, max_cache_bytes)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        # Each Spark task gets one core, but the library would otherwise start a thread for every core on the host.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return pa.array(
            counter.count(broadcast_tokenizer.value, to_object_array(texts)), pa.int64()
        )

    limit_batch_bytes(spark)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": F.arrow_udf(apply_in_slices(count_batch_tokens), "long")(
                "text"
            ),
        }
    )
