"""Load tokenizer files and split text at boundaries that do not change its tokenization."""

import base64
import os
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from hashmark.toolkit import files

MAX_VOCABULARY_BYTES = 64 << 20
# Pre-tokenization pattern for the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A single space between letters, digits or basic punctuation. Brackets are excluded because special tokens end in them.
# Tokenizers that split on whitespace never produce a token spanning such a boundary.
SAFE_SPLIT_PATTERN = re.compile(r" (?<=[\w!-;?] )(?=[\w!-;?])")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(
    spark: SparkSession, path: str, max_bytes: int = MAX_VOCABULARY_BYTES
) -> bytes:
    """Read a tokenizer file, checking that it is small enough to broadcast. Paths without a scheme are local."""
    file_system, hadoop_path = files.get_fs_and_path(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    )
    if file_system.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(
            f"{path} has over {max_bytes} bytes, too many for a tokenizer file."
        )
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a mapping from token to id."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }


def split_at_safe_spaces(text: str, chunk_size: int) -> Iterator[str]:
    """Split text before a safe space about every `chunk_size` characters. Spans with no safe space are not split."""
    start = 0
    while boundary := SAFE_SPLIT_PATTERN.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
