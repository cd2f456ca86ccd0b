"""Compressed encodings of integer and word lists for storage and shuffles."""

from collections.abc import Iterable

import numpy as np
import zstandard

# This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"


def pack_ints(values: np.ndarray | list[int]) -> bytes:
    """Compress unsigned 32-bit integers, splitting them into byte planes first to improve the compression ratio."""
    planes = np.asarray(values).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return planes.T.ravel().view("<u4")


def pack_longs(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, storing only as many byte planes as the largest value needs.

    Each plane is flushed as a separate block so that it is compressed using its own statistics.
    """
    values = np.ascontiguousarray(values).view("<u8")
    byte_width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    stream = zstandard.ZstdCompressor(1).compressobj(size=byte_width * len(values))
    planes = (
        plane.tobytes() for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]
    )
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, stream.flush()])


def unpack_longs(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), dtype=np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.ravel().view("<i8")


def pack_keys(keys: np.ndarray) -> list[bytes]:
    """Delta-encode mostly ascending 64-bit keys.

    Small deltas within a cluster of keys are stored separately from the large deltas between clusters.
    """
    deltas = np.diff(keys, prepend=np.uint64(0))
    is_small_delta = (deltas > 0) & (deltas < 1 << 32)
    return [pack_longs(deltas * is_small_delta), pack_longs(deltas[~is_small_delta])]


def unpack_keys(packed: list[bytes]) -> np.ndarray:
    deltas, large_deltas = map(unpack_longs, packed)
    deltas[deltas == 0] = large_deltas
    return np.cumsum(deltas.view(np.uint64))


def pack_words(words: Iterable[bytes]) -> bytes:
    """Compress a list of UTF-8 words. Sorted input compresses best."""
    return zstandard.compress(_SEPARATOR.join([*words, b""]), 3)


def unpack_words(packed: bytes) -> list[bytes]:
    return zstandard.decompress(packed).split(_SEPARATOR)[:-1]
