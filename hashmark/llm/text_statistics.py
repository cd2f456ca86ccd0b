"""Per-document text statistics used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.llm.batches import apply_in_slices, run_starts, segment_sums
from hashmark.llm.words import TokenizedTexts

REPEAT_WINDOW = 5
SHORT_WORD_BYTES = 3
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_punctuation": string.punctuation,
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_top_word",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for a null or empty text.

    - `n_words`, `n_short_words`: all words, and words of at most `SHORT_WORD_BYTES` bytes.
    - `word_chars`: total code points in words.
    - `n_top_word`: occurrences of the most frequent word.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a 5-gram that repeats within the text, including its first occurrence.
    - `n_symbols`, `n_capitals`, `n_punctuation`: characters in `#*$%&|<>`, ASCII capitals and ASCII punctuation.
    """
    return F.arrow_udf(
        apply_in_slices(count_statistics),
        ", ".join(f"{name} long" for name in STATISTICS),
    )(text)


def count_statistics(texts: pa.Array) -> pa.Array:
    """Compute the `text_statistics` structs for a batch of texts."""
    words = TokenizedTexts(texts)
    is_char_start = words.in_word & (words.data & 0xC0 != 0x80)
    window_starts = words.window_starts(REPEAT_WINDOW)
    repeat_starts = window_starts[
        _count_occurrences(
            words.window_hashes(window_starts, REPEAT_WINDOW),
            words.text_of[window_starts],
        )
        > 1
    ]
    top_word_counts = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(
        top_word_counts, words.text_of, _count_occurrences(words.hashes, words.text_of)
    )
    counts = {
        "n_words": words.counts,
        "word_chars": segment_sums(is_char_start, words.byte_offsets),
        "n_short_words": segment_sums(
            words.ends - words.starts <= SHORT_WORD_BYTES, words.offsets
        ),
        "n_top_word": top_word_counts,
        **_count_lines(texts),
        "n_repeat_words": segment_sums(
            words.covered(repeat_starts, REPEAT_WINDOW), words.offsets
        ),
    }
    data = words.data.tobytes()
    for name, characters in _CHARACTER_CLASSES.items():
        mask = data.translate(bytes(chr(value) in characters for value in range(256)))
        counts[name] = segment_sums(
            np.frombuffer(mask, dtype=np.uint8), words.byte_offsets
        )
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def _count_occurrences(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Count how often each hash occurs within its own text."""
    keys = hashes + text_ids.astype(np.uint64)
    order = np.argsort(keys)
    run_lengths = np.diff(np.flatnonzero(run_starts(keys[order])), append=len(keys))
    occurrences = np.empty(len(keys), dtype=np.int64)
    occurrences[order] = np.repeat(run_lengths, run_lengths)
    return occurrences


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    text_ids = pc.list_parent_indices(lines_by_text).filter(has_word).to_numpy()
    keys = np.sort(
        text_ids << 32 | lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return {
        "n_lines": np.bincount(text_ids, minlength=len(texts)),
        "n_dup_lines": np.bincount(keys[~run_starts(keys)] >> 32, minlength=len(texts)),
    }
