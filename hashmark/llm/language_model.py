"""Naive Bayes language classifier over hashed byte n-grams, trained on all labelled documents."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    apply_in_slices,
    limit_batch_bytes,
    to_byte_buffer,
    segment_sums,
    iter_text_slices,
)
from hashmark.toolkit.joins import collect_summary
from hashmark.toolkit.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
NGRAM_ORDERS = (2, 4)
BUCKET_BITS = 16
SMOOTHING = 0.5
# Fraction of a text that may be in any language, such as names, quotations and code.
FOREIGN_SHARE = 0.05
# Lowercases A-Z and maps non-letter ASCII to spaces, since it carries little language signal.
_LETTER_TRANSLATION_TABLE = bytes(
    value if value >= 0x80 or chr(value).isalpha() else 0x20 for value in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the n-gram buckets, with one row per language. The last row is `und`."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_language_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit the model by counting the n-grams of each full `text` by `lang`. Rows where either is null are ignored.

    An extra class, `und`, represents all other languages with a uniform n-gram distribution. A known language
    scores above it on text in that language and below it on foreign text. Rows labelled `und` are not counted.

    Each task pre-aggregates its counts into 2¹⁶ buckets per language. Raises an error if there are more
    than `max_languages` languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(int)
        for batch in iter_text_slices(batches):
            for lang in batch["lang"].unique():
                for buckets, _ in _hash_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    counts_by_lang[lang.as_py()] += np.bincount(
                        buckets, minlength=1 << BUCKET_BITS
                    )
        for lang, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero)),
                    "bucket": nonzero,
                    "n": counts[nonzero],
                }
            )

    limit_batch_bytes(docs.sparkSession)
    labelled_df = (
        docs.select("lang", "text").dropna().filter(F.col("lang") != UNDETERMINED)
    )
    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "lang string, bucket long, n long"
    )
    totals_df = materialize(
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "ngrams"
    )
    labels = collect_summary(
        totals_df.select("lang").distinct(), "languages", max_languages
    )
    languages = sorted(row.lang for row in labels)
    counts = np.full((len(languages) + 1, 1 << BUCKET_BITS), SMOOTHING)
    totals_table = totals_df.toArrow()
    lang_indices = pc.index_in(
        totals_table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, totals_table["bucket"].to_numpy()] += totals_table[
        "n"
    ].to_numpy()
    lang_probs = counts / counts.sum(axis=1, keepdims=True)
    mixture_probs = (1 - FOREIGN_SHARE) * lang_probs + FOREIGN_SHARE * lang_probs.mean(
        axis=0
    )
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(mixture_probs).astype(np.float32)
    )


def text_likelihoods(
    spark: SparkSession, model: LanguageModel, text: Column | str
) -> Column:
    """Return the full text's likelihood per language, normalized to sum to 1. Uniform for text without letters."""
    broadcast_log_probs = spark.sparkContext.broadcast(model.log_probabilities)

    def compute_likelihoods(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(texts), len(broadcast_log_probs.value)))
        for buckets, offsets in _hash_ngrams(texts):
            for lang_index, log_probabilities in enumerate(broadcast_log_probs.value):
                log_likelihoods[:, lang_index] += segment_sums(
                    log_probabilities.take(buckets), offsets, np.float64
                )
        # Correct for overlap: each byte is in sum(NGRAM_ORDERS) n-grams, which naive Bayes would treat as independent.
        scaled = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            / sum(NGRAM_ORDERS)
        )
        scaled /= scaled.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(broadcast_log_probs.value), scaled.ravel()
        )

    limit_batch_bytes(spark)
    return F.arrow_udf(apply_in_slices(compute_likelihoods), "array<double>")(text)


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash buckets of all n-grams containing a letter, and the per-text offsets."""
    padding = " " * (max(NGRAM_ORDERS) - 1)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(padding, texts.cast(pa.string()), padding, "")
    )
    letters = np.frombuffer(
        data.tobytes().translate(_LETTER_TRANSLATION_TABLE) + padding.encode(),
        dtype=np.uint8,
    )
    for order in NGRAM_ORDERS:
        ngrams = np.zeros(len(data), dtype=np.uint32)
        for step in range(order):
            ngrams <<= 8
            ngrams |= letters[step : step + len(data)]
        starts = np.flatnonzero(ngrams != int.from_bytes(b" " * order))
        buckets = ngrams[starts] * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
        yield buckets.astype(np.intp), np.searchsorted(starts, offsets)
