"""Filter low-quality documents with two fixed rules and an isolation forest over heuristic text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import limit_batch_bytes
from hashmark.llm.isolation_forest import IsolationForest
from hashmark.llm.tables import is_sample_candidate, unique_column_name
from hashmark.llm.text_statistics import STATISTICS, text_statistics
from hashmark.toolkit.joins import broadcast_if_small
from hashmark.toolkit.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_FIT_ROWS = 20_000
# Low-quality documents form large clusters. A small subsample has only one or two from each, which avoids masking.
TREE_SAMPLE_SIZE = 32
N_TREES = 400
SCORE_STEPS = 1000
# Used unless calibration on labels finds a better threshold.
DEFAULT_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold above which documents are rejected."""

    forest: IsolationForest
    threshold: float


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `STATISTICS` of `text`, materialized so the text is scanned only once.

    All counts are 0 for a null or empty text, and long texts are not truncated. Every row is processed, even with a
    null or duplicate doc_id. Other columns are ignored, and empty input gives empty output.
    """
    limit_batch_bytes(docs.sparkSession)
    doc_stats = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        text_statistics("text").alias("counts"),
    )
    return materialize(
        doc_stats.select("doc_id", "text_hash", "counts.*"), "statistics"
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    fit_rows: int = MAX_FIT_ROWS,
    good_loss_cost: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Fit the forest and calibrate its threshold on `labels`, where `quality` is 1 for a good doc_id and 0 for bad.

    Both steps use only documents that pass the base rules. The forest is trained on at most `fit_rows` rows, sampled
    by hash with labelled rows first. The threshold is calibrated on all labelled rows to minimize misclassification
    cost, where rejecting a good document costs `good_loss_cost` times as much as keeping a bad one.

    Null labels are ignored, and a doc_id with conflicting labels is treated as bad. Without labels the threshold is
    `DEFAULT_THRESHOLD`, and without documents the forest rejects nothing.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_and(F.col("quality") > 0).alias("good")
    )
    eligible = (
        doc_stats.select("doc_id", *STATISTICS)
        .filter(~_fails_base_rules())
        .join(doc_labels, "doc_id", "left")
    )

    sample_hash = F.xxhash64(F.lit(seed), "doc_id", *STATISTICS)
    n_labelled, n_unlabelled = eligible.agg(
        F.count("good"), F.count_if(F.isnull("good"))
    ).first()
    labelled_filter, unlabelled_filter = (
        is_sample_candidate(sample_hash, fit_rows, count)
        for count in (n_labelled, n_unlabelled)
    )
    candidates = eligible.filter(
        F.when(F.isnotnull("good"), labelled_filter).otherwise(unlabelled_filter)
    )
    sample = (
        candidates.orderBy(F.isnull("good"), sample_hash)
        .limit(fit_rows)
        .select(F.struct(*STATISTICS))
        .toArrow()
    )
    forest = IsolationForest.fit(
        build_rule_features(sample[0].combine_chunks()), N_TREES, TREE_SAMPLE_SIZE, seed
    )

    score_bin = F.ceil(_anomaly_score(forest) * SCORE_STEPS).alias("step")
    histograms = np.zeros((2, SCORE_STEPS + 1))
    for is_good, bin_index, count in (
        eligible.filter(F.isnotnull("good"))
        .groupBy("good", score_bin)
        .count()
        .collect()
    ):
        histograms[int(is_good), bin_index] = count
    return QualityModel(
        forest, calibrate_threshold(histograms[1], histograms[0], good_loss_cost)
    )


def classify_quality(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add `anomaly_score`, `base_failed` and `kept` columns to the document statistics.

    A document fails the base rules if it has fewer than 10 words (including null and empty texts) or if more than 20%
    of its words are in repeated windows. It is kept if it passes them and its score does not exceed the model's
    threshold. The result does not depend on doc_id, so identical texts are classified identically.
    """
    scored = doc_stats.withColumns(
        {
            "anomaly_score": _anomaly_score(model.forest),
            "base_failed": _fails_base_rules(),
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= model.threshold)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, doc_stats: DataFrame | None = None
) -> DataFrame:
    """Return the rows that `classify_quality` keeps, with all columns. Pass `doc_stats` to avoid recomputing them.

    The join key is doc_id plus the text hash, so rows with a duplicate or null doc_id are filtered independently.
    """
    classified = classify_quality(
        compute_document_statistics(docs) if doc_stats is None else doc_stats, model
    )
    id_col = unique_column_name(docs, "rejected_id")
    hash_col = unique_column_name(docs, "rejected_hash")
    rejected = (
        classified.filter("NOT kept")
        .select("doc_id", "text_hash")
        .distinct()
        .toDF(id_col, hash_col)
    )
    is_rejected = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.xxhash64("text") == F.col(hash_col)
    )
    return docs.join(broadcast_if_small(rejected), is_rejected, "anti")


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def build_rule_features(statistics: pa.StructArray) -> np.ndarray:
    """Build the forest's ratio features. Length and duplicate lines are excluded because both vary in good text."""
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    ratios = (
        ("word_chars", "n_words"),
        ("n_short_words", "n_words"),
        ("n_top_word", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_symbols", "n_words"),
        ("n_capitals", "word_chars"),
        ("n_punctuation", "word_chars"),
    )
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator in ratios
        ]
    )


def calibrate_threshold(
    good: np.ndarray, bad: np.ndarray, good_loss_cost: float
) -> float:
    """Return the minimum-cost threshold, given score histograms of the good and bad documents.

    To guard against label noise, the threshold is never below 0.5, the score of a typical document. Ties are broken
    by taking the median threshold, which maximizes the margin. If either class has no labels, the margin is
    undefined and the tied threshold closest to the default is used.
    """
    costs = good_loss_cost * (good.sum() - np.cumsum(good)) + np.cumsum(bad)
    costs[: len(costs) // 2] = np.inf
    best_thresholds = np.flatnonzero(costs == costs.min()) / (len(costs) - 1)
    target = (
        np.median(best_thresholds) if good.any() and bad.any() else DEFAULT_THRESHOLD
    )
    return float(best_thresholds[np.abs(best_thresholds - target).argmin()])


def _anomaly_score(forest: IsolationForest) -> Column:
    @F.arrow_udf("double")
    def anomaly_score(counts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(build_rule_features(counts)))

    return anomaly_score(F.struct(*STATISTICS))
