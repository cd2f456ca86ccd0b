from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.isolation_forest import IsolationForest, average_path_length
from hashmark.llm.quality import (
    DEFAULT_THRESHOLD,
    calibrate_threshold,
    drop_low_quality,
    fit_quality_model,
    classify_quality,
    compute_document_statistics,
)
from hashmark.llm.queries import quality_rules
from hashmark.llm.tables import read_corpus_table
from hashmark.llm.text_statistics import count_statistics
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS)
        | st.lists(st.sampled_from(["a ", "é\n", "\n", "#\r"])).map("".join)
    )
)
def test_statistics_match_brute_force(texts):
    texts = [*texts, "a b c d e x a b c d e", "a b c d e", "a a a a a a"]
    for text, counts in zip(
        texts, count_statistics(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert brute_force(text).items() <= counts.items()


def test_isolation_forest_scores_outliers_highest():
    points = np.r_[
        np.random.default_rng(0).normal(size=(500, 3)), [[9, 0, 0], [0, -8, 8]]
    ]
    scores = IsolationForest.fit(points).scores(points)
    assert set(np.argsort(scores)[-2:]) == {500, 501} and np.median(scores) < 0.5
    assert IsolationForest.fit(np.ones((9, 2))).scores(
        np.ones((1, 2))
    ) == pytest.approx(0.5)


def test_path_lengths_match_reference_tree_traversal():
    points = np.random.default_rng(1).integers(4, size=(16, 3)).astype(float)
    forest = IsolationForest.fit(points, n_trees=20, tree_size=16)

    def path_length(tree, point):
        node, node_points = 1, list(points)
        while node < 16 and (threshold := forest.thresholds[tree, node]) < np.inf:
            feature = forest.features[tree, node]
            node_points = [
                other
                for other in node_points
                if (other[feature] > threshold) == (point[feature] > threshold)
            ]
            node = 2 * node + int(point[feature] > threshold)
        return node.bit_length() - 1 + average_path_length(len(node_points))

    query_points = np.r_[points, [[9, -9, 1.5]]]
    lengths = [
        np.mean([path_length(tree, point) for tree in range(20)])
        for point in query_points
    ]
    assert list(forest.scores(query_points)) == pytest.approx(
        [2 ** (-length / average_path_length(16)) for length in lengths]
    )


def test_quality_job_matches_brute_force_and_keeps_lowest_anomaly_scores(
    spark, medium_dir
):
    classified = quality_rules(spark, medium_dir).toPandas().set_index("doc_id")
    for doc_id, text in to_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        counts = brute_force(text)
        counts["base_failed"] = (
            counts["n_words"] < 10
            or 100 * counts["n_repeat_words"] > 20 * counts["n_words"]
        )
        assert all(
            classified[name][doc_id] == value
            for name, value in counts.items()
            if name in classified
        )
    passing_scores = classified[~classified.base_failed].groupby("kept").anomaly_score
    assert (
        not classified.kept[classified.base_failed].any()
        and passing_scores.max()[True] < passing_scores.min()[False]
    )


def test_threshold_is_midpoint_of_score_gap_and_favours_good_documents():
    good, bad = np.zeros((2, 11))
    good[[3, 5]], bad[[8, 10]] = 10, 1
    assert calibrate_threshold(good, bad, 2) == 0.6
    good[9] = 1
    assert (calibrate_threshold(good, bad, 2), calibrate_threshold(good, bad, 0.5)) == (
        0.9,
        0.6,
    )
    assert calibrate_threshold(good=good * 0, bad=good, good_loss_cost=2) == 0.7
    assert calibrate_threshold(good=good * 0, bad=np.ones(11), good_loss_cost=2) == 0.5
    assert calibrate_threshold(good * 0, bad * 0, 2) == DEFAULT_THRESHOLD


def test_model_separates_low_and_high_quality_on_holdout_set(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    docs = compute_document_statistics(docs)
    model = fit_quality_model(docs.where("doc_id % 2 = 0"), labels)
    classified = (
        classify_quality(docs.where("doc_id % 2 = 1"), model)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    keep_rate = (
        classified.select("quality", "kept").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rate[1] >= 0.98 and keep_rate[0] <= 0.2


def test_labels_calibrate_threshold_and_model_is_independent_of_partitioning(spark):
    # Every 20th text is synthetic low-quality data: all caps with exclamation marks.
    texts = [
        (
            generate_text(n, 200)
            if n % 20
            else generate_text(n, 200).upper().replace(" ", "!! ")
        )
        for n in range(200)
    ]
    docs = compute_document_statistics(documents(spark, texts))
    strict_labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*((n, int(n % 20 > 0)) for n in range(100)), (0, 1), (1, None), (None, 0)],
    )
    model = fit_quality_model(docs, strict_labels, fit_rows=150)
    assert to_sorted_rows(
        classify_quality(docs, model).where("NOT kept"), "doc_id"
    ) == [(n,) for n in range(0, 200, 20)]
    refit_model = fit_quality_model(docs.repartition(5), strict_labels, fit_rows=150)
    assert (
        refit_model.threshold == model.threshold
        and (refit_model.forest.thresholds == model.forest.thresholds).all()
    )
    lenient_model = fit_quality_model(
        docs, make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(200)])
    )
    assert classify_quality(docs, lenient_model).where("kept").count() == 200


def test_base_rules_are_exact_at_boundaries_and_reject_degenerate_texts(spark):
    repeated_ngram = "a b c d e x a b c d e"
    filler = [f"w{n}" for n in range(39)]
    passing = [
        " ".join(filler[:10]),
        " ".join([repeated_ngram, *filler]),
        " ".join(f"w{n}" for n in range(300_000)),
    ]
    failing = [
        " ".join(filler[:9]),
        " ".join([repeated_ngram, *filler[1:]]),
        None,
        "",
        "x" * 30_000,
    ]
    rows = [(None, passing[0]), (None, passing[0]), *enumerate(passing + failing)]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "'mine' AS kept"
    )
    model = fit_quality_model(
        compute_document_statistics(docs.limit(0)), make_df(spark, LABELS_SCHEMA, [])
    )
    results = to_sorted_rows(
        classify_quality(compute_document_statistics(docs), model),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert [result[1:] for result in results] == [(False, True)] * 5 + [
        (True, False)
    ] * 5
    filtered = drop_low_quality(docs, model)
    assert (
        filtered.columns == docs.columns
        and to_sorted_rows(filtered, "kept", "row") == [("mine", "mine")] * 5
    )
