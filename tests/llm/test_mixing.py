import pytest
import xxhash
from pyspark.sql import functions as F

from hashmark.llm.mixing import (
    MIX_COLUMNS,
    cycling_weights,
    compute_document_sizes,
    mix_sources,
    compute_source_targets,
    word_count,
)
from hashmark.llm.queries import source_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, append_file, make_df, to_sorted_rows

SOURCES_SCHEMA = "source string, source_size long, weight double"


def test_document_size_is_full_text_word_count(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 1_000_000]
    sizes = to_sorted_rows(
        compute_document_sizes(documents(spark, texts)), "doc_id", "size"
    )
    assert sizes == [
        (doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)
    ]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["", "Z", "a", "src10", "src2", "é", "\uffee", "😀", None]
    weights = dict(
        to_sorted_rows(
            cycling_weights(make_df(spark, "source string", zip(reversed(names))))
        )
    )
    assert [weights[name] for name in names] == [1, 2, 3] * 3


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sources = make_df(
        spark,
        SOURCES_SCHEMA,
        [("a", 890, 1), ("b", 10, 2), ("c", 200, 3), ("d", 0, 1), ("e", 100, None)],
    )
    assert dict(
        to_sorted_rows(compute_source_targets(sources), "source", "target")
    ) == {"a": 570, "b": 30, "c": 600, "d": 0, "e": 0}
    capped_targets = compute_source_targets(sources, share=10)
    assert dict(to_sorted_rows(capped_targets, "source", "target")) == {
        "a": 2670,
        "b": 30,
        "c": 600,
        "d": 0,
        "e": 0,
    }


def test_sampling_approximates_source_targets_and_is_deterministic(spark):
    source_expr = "CASE WHEN id % 10 < 6 THEN 'hot' WHEN id % 10 < 9 THEN 'middle' END"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 7)) AS text", f"{source_expr} AS source"
    )
    mixed = mix_sources(docs).withColumn("size", word_count("text"))
    by_source = mixed.groupBy("source").agg(
        F.sum("size") / F.max("target"), F.max("copy"), F.count_distinct("doc_id")
    )
    (_, *null_stats), (_, *hot_stats), (_, *middle_stats) = to_sorted_rows(by_source)
    assert null_stats == [1, 3, 3000] and middle_stats == [
        pytest.approx(1, rel=0.02),
        2,
        9000,
    ]
    assert hot_stats == [pytest.approx(1, rel=0.03), 1, pytest.approx(7000, rel=0.03)]
    sampled_rows = to_sorted_rows(mixed, "doc_id", "copy")
    assert (
        to_sorted_rows(mix_sources(docs.repartition(3)), "doc_id", "copy")
        == sampled_rows
    )
    assert to_sorted_rows(mix_sources(docs, seed=1), "doc_id", "copy") != sampled_rows


def test_sampling_rate_is_independent_of_document_length(spark):
    text_expr = "repeat('w ', if(id % 21 = 0, 2000, 100))"
    docs = spark.range(21 * 2000).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "string(id DIV 21) AS source"
    )
    mixed = mix_sources(
        docs, weigh=lambda sources: sources.withColumn("weight", F.lit(1)), share=0.2
    )
    (_, n_short), (_, n_long) = to_sorted_rows(mixed.groupBy(F.length("text")).count())
    assert (n_short, n_long) == (
        pytest.approx(8000, abs=3 * 80),
        pytest.approx(400, abs=3 * 18),
    )


def test_targets_and_copies_match_python_reference_with_duplicate_rows(spark, tmp_path):
    sources = ["hot"] * 200 + ["b"] * 3 + ["é"] * 60 + ["Z"] * 30 + [None] * 9
    rows = [(n, "w " * (n * n % 50), None, source) for n, source in enumerate(sources)]
    append_file(
        tmp_path,
        "documents",
        make_arrow_table(DOCUMENTS_SCHEMA, rows := rows + rows[200:202]),
    )
    sizes = {
        name: sum(len(row[1]) // 2 for row in rows if row[3] == name)
        for name in ("Z", "b", "hot", "é", None)
    }
    weights, targets = dict(zip(sizes, [1, 2, 3, 1, 2])), {}
    while weights:
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 3 * sizes[name]
            for name in weights
            if weights[name] * per_weight > 3 * sizes[name]
        }
        targets |= capped or {
            name: weight * per_weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }

    def expected_row(doc_id, text, _, source):
        draw = (
            xxhash.xxh64_intdigest(
                doc_id.to_bytes(8, "little"), xxhash.xxh64_intdigest(bytes(8), 42)
            )
            / 2**64
        )
        base_copies, fraction = divmod(targets[source] / sizes[source], 1)
        size = len(text) // 2
        copies = base_copies + (draw < fraction)
        return (
            doc_id,
            size,
            sizes[source],
            pytest.approx(targets[source]),
            size * copies,
            copies,
        )

    assert to_sorted_rows(source_mix(spark, str(tmp_path))) == [
        expected_row(*row) for row in sorted(rows)
    ]


def test_edge_case_rows_use_source_sampling_rate_and_extra_columns_are_preserved(spark):
    rows = [(1, "a b", None, "x")] * 2 + [
        (None, None, None, "x"),
        (2, "", None, "wordless"),
        (3, "c d e f"),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).selectExpr(
        "*", "'mine' AS target", "'mine' AS size"
    )
    mixed = mix_sources(
        docs, weigh=lambda sources: sources.withColumn("weight", F.lit(1)), share=2
    )
    assert set(mixed.columns) == {*docs.columns, *MIX_COLUMNS}
    assert set(to_sorted_rows(mixed, "size", "weight")) == {("mine",) * 2}
    assert to_sorted_rows(mixed, "doc_id", "copy") == [
        (None, 1),
        (None, 2),
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
        (3, 1),
        (3, 2),
    ]
