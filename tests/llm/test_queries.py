"""End-to-end job tests on sample tables with added edge-case rows, and on empty tables."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from hashmark.llm import queries, queries_sql
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, split_words
from tests.llm.test_tokens import load_reference_encoder
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_rows,
    append_file,
    to_sorted_rows,
    run_sql,
)

TABLES = ("documents", "labels", "embeddings", "pages")
JOBS = (
    queries.secret_scan,
    queries.language_id,
    queries.quality_rules,
    queries.top_k_search,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.substring_dedup,
    queries.source_mix,
    queries.url_filter,
    queries.near_dedup,
    queries.lm_scoring,
    queries.spelling_variants,
    queries.filter_audit,
)


@pytest.fixture(scope="module")
def data_dir(medium_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in TABLES:
        append_file(corpus_dir, name, pq.read_table(f"{medium_dir}/{name}.parquet"))
    vectors = [(-100, [0.0] * 64), (-200, None), (-300, [NAN] * 64), (-1, [None] * 64)]
    append_file(
        corpus_dir,
        "documents",
        make_arrow_table(DOCUMENTS_SCHEMA, enumerate(EDGE_CASE_TEXTS * 2, start=-50)),
    )
    append_file(
        corpus_dir,
        "embeddings",
        make_arrow_table("vec_id long, embedding array<float>", vectors),
    )
    append_file(
        corpus_dir,
        "pages",
        make_arrow_table(
            "page_id long, url string, html string",
            [(-1, None), (-2, "A://B.NET/", "")],
        ),
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job", [job for job in JOBS if hasattr(queries_sql, job.__name__.upper())]
)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir),
        run_sql(getattr(queries_sql, job.__name__.upper()), data_dir),
    )


def test_secret_scan_reports_counts_and_span_digests_for_base_kinds(
    spark, data_dir, texts
):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = {
        "assign": (assign_pattern, 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    expected = []
    for doc_id, text in texts:
        matches_by_kind = [
            [
                (m.start(), f"{kind}:{m.start()}:{m.end()}")
                for m in re.finditer(pattern, text)
                if len(m[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in patterns.items()
        ]
        spans = ",".join(
            span
            for _, span in sorted(sum(matches_by_kind, []), key=lambda match: match[0])
        )
        expected.append((doc_id, *map(len, matches_by_kind), sha256(spans), spans))
    assert to_sorted_rows(queries.secret_scan(spark, data_dir)) == expected and any(
        row[1] for row in expected
    )


def test_token_jobs_match_reference_tokenizers(spark, data_dir, texts):
    encode = load_reference_encoder(queries.ENCODING_RANKS_FILE)
    tokenize = load_reference_encoder(queries.COUNTING_TOKENIZER_FILE)
    digests = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in texts
    ]
    assert to_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == digests
    counts = [
        (doc_id, len(text.encode()), (n_tokens := len(tokenize(text))), n_tokens > 1024)
        for doc_id, text in texts
    ]
    assert to_sorted_rows(queries.token_counts(spark, data_dir)) == counts


def test_source_mix_reports_every_document_and_allocates_full_word_budget(
    spark, data_dir, texts
):
    mix = queries.source_mix(spark, data_dir).toPandas().sort_values("doc_id")
    assert [*zip(mix.doc_id, mix["size"])] == [
        (doc_id, len(split_words(text))) for doc_id, text in texts
    ]
    assert (mix["size"] * mix.target / mix.source_size).sum() == pytest.approx(
        mix["size"].sum()
    )
    assert (mix.taken == mix["size"] * mix.copies).all() and set(mix.copies) == {
        0,
        1,
        2,
        3,
    }
    assert ((mix.copies - mix.target / mix.source_size).abs() < 1).all()


def test_language_id_labels_every_page_and_document(spark, data_dir, texts):
    result = queries.language_id(spark, data_dir).toPandas()
    assert (
        sorted(result.doc_id.dropna()) == [doc_id for doc_id, _ in texts]
        and result.lang.notna().all()
    )
    declared = result.dropna(subset="declared")
    assert (
        len(declared) == result.page_id.count() - 2
        and (declared.lang == declared.declared).mean() >= 0.97
    )


def test_jobs_return_no_rows_for_empty_input(spark, small_dir, tmp_path, pool):
    for name in TABLES:
        append_file(
            tmp_path, name, pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        )
    assert [*pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS)] == [
        []
    ] * len(JOBS)
