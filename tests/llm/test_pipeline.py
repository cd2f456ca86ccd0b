import hashlib
from pathlib import Path

import pytest

import corpus_pipeline
from hashmark.llm.queries import read_documents
from hashmark.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from hashmark.toolkit.scratch import materialize, shared_folder
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, append_file, make_df, to_sorted_rows

LONG_TEXT = generate_text(0, 200_000)
# The password is fake test data.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, LONG_TEXT),
    (21, LONG_TEXT + " password=madeup123"),
    (None, "no id"),
]
EDGE_CASE_ROWS += [(22, generate_text(1, 300), "en", "web", 1)] * 2


@pytest.fixture(scope="module")
def stages(spark, medium_dir):
    """Return the pipeline input followed by each stage's output, as pandas DataFrames."""
    docs = read_documents(spark, medium_dir)
    results = [docs.toPandas()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, medium_dir), name)
        results.append(docs.toPandas())
    return results


def test_each_stage_transforms_previous_stage_output(spark, medium_dir, stages):
    raw, filtered, deduplicated, redacted, mixed, encoded = stages
    assert all(tuple(docs.columns) == DOCUMENT_COLUMNS for docs in stages[:-1])
    labels = read_corpus_table(spark, medium_dir, "labels").toPandas()
    keep_rate = labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    assert (
        keep_rate[1] >= 0.97
        and keep_rate[0] <= 0.05
        and len(filtered.merge(raw)) == len(filtered)
    )
    assert (
        deduplicated.text.is_unique
        and 0.7 * len(filtered) < len(deduplicated) < filtered.text.nunique()
    )
    assert (
        deduplicated.text.str.contains("[0-9a-f]{24}").any()
        and not redacted.text.str.contains("[0-9a-f]{24}").any()
    )
    assert (
        sorted(redacted.doc_id) == sorted(deduplicated.doc_id)
        and (redacted.n_chars == redacted.text.str.len()).all()
    )
    assert (
        len(mixed.merge(redacted)) == len(mixed)
        and 2 <= mixed.doc_id.value_counts().max() <= 3
    )
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in mixed.text]
    assert sorted(zip(encoded.doc_id, encoded.decoded_sha256)) == sorted(
        zip(mixed.doc_id, digests)
    )


def test_interrupted_run_resumes_with_same_output_and_cleans_up_scratch_tables(
    spark, medium_dir, stages, tmp_path, monkeypatch, capsys
):
    def interrupt(*args):
        raise KeyboardInterrupt

    real_stages = list(corpus_pipeline.STAGES)
    argv = ["--data", medium_dir, "--out", str(tmp_path)]
    failing_stages = [(name, interrupt) for name, _ in real_stages]
    scratch_tables = set(Path(shared_folder(spark)).glob("hashmark-*"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", real_stages[:3] + failing_stages[3:])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.main(argv)
    assert [path.parent.name for path in tmp_path.glob("*/0*")] == ["secret_scan"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:3] + real_stages[3:])
    corpus_pipeline.main(argv)
    tokens = spark.read.parquet(capsys.readouterr().out.strip())
    assert to_sorted_rows(tokens, "doc_id", "ids_sha256") == sorted(
        zip(stages[-1].doc_id, stages[-1].ids_sha256)
    )
    assert set(Path(shared_folder(spark)).glob("hashmark-*")) == scratch_tables


def test_stage_checkpoints_are_reused_only_when_input_files_are_unchanged(
    spark, tmp_path, monkeypatch
):
    stage_calls = []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, docs, data_dir: stage_calls.append(docs) or docs)],
    )
    append_file(tmp_path, "labels", make_arrow_table("doc_id long", []))
    for n_files in (1, 2):
        append_file(
            tmp_path,
            "documents",
            make_arrow_table(DOCUMENTS_SCHEMA, [(n_files, "text")]),
        )
        for _ in range(2):
            assert (
                corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()
                == len(stage_calls)
                == n_files
            )


def test_quality_stage_filters_without_recomputing_text_statistics(
    spark, small_dir, capsys
):
    corpus_pipeline.filter_quality(
        spark, read_documents(spark, small_dir), small_dir
    ).explain()
    assert "Python" not in capsys.readouterr().out


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, small_dir, pool):
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))
    filtered, deduplicated, redacted, mixed, encoded = pool.map(
        lambda stage: stage[1](spark, docs, small_dir).toPandas().set_index("doc_id"),
        corpus_pipeline.STAGES,
    )
    assert (
        sorted(filtered.index[filtered.index >= 20]) == [20, 21, 22, 22]
        and filtered.text.str.len().min() > 20
    )
    assert sorted(deduplicated.index.fillna(-1)) == [
        -1,
        *range(len(EDGE_CASE_TEXTS)),
        20,
        22,
    ]
    assert redacted.text[21] == LONG_TEXT + " [REDACTED]" and len(redacted) == len(
        encoded
    ) == len(EDGE_CASE_ROWS)
    assert list(mixed.index).count(22) == 6 and list(mixed.columns) == list(
        DOCUMENT_COLUMNS[1:]
    )
    assert encoded.n_tokens[0] == 0


def test_stages_handle_empty_input(spark, small_dir, pool):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert not any(
        pool.map(
            lambda stage: stage[1](spark, empty_df, small_dir).collect(),
            corpus_pipeline.STAGES,
        )
    )
