"""Pipeline that turns raw documents into the token ids of a training data mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. All stages but the last
return the `documents` columns and ignore any others. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.bpe import encode_and_decode
from hashmark.llm.mixing import mix_sources
from hashmark.llm.near_duplicates import drop_near_duplicates
from hashmark.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    compute_document_statistics,
)
from hashmark.llm.queries import ENCODING_RANKS_FILE, read_documents, round_trip_digests
from hashmark.llm.secret_scan import redact_secrets
from hashmark.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from hashmark.llm.vocabularies import vocabulary_path
from hashmark.plans.workspace import Workspace
from hashmark.session import build_session
from hashmark.sources.formats import write_parquet
from hashmark.sources.tables import table_path
from hashmark.toolkit import files
from hashmark.toolkit.scratch import scratch_scope

OUTPUT = "rows.parquet"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed quality rules or by the forest model calibrated on `labels`.

    Null and empty texts are dropped. Rows are not dropped for their length, nulls in other columns or being duplicates.
    """
    doc_stats = compute_document_statistics(docs)
    model = fit_quality_model(doc_stats, read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS), model, doc_stats)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the smallest id.

    Full texts are compared, and exact duplicate rows are kept once. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, similarity=0.8
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the full text with a placeholder and recompute `n_chars`.

    All rows are kept, including duplicates. A null text stays null and has a null length.
    """
    return redact_secrets(docs.select(*DOCUMENT_COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample whole documents to weight the sources 1, 2, 3, with the null source ordered last.

    Copies keep their doc_id. Null and empty texts have zero weight, and duplicate rows are counted separately.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's full text as token `ids`, with digests of the ids and of the decoded text.

    Duplicate rows are kept. A null or empty text has no ids.
    """
    return encode_and_decode(docs, vocabulary_path(ENCODING_RANKS_FILE)).select(
        "doc_id", *round_trip_digests(), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, redact, mix and tokenize the documents. Each stage reads the previous stage's saved output.

    Every stage is published to `out_dir`. A rerun on the same input files resumes after the furthest completed stage.
    Once a stage is saved, its scratch tables are deleted, as is the previous stage's output if this run wrote it.
    """
    workspace = Workspace.at(spark, out_dir)
    fingerprint = _fingerprint_inputs(spark, sf_dir)
    releases = [workspace.releases(name) for name, _ in STAGES]
    docs = read_documents(spark, sf_dir)
    n_completed = 0
    for index, stage_releases in enumerate(releases, start=1):
        if (current := stage_releases.current()) and current.details[
            "inputs"
        ] == fingerprint:
            docs = spark.read.parquet(f"{current.folder}/{OUTPUT}")
            n_completed = index
    for index, (_, stage) in enumerate(STAGES[n_completed:], start=n_completed):
        with scratch_scope(), releases[index].drafting(inputs=fingerprint) as folder:
            docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{OUTPUT}")
        if index:
            releases[index - 1].discard_last()
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Return a hash of the input files' names, sizes and modification times."""
    documents, labels = (
        files.list_data_files(spark, table_path(sf_dir, name))
        for name in ("documents", "labels")
    )
    return (
        documents.union(labels)
        .selectExpr("string(sum(xxhash64(*)::decimal(20)))")
        .first()[0]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a spark-submit entry point."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages; give the same again to resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run(spark, args.data, args.out)
    print(f"{Workspace(spark, args.out).release(STAGES[-1][0]).folder}/{OUTPUT}")


if __name__ == "__main__":
    main()
