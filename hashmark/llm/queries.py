"""Full-table jobs for each corpus operator. Each job takes a Spark session and the data directory.

Jobs whose operators produce texts, spans or token ids report their SHA-256 digests, so that two runs can be
compared without transferring the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hashmark.llm.bpe import decode_documents, encode_documents
from hashmark.llm.filter_audit import (
    LABEL_LOSS_CONDITIONS,
    STANDARD_FILTERS,
    audit_filters,
    compute_filter_metrics,
)
from hashmark.llm.language_id import identify_languages, extract_language_signals
from hashmark.llm.language_model import fit_language_model
from hashmark.llm.lm_scoring import score_documents
from hashmark.llm.mixing import compute_document_sizes, sample_copy_counts, plan_mix
from hashmark.llm.near_duplicates import cluster_near_duplicates
from hashmark.llm.quality import (
    fit_quality_model,
    classify_quality,
    compute_document_statistics,
)
from hashmark.llm.secret_scan import BASE_RULES, scan_secrets
from hashmark.llm.spelling import count_words, group_variants, extract_words
from hashmark.llm.substrings import remove_repeated_passages
from hashmark.llm.tables import read_corpus_table
from hashmark.llm.token_counts import count_tokens
from hashmark.llm.top_k import exact_top_k, quantize
from hashmark.llm.url_filter import classify_urls, create_rule_table
from hashmark.llm.vocabularies import vocabulary_path

ENCODING_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table."""
    return read_corpus_table(spark, data_dir, "documents", spread_by="doc_id")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with a count per base kind and a digest of the base spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each page and document, using a text model trained on the documents' labels.

    Each row has either a `page_id` or a `doc_id`. Documents have no markup, and their source is used as the host.
    """
    docs = read_documents(spark, data_dir)
    pages = extract_language_signals(
        read_corpus_table(spark, data_dir, "pages", spread_by="page_id")
    )
    combined = docs.select("doc_id", "text", F.col("source").alias("host")).unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(
        combined, fit_language_model(docs), keep=["doc_id", "page_id"]
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    doc_stats = compute_document_statistics(read_documents(spark, data_dir))
    model = fit_quality_model(doc_stats, read_corpus_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classify_quality(doc_stats, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by integer inner product for each embedding whose id is divisible by 100."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path(ENCODING_RANKS_FILE, tokenizer_dir)
    encoded = encode_documents(read_documents(spark, data_dir), ranks_path)
    return decode_documents(encoded, ranks_path).select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the digests of `ids` (as comma-separated decimals) and `decoded`."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        vocabulary_path(COUNTING_TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences seen in an earlier document, returning word counts and the remaining text's digest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights 1, 2, 3 and at most 3 repetitions.

    Returns one row per input row, including duplicates.
    """
    sizes = compute_document_sizes(read_documents(spark, data_dir))
    sampled = sample_copy_counts(sizes, plan_mix(sizes))
    return sampled.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule, and whether the page is allowed or blocked."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a word-level suffix tree model trained on 90% of the corpus."""
    return score_documents(
        read_documents(spark, data_dir),
        trains=F.expr("crc32(string(doc_id)) % 10 != 0"),
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least 5 letters and 3 occurrences to the more frequent spelling it is a variant of."""
    return group_variants(count_words(extract_words(read_documents(spark, data_dir))))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source at each step of all 120 orderings of five filters, with their Shapley values."""
    metrics = compute_filter_metrics(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return audit_filters(
        metrics, STANDARD_FILTERS, F.col("source"), LABEL_LOSS_CONDITIONS
    )
