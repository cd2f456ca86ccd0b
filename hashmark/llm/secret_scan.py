"""Detect and redact credentials, using a trigram index to run each rule only on candidate documents."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hashmark.llm.batches import limit_batch_bytes, to_object_array
from hashmark.llm.tables import unique_column_name
from hashmark.llm.trigram_index import (
    doc_block_id,
    build_trigram_index,
    is_in_bitmap,
    search_index,
)
from hashmark.llm.trigram_queries import ANY_TEXT, trigram_query, trigrams_of
from hashmark.toolkit.joins import broadcast_if_small

Span = tuple[str, int, int]
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for one kind of secret.

    A match is reported if its capture `group` has at least `min_length` characters. Character classes and
    case-insensitive matching are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Match a private key through its END marker, regardless of indentation, quoting or escaping. For a truncated key with
# no END marker, match the headers and base64 that follow. Matching stops at the next BEGIN to keep scans linear.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_THROUGH_END_MARKER = rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"
_LINE_BREAK = r"""(?:[\s"',>#]|\\++[nrt])++"""
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\/)"
_KEY_LINE = (
    rf"""[A-Z][\w-]*+: [^\r\n\\]*+|{_BASE64}{{16,}}+|{_BASE64}++(?=[\r\n\\"']|\Z)"""
)

# Rules for the documented formats of widely used credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:{_THROUGH_END_MARKER}|(?:{_LINE_BREAK}(?:{_KEY_LINE}))*+)",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/]*+:[^\s/]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a `secrets` column with the kind, start and end of each match in `text`, sorted by start and then by rule.

    Each rule's matches are leftmost and non-overlapping, but matches from different rules may overlap. Offsets are
    in code points, and the end is exclusive. Rules with required trigrams are looked up in `index`, which is built if
    not provided, and run only on their candidate documents. All other rules run on every text.

    Null and empty texts have no secrets, and long texts are not truncated. Rows with a null or duplicate doc_id are
    scanned independently. Other columns are preserved, but an existing `secrets` column is overwritten. Empty input
    gives empty output.
    """
    return _verify_candidates(
        docs, rules, index, "secrets", _SPANS_TYPE, lambda _, spans: spans
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each `scan_secrets` match in `text` with `replacement`, merging overlaps. Null texts remain null."""

    def redact(text: str | None, spans: list[Span]) -> str | None:
        segments, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                segments += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join([*segments, text[cursor:]]) if spans else text

    return _verify_candidates(docs, rules, index, "text", pa.string(), redact)


def _verify_candidates(
    docs: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    output_col: str,
    output_type: pa.DataType,
    result_fn: Callable[[str | None, list[Span]], object],
) -> DataFrame:
    """Run each text's candidate rules and set `output_col` to `result_fn(text, spans)` for the matched spans."""
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != ANY_TEXT
    }
    if index is None:
        index = build_trigram_index(
            docs,
            {trigram for query in queries.values() for trigram in trigrams_of(query)},
        )
    block_col = unique_column_name(docs, "block")
    matches_col = unique_column_name(docs, "matches")
    candidates = broadcast_if_small(
        search_index(index, list(queries.values())).toDF(block_col, matches_col)
    )
    is_candidate = {
        rule: is_in_bitmap(F.col("doc_id"), F.col(matches_col)[i])
        for i, rule in enumerate(queries)
    }
    rule_mask = F.array(*(is_candidate.get(rule, F.lit(True)) for rule in rules)).cast(
        "array<boolean>"
    )
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def find_spans(text: str | None, mask: list[bool]) -> list[Span]:
        spans = [
            (rule.kind, *match.span())
            for rule, pattern, enabled in zip(rules, patterns, mask)
            if enabled
            for match in pattern.finditer(text or "")
            if len(match[rule.group] or "") >= rule.min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    @F.arrow_udf(from_arrow_type(output_type))
    def apply_rules(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(to_object_array(texts), masks.to_pylist())
        return pa.array(
            [result_fn(text, find_spans(text, mask)) for text, mask in rows],
            output_type,
        )

    limit_batch_bytes(docs.sparkSession)
    joined = docs.join(
        candidates, doc_block_id(F.col("doc_id")) == F.col(block_col), "left"
    )
    return joined.withColumn(output_col, apply_rules("text", rule_mask)).drop(
        block_col, matches_col
    )
