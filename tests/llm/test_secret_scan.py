"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import json
import re
import textwrap
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hashmark.llm.secret_scan import DEFAULT_RULES, Rule, redact_secrets, scan_secrets
from hashmark.llm.trigram_index import build_trigram_index, search_index
from hashmark.llm.trigram_queries import ANY_TEXT, AllOf, AnyOf, trigram_query
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, to_sorted_rows

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
TEXTS_WITH_SECRETS = [
    f"😀 é {ACCESS} and {ACCESS[:-1]} and {ACCESS.lower()}",
    f'API_KEY"  =  "{HEX}" apikey:short Passwd=hunter22',
    "token:token:abcdefgh ſecret=abcdefgh to\u212aen=abcdefgh password\t=abcdefgh",
    f"{HEX[:23]} g{HEX[:24]}G",
    f"ghp_{'X' * 36} xoxb-made-up-token sk_live_{'x' * 16} AIza{'x' * 35} eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "-----BEGIN RSA PRIVATE KEY-----\nTWFkZQ==\nVXA=\n-----END RSA PRIVATE KEY----- ftp://me:madeup@example.com",
    f"{generate_text(1, 200_000)} secret=atTheVeryEnd",
]


def brute_force(text, rules=DEFAULT_RULES):
    matches = [
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    ]
    spans = [
        (rule.kind, *match.span())
        for rule, match in matches
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(scanned):
    return {
        row.doc_id: [*map(tuple, row.secrets)]
        for row in scanned.select("doc_id", "secrets").collect()
    }


def holds(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def test_indexed_scan_matches_full_scan(spark):
    texts = [*TEXTS_WITH_SECRETS, *EDGE_CASE_TEXTS]
    actual = spans_by_id(scan_secrets(documents(spark, texts).repartition(3)))
    assert actual == dict(enumerate(map(brute_force, texts)))
    assert {kind for spans in actual.values() for kind, *_ in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }
    assert [actual[doc_id] for doc_id in range(4)] == [
        [("access", 4, 24)],
        [("assign", 0, 46), ("hex", 14, 46), ("assign", 61, 76)],
        [],
        [("hex", 25, 49)],
    ]


def test_trigram_query_extracts_required_trigrams():
    akia_query = AllOf(frozenset({b"aki", b"kia"}))
    assert trigram_query("AKIA[A-Z0-9]+") == akia_query
    assert trigram_query(r"(?:AKIA|foo)\d*") == AnyOf(frozenset({akia_query, b"foo"}))
    assert set(
        map(trigram_query, ("[0-9a-f]{24,}", "abc|d", "(abc)?x", "a.c", "[^a]bc"))
    ) == {ANY_TEXT}


PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "é", "abc", "Bca", "[ab]", "[a-c]", "[^a]", "."]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{0}", "{4,5}"]),
    ),
    max_leaves=7,
)


@settings(deadline=None, max_examples=300)
@given(PATTERNS, st.data())
def test_every_regex_match_satisfies_its_trigram_query(pattern, data):
    assert holds(
        trigram_query(pattern),
        data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé")),
    )


def test_only_documents_with_all_trigrams_are_candidates(spark):
    rows = [
        (0, "AKIA"),
        (1, "aki"),
        (2, "kia aki"),
        (3, "AK"),
        (4, "IA"),
        (63, "akia"),
        (-1, "akia"),
        (200, "none"),
    ]
    candidates = search_index(
        build_trigram_index(make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1)),
        [trigram_query("AKIA")],
    )
    assert to_sorted_rows(candidates) == [(-1, [-(2**63)]), (0, [0b101 - 2**63])]


def test_prebuilt_index_supports_new_rules_and_determines_candidates(spark):
    docs = documents(spark, ["pin: 1234", "a pin", "PIN 99"])
    rules = [Rule("pin", r"(?i)pin\W+(\d+)", 1, 4)]
    assert spans_by_id(scan_secrets(docs, rules, build_trigram_index(docs))) == {
        0: [("pin", 0, 9)],
        1: [],
        2: [],
    }
    assert (
        spans_by_id(
            scan_secrets(docs, rules, build_trigram_index(docs.filter("doc_id > 0")))
        )[0]
        == []
    )


@pytest.mark.parametrize("rules", [[], [Rule("digits", r"\d{3}")]])
def test_scan_supports_rules_without_trigrams(spark, rules):
    assert spans_by_id(scan_secrets(documents(spark, ["a 123"]), rules)) == {
        0: brute_force("a 123", rules)
    }


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark):
    redacted = redact_secrets(documents(spark, [*TEXTS_WITH_SECRETS, *EDGE_CASE_TEXTS]))
    texts = [text for _, text in to_sorted_rows(redacted, "doc_id", "text")]
    assert (
        texts[1] == '[REDACTED]" apikey:short [REDACTED]'
        and texts[len(TEXTS_WITH_SECRETS) :] == EDGE_CASE_TEXTS
    )
    assert not any(map(brute_force, texts))


def test_fully_redacts_long_passwords_and_private_keys_in_any_format(spark):
    body = "\n".join(textwrap.wrap("TWFkZSB1cA/+" * 40 + "==", 64))
    key = f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
    encrypted = key.replace(
        "-\n", "-\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n", 1
    )
    truncated = encrypted.rpartition("\n")[0]
    cases = {
        f"db://{'u' * 500}:{'p@:s' * 250}@host/x": "db[REDACTED]host/x",
        "redis://:x@host http://host:80/a@b": "redis[REDACTED]host http://host:80/a@b",
        f"key: |\n{textwrap.indent(key, '    ')}\nnext: 1": "key: |\n    [REDACTED]\nnext: 1",
        json.dumps({"key": key}).replace("/", "\\/"): '{"key": "[REDACTED]"}',
        encrypted.replace("\n", "\r\n") + " after": "[REDACTED] after",
        key.replace("PRIVATE KEY", "PGP PRIVATE KEY BLOCK").replace(
            "\n", " "
        ): "[REDACTED]",
        f"{textwrap.indent(truncated, '  ')}\nplain words stay. {key}": "  [REDACTED]\nplain words stay. [REDACTED]",
        json.dumps([truncated]): '["[REDACTED]"]',
    }
    assert to_sorted_rows(
        redact_secrets(documents(spark, cases)), "doc_id", "text"
    ) == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    "bait",
    ["-----BEGIN PRIVATE KEY----- . ", "-----BEGIN A", "://a:b", "a:", "-", "eyJ"],
)
def test_rules_avoid_catastrophic_backtracking_on_repeated_partial_matches(bait):
    start_time = time.process_time()
    brute_force("-----BEGIN PRIVATE KEY----- x://" + bait * 100_000)
    assert time.process_time() - start_time < 5


def test_scan_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(7, ACCESS), (7, ACCESS), (7, "clean"), (None, ACCESS), (None, None)]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    scanned = scan_secrets(docs)
    assert scanned.columns == [*docs.columns, "secrets"]
    counts = to_sorted_rows(scanned.selectExpr("doc_id", "size(secrets)", "block"))
    assert counts == [
        (None, 0, "mine"),
        (None, 1, "mine"),
        (7, 0, "mine"),
        (7, 1, "mine"),
        (7, 1, "mine"),
    ]
