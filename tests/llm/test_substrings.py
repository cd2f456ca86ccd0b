import math
from collections import Counter

import numpy as np
import pytest

from hashmark.llm.fingerprints import Route
from hashmark.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import make_df, measured, to_sorted_rows


def brute_force(rows, window):
    """Return the expected (doc_id, n_words, n_removed, remaining words) for each row, with null IDs sorted last."""
    tokenized = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(tokenized):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    result = []
    for doc_id, words in tokenized:
        starts = [
            i
            for i in range(len(words))
            if first_doc_ids.get(tuple(words[i : i + window]), doc_id) < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        result.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )
    return sorted(result)


def assert_equals_brute_force(spark, rows, window=13, **options):
    cleaned = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)),
        window,
        **options,
    )
    actual = [
        (
            math.inf if row.doc_id is None else row.doc_id,
            row.n_words,
            row.n_removed,
            split_words(row.text),
        )
        for row in cleaned.collect()
    ]
    assert sorted(actual) == brute_force(rows, window) and any(row[2] for row in actual)


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (8, 4), (13, 4), (21, 5)]
)
def test_difference_cover_is_minimal_and_covers_all_offsets(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((offset + residue) % period in cover for residue in cover)
        for offset in range(period)
    )


def test_detects_full_windows_at_every_alignment_and_ignores_shorter_matches(spark):
    rows = []
    for first_offset in range(7):
        for length in (12, 13):
            passage = " ".join(f"p{first_offset}-{length}-{n}" for n in range(length))
            for offset in [first_offset, *range(7)]:
                rows.append(
                    (
                        len(rows),
                        f"u{len(rows)} " * offset
                        + passage
                        + f" v{len(rows)}" * (offset % 2),
                    )
                )
    assert_equals_brute_force(spark, rows)


@pytest.mark.parametrize(
    ("window", "period", "partitions"),
    [(13, 7, 1), (13, 7, 8), (13, 13, 3), (9, 3, 20), (10, 1, 2)],
)
def test_two_word_vocabulary_matches_brute_force(
    spark, set_conf, window, period, partitions
):
    set_conf({"spark.sql.shuffle.partitions": str(partitions)})
    rng = np.random.default_rng(window + period)
    rows = [
        (int(n) - 20, " ".join(rng.choice(["a", "A"], rng.integers(90))))
        for n in rng.permutation(60)
    ]
    assert_equals_brute_force(spark, rows, window, period=period)


def test_handles_edge_cases_long_texts_duplicate_rows_and_frequent_passage(spark):
    passage = generate_text(0, 60)
    long_text = generate_text(1, 150_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text + " " + passage,
                "loop " * 500,
                "loop " * 40,
                long_text[-3000:],
            ]
        )
    ]
    rows += [
        (100 + n, f"{generate_text(100 + n, n % 9)} {passage}") for n in range(200)
    ]
    rows += [(50, generate_text(2, 30))] * 2 + [
        (None, generate_text(2, 30)),
        (None, generate_text(3, 30)),
        (None, generate_text(3, 30)),
    ]
    assert_equals_brute_force(spark, rows, shard_bytes=50_000)


@pytest.mark.parametrize("fan_out", [6, 3], ids=["two hops", "three hops"])
def test_multi_hop_routing_matches_brute_force(spark, set_conf, fan_out):
    set_conf({"spark.sql.shuffle.partitions": "3"})
    rng = np.random.default_rng(fan_out)
    rows = [
        (int(n) - 20, " ".join(rng.choice(["a", "A"], 45))) for n in rng.permutation(90)
    ]
    rows += [
        rows[0],
        (rows[1][0], rows[1][1] + " a"),
        (None, rows[2][1]),
        (100, None),
        (101, "a"),
    ]
    assert_equals_brute_force(spark, rows, shard_bytes=400, fan_out=fan_out)


def test_shuffle_records_scale_subquadratically_with_shard_count(spark):
    texts = [generate_text(n, 300) for n in range(256)]
    fan_out = 8
    shard_bytes = sum(len(text.encode()) + 16 for text in texts) // fan_out**2 + 1
    with measured(spark) as metrics:
        cleaned = remove_repeated_passages(
            documents(spark, texts), shard_bytes=shard_bytes, fan_out=fan_out
        )
        assert to_sorted_rows(cleaned, "doc_id", "n_removed") == [
            (n, 0) for n in range(256)
        ]
    assert metrics["shuffled"] <= 6 * fan_out**3


@pytest.mark.parametrize(
    ("n_shards", "fan_out"), [(1, 2), (8, 8), (9, 8), (125, 5), (700, 4)]
)
def test_hot_fingerprint_reaches_its_bucket_with_bounded_fan_in(n_shards, fan_out):
    route, senders = Route.between(n_shards, fan_out), range(n_shards)
    keys = np.array([route.n_buckets // 2 << 32], dtype=np.uint64)
    for hop in range(1, route.n_hops + 1):
        senders = Counter(
            route.questions(sender, keys, keys, hop)["receiver"][0].as_py()
            for sender in senders
        )
        assert max(senders.values()) <= fan_out
    assert list(senders) == [route.n_buckets // 2] and route.n_buckets >= n_shards


def test_preserves_whitespace_and_reports_removed_ranges(spark):
    cleaned = remove_repeated_passages(
        documents(spark, ["a b c", " x\n\na b  c\ty  z\na b c\n"]), window=3, period=3
    )
    ranges = [{"start": 1, "end": 4}, {"start": 6, "end": 9}]
    assert to_sorted_rows(cleaned) == [
        (0, "a b c", 3, 0, []),
        (1, " x\n\ny  z\n", 9, 6, ranges),
    ]


def test_texts_are_scanned_and_shuffled_once(spark, small_dir, capsys):
    cleaned = remove_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    cleaned.collect()
    cleaned.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_rejects_period_larger_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=5, period=7)
