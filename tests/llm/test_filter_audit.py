import itertools
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.llm.coalitions import shapley_weights
from hashmark.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    compute_filter_metrics,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.support import make_df, to_sorted_rows


@pytest.mark.parametrize("n_players", range(1, 7))
def test_shapley_weights_match_mean_marginal_gain_over_all_permutations(n_players):
    values = [
        0,
        *np.random.default_rng(n_players)
        .integers(1000, size=2**n_players - 1)
        .tolist(),
    ]
    gains = [0] * n_players
    for order in itertools.permutations(range(n_players)):
        for player, coalition in zip(
            order, itertools.accumulate(1 << player for player in order)
        ):
            gains[player] += values[coalition] - values[coalition - (1 << player)]
    shapley_values = [
        sum(weight * value for weight, value in zip(row, values))
        for row in shapley_weights(n_players)
    ]
    assert shapley_values == [
        Fraction(gain, math.factorial(n_players)) for gain in gains
    ]


def test_audit_matches_brute_force_over_all_filter_orders(spark):
    rows = [
        (group, n)
        for group, count in (("a", 200), (None, 7), ("", 5))
        for n in range(count)
    ] + [("b", None)] * 2
    divisors, expected = {"x": 2, "y": 3, "z": 4}, []
    for group in ("", "a", "b"):
        values = [n for name, n in rows if (name or "") == group]
        non_null = {i: n for i, n in enumerate(values) if n is not None}
        failures = {
            name: {i for i, n in non_null.items() if n % divisor == 0}
            for name, divisor in divisors.items()
        }
        steps = []
        for order in itertools.permutations(divisors):
            remaining = set(range(len(values)))
            for step, name in enumerate(order, start=1):
                removed, remaining = (
                    remaining & failures[name],
                    remaining - failures[name],
                )
                unique_failures = failures[name].difference(
                    *(failures[other] for other in order if other != name)
                )
                n_large = sum(values[i] > 4 for i in removed)
                counts = (
                    len(remaining),
                    len(removed),
                    len(failures[name] - removed),
                    len(unique_failures),
                    n_large,
                )
                steps.append((name, (group, "".join(order), step, *counts)))
        expected += [
            (*row, sum(other[4] for other_name, other in steps if other_name == name))
            for name, row in steps
        ]
    filters = {name: f"value % {divisor} = 0" for name, divisor in divisors.items()}
    df = with_conflicting_columns(make_df(spark, "name string, value int", rows))
    assert (
        to_sorted_rows(
            audit_filters(df, filters, F.col("name"), {"large_lost": "value > 4"})
        )
        == expected
    )


def test_standard_filters_handle_boundary_values_and_edge_cases(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"é{n % n_distinct:03d}" for n in range(n_words)) + " "

    cases = [
        (1, make_text(100, 200), ""),
        (2, make_text(100, 199), "A"),
        (3, make_text(99, 200), "B"),
        (4, make_text(200, 200).replace("é", "Z", 20), ""),
        (5, make_text(200, 200).replace("é", "Z", 21), "C"),
        (6, make_text(300_000, 300_000) + "|", "D"),
        (7, make_text(100, 200), "E"),
        (1, make_text(100, 200), ""),
        (None, make_text(100, 200), ""),
        (8, None, "A"),
        (9, "", "AE"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [case[:2] for case in cases])
    )
    labels_df = make_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(2, 1, 0), (2, 0, 1), (3, None, None), (None, 1, 1)],
    )
    failed_sql = " || ".join(
        f"if({condition}, '{name}', '')" for name, condition in STANDARD_FILTERS.items()
    )
    metrics_df = compute_filter_metrics(docs_df, labels_df).selectExpr(
        "coalesce(doc_id, 0)", failed_sql, "(is_good AND is_toxic) IS TRUE"
    )
    assert to_sorted_rows(metrics_df) == sorted(
        (doc_id or 0, failures, doc_id == 2) for doc_id, _, failures in cases
    )


def test_rejects_too_many_filters(spark):
    with pytest.raises(ValueError, match="1 to 7"):
        audit_filters(spark.range(1), dict.fromkeys("abcdefgh", "true"), F.lit(""))
