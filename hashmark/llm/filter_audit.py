"""Audit filter overlap: the rows each filter removes under every ordering, and its Shapley attribution.

Documents are counted once, grouped by the set of filters they fail. This gives the number of rows removed by each
*coalition* (subset) of filters. The rows removed at any step of an ordering are the difference between two
coalitions, and the Shapley values are exact sums over all coalitions, so no ordering is ever executed.
"""

import itertools
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    apply_in_slices,
    limit_batch_bytes,
    to_object_array,
    run_starts,
    segment_sums,
)
from hashmark.llm.coalitions import shapley_weights
from hashmark.llm.tables import typed_literal
from hashmark.llm.words import TokenizedTexts
from hashmark.toolkit.joins import null_safe_join
from hashmark.toolkit.scratch import materialize

# Each `part` produces one row per step of every ordering, which is 35,280 rows for 7 filters.
MAX_FILTERS = 7

# Failure condition of each standard filter, over the columns returned by `compute_filter_metrics`.
STANDARD_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "has_symbol",
    "E": "is_copy",
}
LABEL_LOSS_CONDITIONS = {"good_lost": "is_good", "toxic_lost": "is_toxic"}

_SYMBOL_PATTERN = "[#$%&*|]"
_TEXT_METRICS_SCHEMA = """
    n_words long, n_distinct_words long, n_capitals long, n_code_points long, has_symbol boolean, digest binary
"""


def compute_filter_metrics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's `source` and the columns used by `STANDARD_FILTERS` and `LABEL_LOSS_CONDITIONS`.

    Metrics cover the full text, and a null text is treated as empty. `is_copy` is true if a smaller doc_id has the
    same text, so rows sharing an id are not duplicates of each other, and a row with a null id neither is a duplicate
    nor has one. A document is good or toxic if any of its labels marks it as such. Other columns are ignored.
    """
    limit_batch_bytes(docs.sparkSession)
    metrics_col = F.arrow_udf(apply_in_slices(_measure), _TEXT_METRICS_SCHEMA)(
        F.coalesce("text", F.lit(""))
    ).alias("facts")
    metrics = materialize(
        docs.select("doc_id", "source", metrics_col).select(
            "doc_id", "source", "facts.*"
        ),
        "facts",
    )
    id_ranges = metrics.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    label_flags = labels.filter("doc_id IS NOT NULL").groupBy("doc_id")
    label_flags = label_flags.agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    joined = null_safe_join(
        metrics, id_ranges.filter("first_id < last_id"), ["digest"], "left"
    )
    joined = null_safe_join(joined, label_flags, ["doc_id"], "left")
    return joined.selectExpr(
        "* EXCEPT (digest, first_id, last_id)", "doc_id > first_id AS is_copy"
    )


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, str],
    group_col: Column,
    losses: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per `part` (the value of `group_col`), `filter_order` and `step`, including zero counts.

    `filters` maps a single-letter name to the SQL condition under which a row fails; a null result passes. The output
    counts are:

    - `kept` and `removed`: rows remaining after the step, and rows removed by it;
    - `redundant`: rows that fail the step's filter but were already removed;
    - `unique_fails`: rows that fail only the step's filter;
    - one column per entry in `losses`: removed rows that satisfy its condition;
    - `shapley`: rows the filter removes, summed over all orderings (its Shapley value times the number of orderings).

    A null group is treated as the empty string. Duplicate rows are each counted. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by one letter."
        )
    losses, grand_coalition = dict(losses or {}), (1 << len(filters)) - 1
    failure_mask_sql = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(filters.values())
    )
    counts_sql = ", ".join(
        f"count_if({condition})" for condition in ["true", *losses.values()]
    )
    group_key = F.coalesce(group_col.cast("string"), F.lit(""))
    mask_counts = (
        df.groupBy(group_key, F.expr(failure_mask_sql))
        .agg(F.expr(f"array({counts_sql})"))
        .toDF("part", "failed", "n")
    )
    collected_counts = F.expr("collect_list(struct(failed, n)) AS seen")
    groups = mask_counts.groupBy("part").agg(
        F.expr("sum(n[0]) AS n_rows"), collected_counts
    )

    def coalition_removals_sql(count_index: int) -> str:
        removed_sql = f"aggregate(seen, 0L, (total, one) -> total + if(one.failed & coalition > 0, one.n[{count_index}], 0))"
        return f"transform(sequence(0, {grand_coalition}), coalition -> {removed_sql}) AS by_{count_index}"

    def marginal_removals_sql(count_index: int) -> str:
        return f"(by_{count_index}[earlier + own] - by_{count_index}[earlier])"

    n_orders = math.factorial(len(filters))
    weights = [
        [int(weight * n_orders) for weight in row]
        for row in shapley_weights(len(filters))
    ]
    shapley_sql = "aggregate(zip_with(own, by_0, (weight, removed) -> weight * removed), 0L, (total, term) -> total + term)"
    return (
        groups.selectExpr(
            "part", "n_rows", *map(coalition_removals_sql, range(len(losses) + 1))
        )
        .withColumn("weights", typed_literal(weights, "array<array<long>>"))
        .withColumn("shares", F.expr(f"transform(weights, own -> {shapley_sql})"))
        .select("*", F.inline(_filter_order_steps(list(filters))))
        .selectExpr(
            "part",
            "filter_order",
            "step",
            "n_rows - by_0[earlier + own] AS kept",
            f"{marginal_removals_sql(0)} AS removed",
            f"by_0[own] - {marginal_removals_sql(0)} AS redundant",
            f"by_0[{grand_coalition}] - by_0[{grand_coalition} - own] AS unique_fails",
            *(
                f"{marginal_removals_sql(count_index)} AS `{name}`"
                for count_index, name in enumerate(losses, start=1)
            ),
            "shares[player] AS shapley",
        )
    )


def _filter_order_steps(names: list[str]) -> Column:
    """Build every step of every ordering, with its filter's index, its `own` bit and the mask of `earlier` filters."""
    steps = [
        {
            "filter_order": "".join(names[index] for index in order),
            "step": position + 1,
            "player": player,
            "own": 1 << player,
            "earlier": sum(1 << index for index in order[:position]),
        }
        for order in itertools.permutations(range(len(names)))
        for position, player in enumerate(order)
    ]
    return typed_literal(
        steps,
        "array<struct<filter_order: string, step: int, player: int, own: int, earlier: int>>",
    )


def _measure(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    text_word_keys = np.sort(
        words.text_of.astype(np.int64) << 32 | words.encoded.indices.to_numpy()
    )
    metrics = {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(
            text_word_keys[run_starts(text_word_keys)] >> 32, minlength=len(texts)
        ),
        "n_capitals": segment_sums(
            (words.data >= ord("A")) & (words.data <= ord("Z")), words.byte_offsets
        ),
        "n_code_points": pc.utf8_length(texts).cast(pa.int64()),
        "has_symbol": pc.match_substring_regex(texts, _SYMBOL_PATTERN),
        "digest": pa.array(
            map(xxhash.xxh3_128_digest, to_object_array(texts.cast(pa.binary()))),
            pa.binary(),
        ),
    }
    return pa.StructArray.from_arrays(list(metrics.values()), list(metrics))
