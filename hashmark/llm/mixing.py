"""Mix sources to target weights by upsampling and downsampling their documents.

`mix_sources` runs `compute_document_sizes`, `plan_mix` and `sample_copy_counts`, then emits the copies. Sources are
never collected to the driver, so there can be any number of them.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import apply_in_slices, limit_batch_bytes
from hashmark.llm.tables import unique_column_name
from hashmark.llm.words import TokenizedTexts
from hashmark.toolkit.joins import hint_by_size
from hashmark.toolkit.numbering import number_rows
from hashmark.toolkit.scratch import materialize

MAX_REPEATS = 3.0
MIX_COLUMNS = ("source_size", "target", "copies", "copy")


def word_count(text: Column | str) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(TokenizedTexts(texts).counts)

    return F.arrow_udf(apply_in_slices(count_words), "long")(text)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and `size` (word count of `text`), materialized so planning does not rescan text."""
    limit_batch_bytes(docs.sparkSession)
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def cycling_weights(
    sources: DataFrame, cycle: Sequence[float] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Add a `weight` column, assigned round-robin from `cycle` to the sources in code point order, nulls last."""
    keyed_df = sources.withColumns({"corpus": F.lit(0), "is_null": F.isnull("source")})
    numbered_df = number_rows(keyed_df, ["corpus"], ["is_null", "source"])
    cycle_index = ((F.col("row_no") - 1) % len(cycle)).cast("int")
    return numbered_df.select(
        *sources.columns, F.get(F.lit(list(cycle)), cycle_index).alias("weight")
    )


def compute_source_targets(
    weighted_df: DataFrame, share: float = 1.0, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Return `source`, `source_size` and `target`, allocating `share` of the total size in proportion to `weight`.

    Each target is capped at `max_repeats` times its source's size. The excess is redistributed by weight until no
    target exceeds its cap, with one aggregation per iteration. A null or non-positive weight gives a target of 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = materialize(
        weighted_df.select("source", "source_size", weight.alias("weight")), "sources"
    )
    max_target = F.col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = max_target <= F.col("weight") * size_per_weight
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, max_target).otherwise(0.0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    return sources.select(
        "source",
        "source_size",
        F.least(max_target, F.col("weight") * size_per_weight).alias("target"),
    )


def plan_mix(
    sizes_df: DataFrame,
    weigh: Callable[[DataFrame], DataFrame] = cycling_weights,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Aggregate document sizes by source and return the targets from `compute_source_targets`.

    `weigh` adds a `weight` column to a DataFrame of `source` and `source_size`, for example with a join.
    """
    return compute_source_targets(
        weigh(sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))),
        share,
        max_repeats,
    )


def sample_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add or replace `source_size`, `target` and `copies`, the number of times the row appears in the mix.

    A source's sampling rate is its target divided by its size. Regardless of length, each row gets floor(rate) copies,
    plus one more with probability equal to the rate's fractional part. The random value is a hash of the seed and
    doc_id, so results are deterministic across reruns and task retries.
    """
    join_key = unique_column_name(docs, "planned_source")
    targets_df = hint_by_size(plan.withColumnRenamed("source", join_key))
    joined_df = docs.drop("source_size", "target").join(
        targets_df, F.col("source").eqNullSafe(F.col(join_key))
    )
    rate = F.expr("coalesce(try_divide(target, source_size), 0)")
    random_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long")), 11
    ) / float(1 << 53)
    return joined_df.withColumn(
        "copies", F.floor(rate) + (random_value < rate % 1).cast("long")
    ).drop(join_key)


def mix_sources(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """Upsample or downsample `docs` so that each source approximates its target. See `plan_mix` for options.

    `copy` is the 1-based index of each copy of a row. Targets are met in expectation, and more closely for sources
    with more documents.

    Null and empty texts have size 0 and are sampled at their source's rate; a source with no words is dropped. Text
    is never truncated. A null source is treated as its own source. Duplicate rows are each counted, and rows with the
    same doc_id (including null) share one random value. Other columns are preserved unless listed in `MIX_COLUMNS`.
    Empty input yields empty output.
    """
    sampled_df = sample_copy_counts(
        docs, plan_mix(compute_document_sizes(docs), **options), seed
    )
    return sampled_df.withColumn(
        "copy", F.expr("explode(if(copies > 0, sequence(1, int(copies)), NULL))")
    )
