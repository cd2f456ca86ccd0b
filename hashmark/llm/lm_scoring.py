"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

1. For each depth in turn, count every n-gram with a frequent context across the whole corpus.
2. Promote a context to a *state* if its next-token distribution diverges enough from that of its suffix. The suffix
   does not have to be a state itself.
3. Smooth each state's distribution with absolute discounting towards its longest suffix that is also a state. The
   root is smoothed towards the vocabulary plus one unknown token.
4. Predict each token from the longest state that is a suffix of its history.

The tree grows with the corpus, so it is never collected on one machine. Texts are tokenized once into blocks that are
not reshuffled afterwards, and each block fetches only the counts and states that its own texts need.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.llm.batches import (
    SLICE_BYTES,
    limit_batch_bytes,
    release_memory,
    iter_text_slices,
)
from hashmark.llm.key_sums import FAN_OUT, KeyCounts, sum_by_key
from hashmark.llm.suffix_tree import (
    BLOCK_SCHEMA,
    SCORE_SCHEMA,
    Block,
    CorpusParams,
    num_count_passes,
    pack_block,
    retained_followers,
    tokenize,
)
from hashmark.llm.tables import materialize_bucketed
from hashmark.toolkit.scratch import release_shuffles

BLOCK_TOKENS = 1_400_000


def score_documents(
    docs: DataFrame,
    trains: Column,
    max_depth: int = 3,
    min_count: int = 200,
    min_divergence: float = 10.0,
    discount: float = 0.9,
    block_tokens: int = BLOCK_TOKENS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where `trains` is true, and return the log10 probability of every row's text as `score`.

    Tokens are the words, with A-Z lowercased, plus an end token. A state has up to `max_depth` tokens, occurs at
    least `min_count` times in the training data, and saves at least `min_divergence` nats over its suffix on that
    data. To score a crawl against a trusted corpus, put both in `docs` and train only on the trusted rows.

    The other output columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`
    (corpus total), `base_score` (unigram score) and `mean_depth` (of the states used).

    Null or empty text is a single end token. Text is never truncated; one longer than `block_tokens` produces a
    larger block. Rows where `trains` is null are held out. Duplicate rows and rows with a null doc_id are each
    counted and scored. Without training data, all scores are 0. Other columns are ignored, and empty input yields
    empty output.
    """
    if min(min_count, fan_out) < 2 or not 0 < discount <= 1:
        raise ValueError(
            "The least count and the fan-out must be 2 or more, and the discount above 0 and at most 1."
        )
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", trains.eqNullSafe(True).alias("trains")
    )
    # Block contents and IDs depend on row order and partitioning, so materialize them before later steps reuse them.
    blocks = texts.mapInArrow(
        partial(_group_into_blocks, block_tokens=block_tokens), BLOCK_SCHEMA
    )
    blocks = materialize_bucketed(
        blocks.withColumn("block", F.monotonically_increasing_id()),
        "token-blocks",
        "block",
    )
    n_blocks, n_train = blocks.agg(
        F.count("*"), F.expr("coalesce(sum(n_train), 0)")
    ).first()
    corpus = CorpusParams(
        n_blocks, n_train, min_count, tokens_per_cluster=block_tokens // 16 + 1
    )

    blocks = blocks.withColumn("counts", F.array().cast("array<array<array<binary>>>"))
    for depth in range(max_depth + 1):
        blocks = _with_ngram_counts(blocks, corpus, depth, fan_out)
    select_states = partial(
        retained_followers, corpus=corpus, min_divergence=min_divergence
    )
    states = sum_by_key(
        blocks,
        n_blocks,
        lambda row: Block(row, corpus).context_tally(),
        select_states,
        fan_out=fan_out,
    )

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield Block(row, corpus).scores(row["answers"], discount)
        release_memory()

    scored_df = blocks.join(states.hint("merge"), "block").mapInArrow(
        score_blocks, SCORE_SCHEMA
    )
    metadata_exprs = (
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{n_train}L AS train_tokens",
    )
    return scored_df.selectExpr(*metadata_exprs, "base_score", "score", "mean_depth")


def _with_ngram_counts(
    blocks: DataFrame, corpus: CorpusParams, depth: int, fan_out: int
) -> DataFrame:
    """Append the corpus-wide totals of each block's n-grams at `depth` to its `counts` column."""

    def count_ngrams(row: dict, pass_index: int) -> KeyCounts:
        return Block(row, corpus).ngram_tally(pass_index)

    pass_cols = [f"turn_{pass_index}" for pass_index in range(num_count_passes(depth))]
    joined_df = blocks
    for pass_index, col_name in enumerate(pass_cols):
        sums_df = sum_by_key(
            blocks,
            corpus.n_blocks,
            partial(count_ngrams, pass_index=pass_index),
            numbered=not depth,
            fan_out=fan_out,
        )
        bucketed_df = materialize_bucketed(
            sums_df, "ngram-counts", "block"
        ).withColumnRenamed("answers", col_name)
        joined_df = joined_df.join(bucketed_df.hint("merge"), "block", "left")
        release_shuffles(blocks.sparkSession)
    depth_counts = F.flatten(F.array_compact(F.array(*pass_cols)))
    return joined_df.withColumn("counts", F.array_append("counts", depth_counts)).drop(
        *pass_cols
    )


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.RecordBatch]:
    def build_block(slices: list[tuple]) -> pa.RecordBatch:
        docs, tokens, lengths = zip(*slices)
        return pack_block(
            pa.concat_batches(docs), np.concatenate(tokens), np.concatenate(lengths)
        )

    buffer = []
    for batch in iter_text_slices(batches, min(SLICE_BYTES, block_tokens)):
        # take() copies the rows, so the source batch holding the texts can be freed.
        buffer.append(
            (
                batch.drop_columns("text").take(np.arange(len(batch))),
                *tokenize(batch["text"]),
            )
        )
        if sum(len(tokens) for _, tokens, _ in buffer) >= block_tokens:
            yield build_block(buffer)
            buffer = []
    if buffer:
        yield build_block(buffer)
