import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hashmark.llm.key_sums import factorize_keys, sum_by_key, unpack_responses
from hashmark.llm.lm_scoring import score_documents
from hashmark.llm.queries import lm_scoring, read_documents
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    lower,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import make_df, measured, to_sorted_rows

END = ""


class ReferenceTree:
    """In-memory reference implementation of the context tree language model."""

    def __init__(
        self, texts, max_depth=3, min_count=200, min_divergence=10.0, discount=0.9
    ):
        self.max_depth = max_depth
        self.discount = discount
        self.follows = defaultdict(Counter)
        for token, contexts in (step for text in texts for step in self.steps(text)):
            for context in contexts:
                self.follows[context][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.follows.items()}
        )
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        self.states = {
            (),
            *(
                context
                for context in candidates
                if self.divergence(context) >= min_divergence
            ),
        }

    def steps(self, text):
        tokens = (END, *split_words(lower(text)), END)
        for i in range(1, len(tokens)):
            yield tokens[i], [
                tokens[i - depth : i] for depth in range(min(i, self.max_depth) + 1)
            ]

    def left_out(self, token, context):
        unigram_prob = self.follows[()][token] / self.totals[()]
        return (
            unigram_prob
            + (self.follows[context][token] - 1) / (self.totals[context] - 1)
        ) / 2

    def divergence(self, context):
        counts = self.follows[context].items()
        return sum(
            n
            * math.log(
                self.left_out(token, context) / self.left_out(token, context[1:])
            )
            for token, n in counts
        )

    def chance(self, token, contexts):
        prob = 1 / (len(self.follows[()]) + 1)
        for state in filter(self.states.__contains__, contexts):
            counts = self.follows[state]
            prob = (
                max(counts[token] - self.discount, 0)
                + self.discount * len(counts) * prob
            ) / self.totals[state]
        return prob

    def row(self, text):
        steps = list(self.steps(text))
        n_train = self.totals[()]
        unigrams = self.follows[()]
        base_score = sum(
            math.log10((unigrams[token] + 0.1) / (n_train + 0.1 * (len(unigrams) + 1)))
            for token, _ in steps
        )
        score = sum(math.log10(self.chance(*step)) for step in steps)
        mean_depth = sum(
            max(map(len, self.states.intersection(contexts))) for _, contexts in steps
        ) / len(steps)
        return (
            len(steps),
            sum(token in unigrams for token, _ in steps),
            n_train,
            *map(pytest.approx, (base_score, score, mean_depth)),
        )


def phrases(seed, n_phrases=30):
    """Generate text in which the token after "b" needs two words of context and the token after "m n" needs three."""
    patterns = ["a b x", "c b y", "p m n 1", "q m n 2", "A b x"]
    rng = np.random.default_rng(seed)
    return " ".join(
        f"{rng.choice(patterns)} {generate_text(seed + n, 1, 'ka lo')}"
        for n in range(n_phrases)
    )


@pytest.mark.parametrize(
    "spread",
    [{}, {"block_tokens": 700, "fan_out": 3}],
    ids=["few blocks", "several hops"],
)
def test_scores_match_reference_tree(spark, spread):
    texts = [
        *map(phrases, range(80)),
        *EDGE_CASE_TEXTS * 2,
        phrases(99, 3000),
        phrases(1),
    ]
    tree = ReferenceTree([text for n, text in enumerate(texts) if n % 4], min_count=8)
    assert {("b",), ("a", "b"), ("p", "m", "n")} <= tree.states and (
        "m",
        "n",
    ) not in tree.states
    contexts = [(), ("n",), ("m", "n"), ("p", "m", "n")]
    assert sum(
        tree.chance(token, contexts) for token in [*tree.follows[()], "unseen"]
    ) == pytest.approx(1)
    scored_df = score_documents(
        documents(spark, texts), F.expr("doc_id % 4 != 0"), min_count=8, **spread
    )
    assert to_sorted_rows(scored_df) == [
        (n, n % 4 == 0, *tree.row(text)) for n, text in enumerate(texts)
    ]


def test_job_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    texts = to_sorted_rows(read_documents(spark, medium_dir), "doc_id", "text")
    docs = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 10 == 0, text) for doc_id, text in texts
    ]
    tree = ReferenceTree([text for _, held_out, text in docs if not held_out])
    scored_rows = to_sorted_rows(lm_scoring(spark, medium_dir))
    assert scored_rows == [
        (doc_id, held_out, *tree.row(text)) for doc_id, held_out, text in docs
    ]
    assert sum(row[6] - row[5] for row in scored_rows if row[1]) > 0


def test_handles_edge_case_rows_and_empty_training_set(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(None, "a b"), (1, "a"), (1, "a"), (2, None)])
    )
    tree = ReferenceTree(["a", "a"])
    rows = [(None, True, "a b"), (1, False, "a"), (1, False, "a"), (2, True, None)]
    scored_df = score_documents(docs_df, F.expr("doc_id = 1"), max_depth=1)
    assert to_sorted_rows(scored_df) == [
        (doc_id, held_out, *tree.row(text)) for doc_id, held_out, text in rows
    ]
    untrained_df = score_documents(docs_df, F.lit(False), max_depth=0)
    assert (
        to_sorted_rows(untrained_df, "n_known", "train_tokens", "base_score", "score")
        == [(0, 0, 0, 0)] * 4
    )


def test_shuffled_records_do_not_grow_quadratically_with_block_count(spark):
    def get_partial_sums(row):
        keys = np.unique(
            np.random.default_rng(row["block"]).integers(1, 3000, 1000, np.uint64)
            * 0x9E3779B97F4A7C15
        )
        return keys, np.array([np.full(len(keys), row["block"] - 100)])

    with measured(spark) as metrics:
        responses = dict(
            to_sorted_rows(
                sum_by_key(
                    spark.range(256).toDF("block"), 256, get_partial_sums, fan_out=16
                )
            )
        )
    keys_by_block = {
        block: get_partial_sums({"block": block})[0].tolist() for block in range(256)
    }
    totals = Counter()
    for block, keys in keys_by_block.items():
        totals.update(dict.fromkeys(keys, block - 100))
    for block, keys in keys_by_block.items():
        assert unpack_responses(responses[block]).tolist() == [
            [totals[key] for key in keys]
        ]
    assert metrics["shuffled"] <= 5 * 16 * 256


def test_factorize_keys_distinguishes_hashes_differing_only_in_low_bits():
    keys = np.array([3, 1, 2**64 - 1, 3, 0, 1], dtype=np.uint64)
    unique_keys, codes = factorize_keys(keys)
    assert list(unique_keys) == sorted(set(keys)) and list(unique_keys[codes]) == list(
        keys
    )
