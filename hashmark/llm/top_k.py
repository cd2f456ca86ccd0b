"""Exact top-k maximum inner product search, using a table of pivot distances to prune candidates.

Candidates are materialized once with their pivot distances and are never shuffled. Queries are broadcast in
bounded batches. Within each block of the table, a query's candidates are scored in upper-bound order until none of
the rest can enter the top k, and each task emits only its local top k.

The table's files are searched in rounds that grow by a factor of 16. Each round uses the k-th best score from earlier
rounds as a threshold. This lets it skip whole blocks and keeps the rows shuffled per query from growing with the table.
"""

import math
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hashmark.llm.batches import split_ranges_by_size, limit_batch_bytes
from hashmark.llm.pivots import (
    NO_SCORE_THRESHOLD,
    PivotTable,
    select_farthest_first_pivots,
    pivot_distances,
    squared_norms,
    pad_to_width,
)
from hashmark.llm.tables import is_sample_candidate
from hashmark.toolkit.joins import create_local_df
from hashmark.toolkit.scratch import materialize, create_scratch_folder, scratch_scope

BLOCK_ELEMENTS = 1 << 20
ROUND_GROWTH_FACTOR = 16
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each component x of `embedding` to floor(scale * x).

    Vectors that are null or contain a null, NaN or infinite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_pivots: int = 32,
    pivot_sample_size: int = 2048,
    block_elements: int = BLOCK_ELEMENTS,
    round_growth_factor: int = ROUND_GROWTH_FACTOR,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Self-matches (same id) are excluded, and ties are broken by
    the smaller vec_id. Pivots are selected from `pivot_sample_size` candidates and affect only performance.
    Each query batch and each candidate block holds about `block_elements` values.

    Rows with a null id, vector or component are dropped. Short or empty vectors are zero-padded.
    Duplicate ids are deduplicated, keeping the highest score. Other columns are ignored, and empty input returns
    no rows. Raises an error if a vector's norm is so large that its scores could overflow 64 bits.
    """
    spark = candidates.sparkSession
    limit_batch_bytes(spark)
    candidates = _filter_valid_vectors(candidates)
    sample_pool = candidates.filter(
        is_sample_candidate(F.xxhash64("vec_id"), pivot_sample_size, candidates.count())
    )
    sample = (
        sample_pool.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(pivot_sample_size)
        .toArrow()
    )
    pivots = select_farthest_first_pivots(
        _to_padded_matrix(sample["vector"], np.float64), n_pivots
    )
    rounds = list(
        _split_into_rounds(_build_pivot_table(candidates, pivots), round_growth_factor)
    )

    # Materialize the nondeterministic batch keys first, so a task retry cannot move a query to another batch.
    queries = materialize(
        _filter_valid_vectors(queries).withColumn(
            "draw", F.xxhash64(F.monotonically_increasing_id())
        ),
        "queries",
    )
    n_elements = (
        queries.agg(
            F.count("*") * (F.max(F.size("vector")) + len(pivots) + 2 * k)
        ).first()[0]
        or 0
    )
    n_batches = math.ceil(n_elements / block_elements) if rounds else 0
    output_path = create_scratch_folder(spark, "nearest")
    schema = StructType.fromDDL(_RANKED_SCHEMA)
    for batch_index in range(n_batches):
        batch = queries.filter(
            F.pmod("draw", F.lit(n_batches)) == batch_index
        ).toArrow()
        with scratch_scope():
            top_k_df = create_local_df(spark, [], schema)
            for round_df in rounds[:-1]:
                top_k_df = materialize(
                    _update_top_k(top_k_df, batch, round_df, pivots, k, block_elements),
                    "best",
                )
            _update_top_k(
                top_k_df, batch, rounds[-1], pivots, k, block_elements
            ).write.parquet(output_path, mode="append")
    return spark.read.schema(schema).parquet(output_path)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _build_pivot_table(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Materialize the vectors with their pivot `distances`, clustered by nearest pivot within each file."""

    @F.arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        distances = pivot_distances(_to_padded_matrix(vectors, np.float64), pivots)
        return pa.ListArray.from_arrays(
            np.arange(len(distances) + 1) * len(pivots), distances.ravel()
        )

    table = df.withColumn("distances", compute_distances("vector"))
    return materialize(
        table.sortWithinPartitions(
            F.expr("array_position(distances, array_min(distances))")
        ),
        "pivots",
    )


def _split_into_rounds(table: DataFrame, growth_factor: int) -> Iterator[DataFrame]:
    """Yield geometrically growing groups of the table's files.

    File order is randomized so that early rounds give representative thresholds even if the table is sorted by topic.
    """
    paths = np.random.default_rng(0).permutation(sorted(table.inputFiles())).tolist()
    start, stop = 0, growth_factor
    while start < len(paths):
        yield table.sparkSession.read.schema(table.schema).parquet(
            *map(unquote, paths[start:stop])
        )
        start, stop = stop, stop * growth_factor


def _update_top_k(
    top_k_df: DataFrame,
    queries: pa.Table,
    round_df: DataFrame,
    pivots: np.ndarray,
    k: int,
    block_elements: int,
) -> DataFrame:
    """Search one round of candidates and merge the matches into the query batch's running top k."""
    kth_matches = top_k_df.filter(F.col("rank") == k).toArrow()
    thresholds = kth_matches.take(
        pc.index_in(queries["vec_id"], kth_matches["query_id"].combine_chunks())
    )
    query_broadcast = round_df.sparkSession.sparkContext.broadcast(
        (queries, thresholds)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = _TopKAccumulator(*query_broadcast.value, pivots, k)
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy() + len(pivots)
            for block in split_ranges_by_size(sizes, block_elements):
                accumulator.search(batch[block])
        yield accumulator.found()

    return _best(
        round_df.mapInArrow(search_partition, _MATCH_SCHEMA).unionByName(
            top_k_df.drop("rank")
        ),
        k,
    )


class _TopKAccumulator:
    """Tracks, for each query in a batch, a task's top k candidates that beat the query's score threshold (`floors`)."""

    def __init__(
        self, queries: pa.Table, thresholds: pa.Table, pivots: np.ndarray, k: int
    ) -> None:
        self.ids = queries["vec_id"].to_numpy()
        self.vectors = _to_padded_matrix(queries["vector"], np.int64)
        self.k = k
        self.distances, self.norms = pivot_distances(
            self.vectors, pivots
        ), squared_norms(self.vectors)
        self.floors, self.floor_ids = np.stack(
            [
                thresholds[name].fill_null(NO_SCORE_THRESHOLD)
                for name in ("score", "vec_id")
            ]
        )
        self.best = [np.zeros((2, 0), dtype=np.int64)] * len(self.ids)

    def search(self, block: pa.RecordBatch) -> None:
        ids = block["vec_id"].to_numpy()
        candidate_vectors = _to_padded_matrix(block["vector"], np.int64)
        width = max(self.vectors.shape[1], candidate_vectors.shape[1])
        table = PivotTable(
            ids,
            pad_to_width(candidate_vectors, width),
            _to_padded_matrix(block["distances"], np.float64),
        )
        query_vectors = pad_to_width(self.vectors, width)
        limit = self.k + len(ids) - len(np.unique(ids))
        for query_idx in np.flatnonzero(
            table.best_possible(self.distances, self.norms) >= self.floors
        ):
            scored = table.search(
                self.ids[query_idx],
                query_vectors[query_idx],
                self.distances[query_idx],
                limit,
                self.floors[query_idx],
            )
            self._admit(query_idx, *scored, limit)

    def _admit(
        self, query_idx: int, ids: np.ndarray, scores: np.ndarray, limit: int
    ) -> None:
        qualifies = (scores > self.floors[query_idx]) | (
            (scores == self.floors[query_idx]) & (ids < self.floor_ids[query_idx])
        )
        if np.count_nonzero(qualifies) > limit:
            qualifies &= scores >= np.partition(scores, -limit)[-limit]
        if qualifies.any():
            merged = np.hstack(
                [self.best[query_idx], [ids[qualifies], scores[qualifies]]]
            )
            merged = merged[:, np.lexsort((merged[0], -merged[1]))]
            self.best[query_idx] = merged[
                :, np.sort(np.unique(merged[0], return_index=True)[1])[: self.k]
            ]
            if self.best[query_idx].shape[1] == self.k:
                self.floor_ids[query_idx], self.floors[query_idx] = self.best[
                    query_idx
                ][:, -1]

    def found(self) -> pa.RecordBatch:
        ids, scores = np.hstack([np.zeros((2, 0), dtype=np.int64), *self.best])
        query_ids = self.ids.repeat([matches.shape[1] for matches in self.best])
        return pa.record_batch({"query_id": query_ids, "vec_id": ids, "score": scores})


def _best(matches: DataFrame, k: int) -> DataFrame:
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype=dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix
