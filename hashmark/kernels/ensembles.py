"""Compute predictions and exact SHAP values for blocks of games from saved tree ensembles."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hashmark.kernels.objectives import predicted_mean
from hashmark.kernels.shapley import Forest

# Chunk sizes for games, nodes and (game, node) pairs, chosen to fit in the CPU cache.
_GAMES_PER_CHUNK = 256
_NODES_PER_CHUNK = 512
_CELLS_PER_CHUNK = 1 << 16


class Ensemble(NamedTuple):
    """A model's nodes as parallel arrays. Children are indices into these arrays, and leaves point to themselves."""

    roots: np.ndarray
    is_leaf: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    missing: np.ndarray
    cover: np.ndarray
    leaf_value: np.ndarray


def pack_games(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's games by `keys`, yielding one row per group with its features packed into a binary matrix."""
    for batch in batches:
        features = batch.drop_columns([*keys, "game"]).columns
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in features]
        ).reshape(-1, len(batch))
        indexed = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
        row_indices = groups["row_list"].combine_chunks()
        games = pa.ListArray.from_arrays(
            row_indices.offsets, batch["game"].take(row_indices.values)
        )
        matrices = pa.array(
            [values[:, group.values.to_numpy()].tobytes() for group in row_indices],
            pa.binary(),
        )
        yield from groups.select(keys).append_column("games", games).append_column(
            "matrix", matrices
        ).to_batches()


def score_games(
    batches: Iterator[pa.RecordBatch],
    kernel: Callable,
    models,
    on: Sequence[str],
    tags: Sequence[str],
    how: str,
) -> Iterator[pa.RecordBatch]:
    """Pack games into blocks, join them to the broadcast `models` table and run `kernel` on each block-model pair."""
    table, indices_by_key = models.value, {}
    for index, key in enumerate(table.select(on).to_pylist()):
        if None not in key.values():
            indices_by_key.setdefault(tuple(key.values()), []).append(index)
    table = table.drop_columns(on)
    null_models = [pa.Table.from_pylist([{}], table.schema)] if how == "left" else []
    for blocks in pack_games(batches, on):
        for block_index, key in enumerate(blocks.select(on).to_pylist()):
            block = {
                name: blocks[name].slice(block_index, 1) for name in blocks.column_names
            }
            for model in [
                table.slice(i, 1) for i in indices_by_key.get(tuple(key.values()), ())
            ] or null_models:
                row = block | {
                    name: model[name].combine_chunks() for name in model.column_names
                }
                row["tags"] = pa.StructArray.from_arrays(
                    [row.pop(name) for name in tags], tags
                )
                yield from kernel([pa.record_batch(row)])


def predict_blocks(
    batches: Iterator[pa.RecordBatch], features: Sequence[str], outputs: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per game, replacing each model column named in `outputs` with that model's predictions."""
    for row, games, values in _iter_blocks(batches):
        for output in outputs:
            model = row[output]
            predictions = pa.nulls(len(games), pa.float64())
            if model.is_valid:
                ensemble = _load_ensemble(model)
                boundaries = range(_GAMES_PER_CHUNK, len(games), _GAMES_PER_CHUNK)
                chunks = np.split(
                    _select_model_features(model, values, features), boundaries, axis=1
                )
                leaf_sums = [_sum_leaf_values(ensemble, chunk) for chunk in chunks]
                raw_scores = model["base_margin"].as_py() + np.concatenate(leaf_sums)
                predictions = pa.array(
                    predicted_mean(model["objective"].as_py(), raw_scores)
                )
            games = games.append_column(output, predictions)
        yield games


def explain_blocks(
    batches: Iterator[pa.RecordBatch], features: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield SHAP values for each block's `model`, with one row per game and feature."""
    for row, games, values in _iter_blocks(batches):
        model = row["model"]
        expected_sum, shap_values = _compute_shap_values(
            _load_ensemble(model), _select_model_features(model, values, features)
        )
        expected_raw = pa.repeat(
            model["base_margin"].as_py() + expected_sum, len(games)
        )
        for name, shap_value in zip(model["features"].values, shap_values):
            columns = {
                "feature": pa.repeat(name, len(games)),
                "shap_value": shap_value,
                "expected_raw": expected_raw,
            }
            yield pa.record_batch(
                {"tags": games["tags"], "game": games["game"], **columns}
            )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for row_values in zip(*batch.columns):
            row = dict(zip(batch.schema.names, row_values))
            games = row["games"].values
            tagged_games = pa.record_batch(
                {"tags": pa.repeat(row["tags"], len(games)), "game": games}
            )
            yield row, tagged_games, np.frombuffer(row["matrix"].as_py()).reshape(
                -1, len(games)
            )


def _select_model_features(
    model: pa.StructScalar, values: np.ndarray, features: Sequence[str]
) -> np.ndarray:
    return values[[features.index(name) for name in model["features"].as_py()]]


def _load_ensemble(model: pa.StructScalar) -> Ensemble:
    nodes = model["nodes"].values

    def field(name: str) -> np.ndarray:
        return nodes.field(name).fill_null(0).to_numpy()

    tree_bits = field("tree").astype(np.int64) << 32
    ids = tree_bits + field("node")
    order = np.argsort(ids)
    is_leaf = nodes.field("feature").is_null().to_numpy(zero_copy_only=False)
    children = (
        np.where(
            is_leaf,
            np.arange(len(nodes)),
            order[np.searchsorted(ids, tree_bits + field(name), sorter=order)],
        )
        for name in ("yes_node", "no_node", "missing_node")
    )
    index_by_feature = {None: 0} | {
        name: index for index, name in enumerate(model["features"].as_py())
    }
    feature = np.array(
        [index_by_feature[name] for name in nodes.field("feature").to_pylist()],
        dtype=int,
    )
    roots = np.flatnonzero(field("node") == 0)
    return Ensemble(
        roots,
        is_leaf,
        feature,
        field("threshold"),
        *children,
        field("cover"),
        field("leaf_value")
    )


def _takes_yes_branch(
    ensemble: Ensemble, node: np.ndarray, value: np.ndarray
) -> np.ndarray:
    return (value < ensemble.threshold[node]) | (
        np.isnan(value) & (ensemble.missing == ensemble.yes)[node]
    )


def _sum_leaf_values(ensemble: Ensemble, values: np.ndarray) -> np.ndarray:
    game_indices = np.arange(values.shape[1])[:, None]
    node = np.tile(ensemble.roots, (len(game_indices), 1))
    for _ in range(len(ensemble.is_leaf) + 1):
        if ensemble.is_leaf[node].all():
            return ensemble.leaf_value[node].sum(axis=1)
        takes_yes = _takes_yes_branch(
            ensemble, node, values[ensemble.feature[node], game_indices]
        )
        node = np.where(takes_yes, ensemble.yes[node], ensemble.no[node])
    raise ValueError("A model's nodes form a cycle.")


def _compute_shap_values(
    ensemble: Ensemble, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the expected leaf sum and path-dependent SHAP values (Lundberg et al., 2020) by feature and game."""
    expected_sum = 0.0
    shap_values = np.zeros(values.shape)
    n_groups = max(
        min(len(ensemble.roots), math.ceil(len(ensemble.cover) / _NODES_PER_CHUNK)), 1
    )
    for roots in np.array_split(ensemble.roots, n_groups):
        forest = Forest(ensemble, roots, n_features=len(values))
        expected_sum += forest.expected_sum
        n_games = max(_CELLS_PER_CHUNK // max(len(forest.splits), 1), 1)
        for start in range(0, values.shape[1], n_games) if forest.levels else ():
            chunk = values[ensemble.feature[forest.splits], start : start + n_games]
            shap_values[:, start : start + n_games] += forest.explain(
                _takes_yes_branch(ensemble, forest.splits[:, None], chunk)
            )
    return expected_sum, shap_values
