"""Score a table of games with a table of tree ensembles.

Games are packed into blocks within their partitions. Small models are broadcast and applied in the Python worker that
packed the block, so a task holds one block at a time. Larger models are joined to the blocks, and so are copied once
per few thousand games.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from hashmark.kernels import ensembles
from hashmark.models.params import OUTPUTS
from hashmark.operators.forecasts import floor_points
from hashmark.settings import COLD_START
from hashmark.toolkit.batches import limit_batch_bytes
from hashmark.toolkit.joins import collect_summary

MAX_BROADCAST_NODES = 500_000

_MODEL = "struct(objective, base_margin, features, nodes)"


def predict(
    games: DataFrame,
    models: DataFrame,
    on: Sequence[str],
    keep: Sequence[str],
    by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Predict points, floored at 0, and win probability using the models that match each game on the `on` columns.

    Models are grouped by `on` and `by` into sets with at most one model per target; a missing target yields null. The
    result has one row per game and model set, with the `on` columns, the models' `by` columns and the games' `keep`
    columns. With `how="left"`, games with no matching models are also kept.
    """
    model_sets = models.groupBy(*on, *by).agg(
        *(
            F.expr(
                f"any_value({_MODEL}) FILTER (WHERE predicts = '{target}') AS {output}"
            )
            for target, output in OUTPUTS.items()
        )
    )
    (features, n_nodes), outputs = _get_features_and_node_count(games, models), list(
        OUTPUTS.values()
    )
    kernel = partial(ensembles.predict_blocks, features=features, outputs=outputs)
    result_ddl = ", ".join(f"{name} double" for name in outputs)
    return floor_points(
        _apply_kernel(
            kernel,
            _select_scoring_columns(games, on, keep, features),
            model_sets,
            n_nodes,
            on,
            by,
            result_ddl,
            how,
        )
    )


def explain(
    games: DataFrame,
    models: DataFrame,
    on: Sequence[str],
    keep: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Return one row per game, matching model and `feature`, with the exact `shap_value` on the raw score scale.

    A game's SHAP values plus the model's `expected_raw` sum to its raw score. See `predict` for the arguments.
    """
    features, n_nodes = _get_features_and_node_count(games, models)
    kernel = partial(ensembles.explain_blocks, features=features)
    models = models.selectExpr(*on, *by, f"{_MODEL} AS model")
    result_ddl = "feature string, shap_value double, expected_raw double"
    return _apply_kernel(
        kernel,
        _select_scoring_columns(games, on, keep, features),
        models,
        n_nodes,
        on,
        by,
        result_ddl,
    )


def with_cold_start(predictions: DataFrame, condition: Column) -> DataFrame:
    """Replace predictions with the neutral cold-start priors in rows where `condition` is true."""
    return predictions.withColumns(
        {
            name: F.when(condition, prior).otherwise(F.col(name))
            for name, prior in COLD_START.items()
        }
    )


def _get_features_and_node_count(
    games: DataFrame, models: DataFrame
) -> tuple[list[str], int]:
    """Return the features required by any model and the total node count across all models."""
    node_counts = models.groupBy("features").agg(
        F.expr("coalesce(sum(size(nodes)), 0) AS n_nodes")
    )
    rows = collect_summary(node_counts, "feature lists")
    required = sorted({name for row in rows for name in row.features or ()})
    if missing := sorted(set(required) - set(games.columns)):
        raise ValueError(
            f"The models need features that the game table lacks: {', '.join(missing)}."
        )
    return required, sum(row.n_nodes for row in rows)


def _salted_join_models(
    blocks: DataFrame, models: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join blocks to their models on a salted key, since low-cardinality keys such as season limit parallelism."""
    n_salts = blocks.sparkSession.sparkContext.defaultParallelism
    salted_blocks = blocks.selectExpr("*", f"pmod(hash(games), {n_salts}) AS _salt")
    replicated_models = models.selectExpr(
        "*", f"explode(sequence(0, {n_salts - 1})) AS _salt"
    )
    # Use a sort-merge join: a broadcast join would pack and score in the same task, with a Python worker for each.
    return salted_blocks.join(
        replicated_models.hint("merge"), [*on, "_salt"], how
    ).drop("_salt")


def _select_scoring_columns(
    games: DataFrame, on: Sequence[str], keep: Sequence[str], features: list[str]
) -> DataFrame:
    feature_exprs = (
        f"double(`{name}`) AS x{index}" for index, name in enumerate(features)
    )
    # Sort by the join key so that each block is filled with games that use the same models.
    return games.selectExpr(
        *on, f"struct({', '.join(keep)}) AS game", *feature_exprs
    ).sortWithinPartitions(*on)


def _pack_game_blocks(games: DataFrame, on: Sequence[str]) -> DataFrame:
    key_schema = StructType([games.schema[key] for key in on])
    schema = key_schema.add("games", ArrayType(games.schema["game"].dataType)).add(
        "matrix", "binary"
    )
    return games.mapInArrow(partial(ensembles.pack_games, keys=list(on)), schema)


def _apply_kernel(
    kernel: Callable,
    games: DataFrame,
    models: DataFrame,
    n_nodes: int,
    on: Sequence[str],
    by: Sequence[str],
    result_ddl: str,
    how: str = "inner",
) -> DataFrame:
    """Apply a kernel to game blocks and their models. Each row it yields has the block's `tags` and one game."""
    tag_schema = StructType(
        [*(games.schema[key] for key in on), *(models.schema[key] for key in by)]
    ).toNullable()
    schema = StructType(
        [
            StructField("tags", tag_schema),
            games.schema["game"],
            *StructType.fromDDL(result_ddl),
        ]
    )
    if n_nodes <= MAX_BROADCAST_NODES:
        broadcast_models = games.sparkSession.sparkContext.broadcast(models.toArrow())
        score_partition = partial(
            ensembles.score_games,
            kernel=kernel,
            models=broadcast_models,
            on=list(on),
            tags=tag_schema.names,
            how=how,
        )
        scored = games.mapInArrow(score_partition, schema)
    else:
        limit_batch_bytes(games.sparkSession)
        joined = _salted_join_models(_pack_game_blocks(games, on), models, on, how)
        scored = (
            joined.withColumn("tags", F.struct(*tag_schema.names))
            .drop(*tag_schema.names)
            .mapInArrow(kernel, schema)
        )
    return scored.selectExpr("tags.*", "game.*", "* EXCEPT (tags, game)")
