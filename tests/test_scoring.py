import math
import tracemalloc
from itertools import combinations

import numpy as np
import pytest

from hashmark.kernels import ensembles
from hashmark.models.scoring import explain, predict
from hashmark.queries import models as model_queries
from hashmark.sources.tables import read_table
from tests.support import make_arrow_table, make_df, to_sorted_rows

FEATURES = ["c", "a", "b", "unused"]
GAMES_SCHEMA = "game_id string, season int, a double, b double, c double, unused double"


def make_random_tree(rng, tree_id):
    """Build an unbalanced tree with non-contiguous node IDs that often splits on the same feature twice."""
    node_ids = iter(rng.permutation(99) + 1)

    def build_subtree(node_id, cover, depth):
        if depth == 4 or rng.random() < 0.2:
            return [
                {
                    "tree": tree_id,
                    "node": node_id,
                    "cover": cover,
                    "leaf_value": rng.normal(),
                }
            ]
        yes_id = next(node_ids)
        no_id = next(node_ids)
        yes_frac = rng.uniform(0.1, 0.9)
        rule = {
            "feature": rng.choice(FEATURES[:3]),
            "threshold": rng.integers(-1, 2),
            "gain": rng.random(),
        }
        children = {
            "yes_node": yes_id,
            "no_node": no_id,
            "missing_node": rng.choice([yes_id, no_id]),
        }
        split = {"tree": tree_id, "node": node_id, "cover": cover} | rule | children
        return [
            *build_subtree(no_id, cover * (1 - yes_frac), depth + 1),
            split,
            *build_subtree(yes_id, cover * yes_frac, depth + 1),
        ]

    return build_subtree(0, 100.0, 0)


def make_model(nodes, **overrides):
    defaults = {
        "config": "m",
        "season": 1,
        "predicts": "home",
        "objective": "poisson",
        "base_margin": 0.5,
    }
    return defaults | {"features": FEATURES, "nodes": nodes} | overrides


def expected_score(model, game, known_features):
    """Return the expected raw score given `known_features`, averaging splits on other features by cover."""
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}

    def evaluate(tree_id, node_id):
        node = nodes[tree_id, node_id]
        if "leaf_value" in node:
            return node["leaf_value"]
        if node["feature"] not in known_features:
            children = (node["yes_node"], node["no_node"])
            return (
                sum(
                    nodes[tree_id, child]["cover"] * evaluate(tree_id, child)
                    for child in children
                )
                / node["cover"]
            )
        x = game[node["feature"]]
        return evaluate(
            tree_id,
            node[
                (
                    "missing_node"
                    if x is None
                    else "yes_node" if x < node["threshold"] else "no_node"
                )
            ],
        )

    return model["base_margin"] + sum(
        evaluate(tree_id, 0) for tree_id, node_id in nodes if node_id == 0
    )


def shapley_value(model, game, feature):
    other_features = [name for name in model["features"] if name != feature]
    return sum(
        (
            expected_score(model, game, {*subset, feature})
            - expected_score(model, game, subset)
        )
        / (math.comb(len(other_features), size) * len(model["features"]))
        for size in range(len(other_features) + 1)
        for subset in combinations(other_features, size)
    )


@pytest.fixture(scope="module")
def models():
    rng = np.random.default_rng(12)
    forest = [
        node
        for tree_id in (9, 2, 5, 40, 0, 7)
        for node in make_random_tree(rng, tree_id)
    ]
    single_leaf = [{"tree": 0, "node": 0, "cover": 1.0, "leaf_value": 2.0}]
    base_models = [
        make_model(forest),
        make_model(single_leaf, config="leaf"),
        make_model([], config="no trees"),
    ]
    return {
        model["config"]: model
        for model in [
            *base_models,
            make_model(single_leaf, config="blind", features=[]),
        ]
    }


@pytest.fixture(scope="module")
def games():
    values = np.random.default_rng(13).choice([-2, -1, 0, 0.5, 1, None], (30, 4))
    return {
        str(i): {"game_id": str(i), "season": 1} | dict(zip(FEATURES, row))
        for i, row in enumerate(values)
    }


def test_predictions_match_reference_tree_traversal(spark, games, models):
    input_dfs = make_df(spark, GAMES_SCHEMA, games.values()), make_df(
        spark, "stored_models", models.values()
    )
    prediction_rows = to_sorted_rows(
        predict(*input_dfs, on=["season"], keep=["game_id"], by=["config"])
    )
    assert len(prediction_rows) == len(games) * len(models)
    for _, config, game_id, *predictions in prediction_rows:
        raw_score = expected_score(models[config], games[game_id], FEATURES)
        assert predictions == [pytest.approx(math.exp(raw_score)), None, None]


def test_shap_values_match_brute_force(spark, games, models):
    input_dfs = make_df(spark, GAMES_SCHEMA, games.values()), make_df(
        spark, "stored_models", models.values()
    )
    shap_rows = to_sorted_rows(
        explain(*input_dfs, on=["season"], keep=["game_id"], by=["config"])
    )
    assert len(shap_rows) == len(games) * sum(
        len(model["features"]) for model in models.values()
    )
    for _, config, game_id, feature, value, expected_raw in shap_rows:
        assert value == pytest.approx(
            shapley_value(models[config], games[game_id], feature), abs=1e-13
        )
        assert expected_raw == pytest.approx(
            expected_score(models[config], games[game_id], ()), abs=1e-13
        )


def explain_locally(model, games):
    """Return the expected raw score, per-game SHAP values and peak memory usage in bytes, without using Spark."""
    ensemble = ensembles._load_ensemble(
        make_arrow_table("stored_models", [model]).to_struct_array()[0]
    )
    feature_matrix = np.array(
        [[game[name] for game in games] for name in model["features"]], dtype=float
    )
    tracemalloc.start()
    try:
        expected_sum, shap_values = ensembles._compute_shap_values(
            ensemble, feature_matrix
        )
        return (
            model["base_margin"] + expected_sum,
            shap_values.T,
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


def make_deep_tree(rng, tree_id, features, depth, is_full):
    """Build a complete binary tree if `is_full`, otherwise one where only the "no" children split further."""
    nodes, queue = [], [(0, 0, 1000.0)]
    for node_id, level, cover in queue:
        nodes.append({"tree": tree_id, "node": node_id, "cover": cover})
        if level == depth or (node_id % 2 and not is_full):
            nodes[-1]["leaf_value"] = rng.normal()
            continue
        yes_id = len(queue)
        yes_frac = rng.uniform(0.1, 0.9 if is_full else 0.2)
        nodes[-1] |= {
            "feature": rng.choice(features),
            "threshold": rng.normal() - 2 * (not is_full),
        }
        nodes[-1] |= {
            "yes_node": yes_id,
            "no_node": yes_id + 1,
            "missing_node": yes_id + 1,
        }
        queue += [
            (yes_id, level + 1, cover * yes_frac),
            (yes_id + 1, level + 1, cover * (1 - yes_frac)),
        ]
    return nodes


def test_shap_on_full_depth_ten_trees_is_additive_and_uses_bounded_memory():
    rng = np.random.default_rng(14)
    features = [f"x{i}" for i in range(20)]
    nodes = [
        node
        for tree_id in range(10)
        for node in make_deep_tree(rng, tree_id, features, 10, is_full=True)
    ]
    model = make_model(nodes, features=features)
    games = [dict(zip(features, row)) for row in rng.normal(size=(300, 20))]
    base_value, shap_values, peak_bytes = explain_locally(model, games)
    assert peak_bytes < 8 << 20 and base_value == pytest.approx(
        expected_score(model, None, ()), abs=1e-12
    )
    for game, values in list(zip(games, shap_values))[::20]:
        assert base_value + values.sum() == pytest.approx(
            expected_score(model, game, features), abs=1e-12
        )


def test_shap_on_depth_sixty_tree_matches_brute_force():
    rng = np.random.default_rng(15)
    features = list("abcdefg")
    model = make_model(
        make_deep_tree(rng, 0, features, 60, is_full=False), features=features
    )
    games = [
        dict(zip(features, row))
        for row in rng.choice([-2.5, -1, 0, 1, 3, None], (6, 7))
    ]
    for game, values in zip(games, explain_locally(model, games)[1]):
        assert list(values) == pytest.approx(
            [shapley_value(model, game, name) for name in features], abs=1e-12
        )


def test_shap_values_of_saved_models_sum_to_predictions(spark, small_dir):
    shap_values = model_queries.shap_game_values(spark, small_dir).toPandas()
    predictions = model_queries.score_games(spark, small_dir).toPandas()
    shap_by_game = shap_values[shap_values.predicts == "wp"].groupby(
        ["config", "game_id"]
    )
    raw_scores = shap_by_game.shap_value.sum() + shap_by_game.expected_raw.first()
    after_week_one = predictions[predictions.week > 1].set_index(["config", "game_id"])
    np.testing.assert_allclose(
        1 / (1 + np.exp(-raw_scores[after_week_one.index])), after_week_one.pred_home_wp
    )

    keys = ["config", "season", "predicts", "feature"]
    abs_shap = (
        shap_values.merge(predictions)
        .assign(size=lambda df: df.shap_value.abs())
        .groupby(keys)["size"]
    )
    summary = (
        model_queries.shap_summary(spark, small_dir)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    np.testing.assert_allclose(
        summary[["n_games", "mean_abs_shap"]], abs_shap.agg(["count", "mean"])
    )
    ranks = (
        summary.mean_abs_shap.round(9)
        .groupby(keys[:3])
        .rank(method="first", ascending=False)
    )
    assert (summary.feature_rank == ranks).all()


def test_points_are_clipped_at_zero_and_left_join_keeps_games_without_model(spark):
    models_df = make_df(
        spark,
        "stored_models",
        [make_model([], objective="squared_error", base_margin=-3)],
    )
    predictions_df = predict(
        make_df(spark, GAMES_SCHEMA, [("x", 1), ("y", 2)]),
        models_df,
        ["season"],
        ["game_id"],
        how="left",
    )
    assert to_sorted_rows(predictions_df, "game_id", "pred_home_points") == [
        ("x", 0),
        ("y", None),
    ]


def test_missing_feature_column_is_named_in_error(spark, models):
    models_df = make_df(spark, "stored_models", models.values())
    with pytest.raises(ValueError, match="lacks: b"):
        predict(
            make_df(spark, GAMES_SCHEMA, []).drop("b"),
            models_df,
            ["season"],
            ["game_id"],
        )
