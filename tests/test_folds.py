import math

import pytest

from hashmark.operators.folds import holdout_split, holdout_training_sets, weekly_folds
from hashmark.queries.games import prior_season_training, stratified_holdout_split
from tests.support import make_df, to_sorted_rows

GAMES_SCHEMA = "game_id string, season int, week int"


def assert_quotas_are_met(split):
    for _, season in split.groupby("season"):
        target = math.ceil(3 * len(season) / 10)
        assert set(season.season_test_games) == {target} == {season.held_out.sum()}
        weeks = season.groupby("week").agg(
            n=("week", "size"), stated=("week_games", "mean"), held=("held_out", "sum")
        )
        base_quota, remainder = divmod(target * weeks.n, len(season))
        extra = weeks.held - base_quota
        assert (weeks.stated == weeks.n).all() and set(extra) <= {0, 1}
        assert min(remainder[extra == 1], default=math.inf) >= max(
            remainder[extra == 0], default=0
        )


def test_holds_out_30_percent_per_season_by_largest_remainder(spark):
    season_sizes = {1: 1, 2: 7, 3: 10, 4: 256, 5: 272}
    games = [
        (f"{season}-{n}", season, n * n % 17)
        for season, size in season_sizes.items()
        for n in range(size)
    ]
    split = holdout_split(make_df(spark, GAMES_SCHEMA, games)).toPandas()
    assert list(split.groupby("season").held_out.sum()) == [1, 3, 3, 77, 82]
    assert_quotas_are_met(split)


def test_stratified_split_meets_quotas_on_sample_schedule(spark, medium_dir):
    assert_quotas_are_met(stratified_holdout_split(spark, medium_dir).toPandas())


def test_split_depends_on_seed_but_not_row_order(spark):
    games = [(f"{n:05d}", 1, 1) for n in range(20_000)]

    def get_holdout_ids(df, **options):
        return [
            int(game_id)
            for (game_id,) in to_sorted_rows(
                holdout_split(df, **options).where("held_out"), "game_id"
            )
        ]

    holdout_ids = get_holdout_ids(make_df(spark, GAMES_SCHEMA, games))
    assert len(holdout_ids) == 6000
    assert sum(n < 10_000 for n in holdout_ids) == pytest.approx(3000, abs=150)
    assert (
        get_holdout_ids(make_df(spark, GAMES_SCHEMA, games[::-1]).repartition(7))
        == holdout_ids
    )
    assert len(
        set(get_holdout_ids(make_df(spark, GAMES_SCHEMA, games), seed=7))
        & set(holdout_ids)
    ) == pytest.approx(1800, abs=150)


def test_training_sets_can_include_all_prior_season_games(spark):
    split = make_df(
        spark,
        f"{GAMES_SCHEMA}, held_out boolean",
        [("a", 1, 1, True), ("b", 1, 1, False), ("c", 3, 1, True)],
    )
    assert to_sorted_rows(holdout_training_sets(split), "fold_season", "game_id") == [
        (1, "b")
    ]
    assert to_sorted_rows(
        holdout_training_sets(split, True), "fold_season", "game_id"
    ) == [(1, "b"), (3, "a"), (3, "b")]


def test_sample_training_sets_exclude_same_season_holdout(spark, small_dir):
    split = stratified_holdout_split(spark, small_dir).collect()
    expected = [
        (season, game.game_id)
        for season in {game.season for game in split}
        for game in split
        if game.season < season or (game.season == season and not game.held_out)
    ]
    assert to_sorted_rows(
        prior_season_training(spark, small_dir), "fold_season", "game_id"
    ) == sorted(expected)


def test_weekly_folds_can_include_prior_seasons(spark):
    games = make_df(spark, GAMES_SCHEMA, [("a", 1, 9), ("b", 2, 1), ("c", 2, 4)])
    assert to_sorted_rows(
        weekly_folds(games, use_prior_seasons=True),
        "fold_season",
        "fold_week",
        "game_id",
        "fold_role",
    ) == [
        (1, 9, "a", "test"),
        (2, 1, "a", "train"),
        (2, 1, "b", "test"),
        (2, 4, "a", "train"),
        (2, 4, "b", "train"),
        (2, 4, "c", "test"),
    ]
