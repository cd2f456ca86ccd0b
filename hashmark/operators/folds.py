"""Train/test splits and walk-forward folds of games. Inputs have `game_id`, `season` and `week`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.settings import COLD_START, HOLDOUT_PERCENT, SEED
from hashmark.toolkit.joins import broadcast_if_small, collect_summary, create_local_df

# Split each week's games into 2^12 hash ranges so that ranking is not done in a single task.
_RANGE_BITS = 12


def holdout_split(
    games: DataFrame, percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> DataFrame:
    """Mark a random `percent` of each season's games as `held_out`, stratified by week.

    The season's holdout count is rounded up and allocated to weeks by the largest remainder method. Each week
    holds out the games with the lowest hash of seed and game id, so the split is deterministic.
    """
    hashed = games.selectExpr("*", f"xxhash64({seed}, game_id) AS draw").selectExpr(
        "*", f"shiftright(draw, {64 - _RANGE_BITS}) AS draw_range"
    )
    offset_sql = "sum(count) OVER (PARTITION BY season, week ORDER BY draw_range) - count AS lower_draws"
    range_offsets = (
        hashed.groupBy("season", "week", "draw_range")
        .count()
        .selectExpr("* EXCEPT (count)", offset_sql)
    )
    rank_sql = "lower_draws + row_number() OVER (PARTITION BY season, week, draw_range ORDER BY draw, game_id)"
    return (
        hashed.join(range_offsets, ["season", "week", "draw_range"])
        .join(
            broadcast_if_small(_weekly_holdout_quotas(games, percent)),
            ["season", "week"],
        )
        .selectExpr(
            *games.columns,
            "week_games",
            "season_test_games",
            f"{rank_sql} <= quota AS held_out",
        )
    )


def _weekly_holdout_quotas(games: DataFrame, percent: int) -> DataFrame:
    unallocated = "season_test_games - sum(whole) OVER (PARTITION BY season)"
    remainder_rank = (
        "row_number() OVER (PARTITION BY season ORDER BY remainder DESC, week)"
    )
    return (
        games.groupBy("season", "week")
        .agg(F.expr("count(*) AS week_games"))
        .selectExpr("*", "sum(week_games) OVER (PARTITION BY season) AS season_games")
        .selectExpr(
            "*", f"(season_games * {percent} + 99) DIV 100 AS season_test_games"
        )
        .selectExpr(
            "*",
            "cast(season_test_games AS decimal(18)) * cast(week_games AS decimal(18)) AS share",
        )
        .selectExpr(
            "*", "share DIV season_games AS whole", "share % season_games AS remainder"
        )
        .selectExpr(
            "season",
            "week",
            "week_games",
            "season_test_games",
            f"whole + int({remainder_rank} <= {unallocated}) AS quota",
        )
    )


def holdout_training_sets(
    split: DataFrame, use_prior_seasons: bool = False
) -> DataFrame:
    """Return the training games per `fold_season`: its games that are not held out and, optionally, all prior seasons."""
    if not use_prior_seasons:
        return split.filter("NOT held_out").selectExpr("*", "season AS fold_season")
    seasons_sql = _seasons_array_sql(split)
    return split.selectExpr(
        "*",
        f"explode(filter({seasons_sql}, s -> s > season OR (s = season AND NOT held_out))) AS fold_season",
    )


def weekly_folds(games: DataFrame, use_prior_seasons: bool = False) -> DataFrame:
    """Return one row per game and fold (`fold_season`, `fold_week`) that uses it, with its `fold_role`.

    A fold tests on its own week and trains on the season's earlier weeks and, optionally, all prior seasons.
    """
    calendar = broadcast_if_small(
        games.selectExpr("season AS fold_season", "week AS fold_week").distinct()
    )
    fold_season_sql = (
        f"explode(filter({_seasons_array_sql(games)}, s -> s >= season))"
        if use_prior_seasons
        else "season"
    )
    return (
        games.selectExpr("*", f"{fold_season_sql} AS fold_season")
        .join(calendar, "fold_season")
        .filter("season < fold_season OR week <= fold_week")
        .selectExpr(
            "*",
            "if(season = fold_season AND week = fold_week, 'test', 'train') AS fold_role",
        )
    )


def weekly_training_sets(
    games: DataFrame, use_prior_seasons: bool = False
) -> DataFrame:
    """Return the training rows of `weekly_folds`, with `season` and `week` identifying the fold instead of the game."""
    training = (
        weekly_folds(games, use_prior_seasons)
        .filter("fold_role = 'train'")
        .drop("season", "week", "fold_role")
    )
    return training.withColumnsRenamed({"fold_season": "season", "fold_week": "week"})


def distinct_groups(games: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of `keys`, both as top-level columns and as a `group` struct.

    Assigning these rows to folds in place of the games gives fold membership without duplicating any game.
    """
    groups = games.select(*keys).distinct()
    local_groups = create_local_df(
        games.sparkSession, collect_summary(groups, "groups of games"), groups.schema
    )
    return local_groups.withColumn("group", F.struct(*keys))


def _seasons_array_sql(games: DataFrame) -> str:
    """Return the distinct seasons in `games` as a SQL array literal."""
    seasons = collect_summary(games.select("season").distinct(), "seasons")
    return f"cast(array({', '.join(str(row.season) for row in seasons)}) AS array<int>)"


def weekly_fold_sizes(games: DataFrame) -> DataFrame:
    """Return each weekly fold's size and its training set's mean scores and home win rate, with and without prior seasons.

    The folds are built from weekly aggregates to avoid duplicating games across folds.
    """
    flagged = games.selectExpr(
        "*", "home_score IS NOT NULL AND away_score IS NOT NULL AS scored"
    )
    weekly_totals = flagged.groupBy("season", "week").agg(
        F.expr("count(*) AS games"),
        F.expr("count_if(scored) AS scored"),
        F.expr("sum(home_score) FILTER (WHERE scored) AS home_points"),
        F.expr("sum(away_score) FILTER (WHERE scored) AS away_points"),
        F.expr("count_if(home_score > away_score) AS home_wins"),
    )
    train_filter = "FILTER (WHERE fold_role = 'train' AND (use_prior_seasons OR season = fold_season))"

    def train_mean_sql(column: str, default_key: str) -> str:
        return f"coalesce(try_divide(sum({column}) {train_filter}, sum(scored) {train_filter}), {COLD_START[default_key]}d)"

    return (
        weekly_folds(
            create_local_df(
                games.sparkSession,
                collect_summary(weekly_totals, "weeks"),
                weekly_totals.schema,
            ),
            True,
        )
        .selectExpr("*", "explode(array(false, true)) AS use_prior_seasons")
        .groupBy("fold_season", "fold_week", "use_prior_seasons")
        .agg(
            F.expr("sum(games) FILTER (WHERE fold_role = 'test') AS n_test"),
            F.expr(f"coalesce(sum(games) {train_filter}, 0) AS n_train"),
            F.expr(f"coalesce(sum(scored) {train_filter}, 0) AS n_scored"),
            F.expr(
                f"{train_mean_sql('home_points', 'pred_home_points')} AS mean_home_score"
            ),
            F.expr(
                f"{train_mean_sql('away_points', 'pred_away_points')} AS mean_away_score"
            ),
            F.expr(f"{train_mean_sql('home_wins', 'pred_home_wp')} AS home_win_rate"),
        )
        .withColumnsRenamed({"fold_season": "season", "fold_week": "week"})
    )
