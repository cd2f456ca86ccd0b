"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.toolkit import files

_PLAY_SCHEMA = """
    play_id bigint, game_id string, season int, week int, season_type string, posteam string, defteam string,
    down int, ydstogo double, yardline_100 double, play_type string, pass double, rush double, epa double,
    xpass double, special_teams_play double, timeout double, penalty double, qb_spike double, qb_kneel double,
    interception double, fumble_lost double, play_desc string, loaded_at timestamp
"""
_GAME_SCHEMA = """
    game_id string, season int, week int, game_type string, home_team string, away_team string,
    home_score int, away_score int
"""

TREE_NODES_TYPE = """array<struct<
    tree: int, node: int, feature: string, threshold: double, yes_node: int, no_node: int, missing_node: int,
    gain: double, cover: double, leaf_value: double
>>"""

SCHEMAS = {
    "plays": _PLAY_SCHEMA,
    "play_corrections": f"correction_id bigint, withdrawn boolean, {_PLAY_SCHEMA}",
    "schedules": f"{_GAME_SCHEMA}, kickoff timestamp, stadium string",
    "plays_fallback": """
        play_id bigint, game_id string, season_year int, game_week int, season_type string, pos_team string,
        def_team string, down int, yardline double, play_type string, pass_attempt double, rush_attempt double,
        xpass double, special_teams_play double, timeout double, penalty double, qb_spike double, qb_kneel double
    """,
    "schedules_fallback": _GAME_SCHEMA,
    "forecasts": """
        forecast_id bigint, model string, game_id string, issued_at timestamp,
        pred_home_points double, pred_away_points double, pred_home_wp double
    """,
    "markets": "market_id bigint, outcome_idx int, prob double",
    "odds_requests": """
        request_id bigint, requested_at timestamp, probs array<double>, category string, odds_method string,
        margin double, gross_margin double, normalize_probs boolean
    """,
    "stored_models": f"""
        model_id bigint, config string, season int, predicts string, objective string, base_margin double,
        features array<string>, nodes {TREE_NODES_TYPE}
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which is a Parquet file or directory named `<name>.parquet`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    # The file source requires a directory or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        table_path(data_dir, f"{{{name}}}") if files.is_file(spark, path) else path
    )
