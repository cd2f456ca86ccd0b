"""Play feed queries: ingestion, normalization, labelling, data quality checks and corrections."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.numeric import nan_to_null
from hashmark.operators import profiles, reconciliation
from hashmark.operators.plays import (
    audit_exclusions,
    label_plays,
    normalize_plays,
    reconcile_with_schedule,
)
from hashmark.operators.situations import (
    SITUATION_KEYS,
    expected_pass,
    with_expected_pass,
)
from hashmark.plans.corrections import PlayStore, refresh_offense_weeks
from hashmark.plans.ingest import ingest, sources_in, summarize_landing
from hashmark.plans.workspace import Workspace
from hashmark.settings import SEASONS
from hashmark.sources.deliveries import read_feed
from hashmark.sources.formats import write_parquet
from hashmark.sources.tables import read_table, table_path


def read_labelled_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plays table and add the flag and bin columns from `label_plays`."""
    return label_plays(read_table(spark, data_dir, "plays"))


def ingest_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons: Iterable[int] = SEASONS,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest plays and schedules for `seasons`, using the fallback provider if needed, and return a summary."""
    workspace = Workspace.at(spark, out_dir)
    ingest(workspace, sources_in(data_dir), seasons)
    return summarize_landing(workspace)


def normalize_play_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fallback provider's feed and normalize it to the standard schema."""
    return normalize_plays(read_feed(spark, table_path(data_dir, "plays_fallback")))


def prepare_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's pass, rush and validity flags, and its distance and field-position bins."""
    return read_labelled_plays(spark, data_dir).selectExpr(
        "play_id",
        "game_id",
        "is_pass",
        "is_rush",
        "is_valid_model_play",
        "ydstogo_bin",
        "yardline_bin",
    )


def play_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays excluded by each validation rule, per season."""
    return audit_exclusions(read_table(spark, data_dir, "plays"))


def schedule_play_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag games that are unscheduled, unplayed, missing from the feed or have too few plays to compute features."""
    return reconcile_with_schedule(
        read_table(spark, data_dir, "plays"), read_table(spark, data_dir, "schedules")
    )


def reconcile_play_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the two providers' feeds, publish mismatches and unmatched plays, and return a per-game summary."""
    feeds = read_table(spark, data_dir, "plays"), normalize_play_schema(spark, data_dir)
    comparison_df = reconciliation.materialize_comparison(*feeds)
    with Workspace.at(spark, out_dir).publishing("reconcile") as staging:
        staging.write_together(
            lambda: write_parquet(
                reconciliation.disagreements(comparison_df),
                staging.reports("disagreements.parquet"),
            ),
            lambda: write_parquet(
                reconciliation.unmatched_plays(comparison_df),
                staging.reports("unmatched_plays.parquet"),
            ),
        )
    return reconciliation.summarize_games(comparison_df)


def expected_pass_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league-wide expected pass probability by season, down, distance and field position."""
    return expected_pass(read_labelled_plays(spark, data_dir))


def play_expected_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with the expected pass probability for its situation."""
    return with_expected_pass(read_labelled_plays(spark, data_dir)).selectExpr(
        "play_id",
        "season",
        "week",
        "posteam",
        "down",
        "ydstogo_bin",
        "yardline_bin",
        "is_pass",
        "exp_pass_prob",
    )


def approx_situation_epa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate EPA quantiles for valid plays, by season and situation."""
    valid_df = read_labelled_plays(spark, data_dir).filter("is_valid_model_play")
    quantiles_df = profiles.quantiles(
        valid_df, SITUATION_KEYS, ["epa"], percents=(5, 25, 50, 75, 95)
    )
    return quantiles_df.selectExpr(
        *SITUATION_KEYS, "pct", "n AS n_plays", "quantile AS epa_quantile"
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of plays, games and teams per week, per season and overall."""
    return profiles.feed_coverage(read_table(spark, data_dir, "plays"))


def merge_play_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the plays, merge the provider's corrections (updates, inserts and deletes), and return the result."""
    store = PlayStore(Workspace.at(spark, out_dir))
    store.load(read_table(spark, data_dir, "plays"))
    store.merge(read_table(spark, data_dir, "play_corrections"))
    output_columns = (
        "play_id",
        "correction_id",
        "game_id",
        "season",
        "week",
        "posteam",
        "defteam",
        "play_type",
    )
    return store.read().select(
        *output_columns,
        *(nan_to_null(name).alias(name) for name in ("pass", "rush", "epa"))
    )


def refresh_team_weeks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the weekly offense table, merge the corrections, and recompute only the affected team-weeks."""
    workspace = Workspace.at(spark, out_dir)
    store = PlayStore(workspace)
    store.load(read_table(spark, data_dir, "plays"))
    refresh_offense_weeks(workspace)
    store.merge(read_table(spark, data_dir, "play_corrections"))
    return refresh_offense_weeks(workspace)
