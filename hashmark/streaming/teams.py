"""Incrementally update team statistics as plays arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.operators.form import form_columns, with_form
from hashmark.operators.plays import label_plays
from hashmark.operators.situations import SITUATION_KEYS, with_expected_pass
from hashmark.operators.team_weeks import (
    SIDE_TEAM_WEEK_KEYS,
    TEAM_WEEK_KEYS,
    side_weeks,
    with_rates_over_expected,
)
from hashmark.plans.workspace import Workspace
from hashmark.settings import MIN_PLAYS
from hashmark.streaming.job import StreamJob
from hashmark.toolkit.joins import null_safe_join
from hashmark.toolkit.scratch import stored

_TEAM_WEEK_SCHEMA = "season int, week int, team string"
_SERIES_KEYS = ("side", "season", "team")


def track_team_weeks(workspace: Workspace, plays: DataFrame) -> StreamJob:
    """Build a job that maintains weekly offense and defense statistics.

    The streaming aggregation emits only the team-weeks that each batch changed.
    """
    weekly_df = side_weeks(label_plays(plays))
    table = workspace.keyed_table("team_weeks", SIDE_TEAM_WEEK_KEYS, weekly_df.schema)
    return StreamJob(workspace, "team_weeks", weekly_df, table.upsert, table.read)


def track_form(
    workspace: Workspace, plays: DataFrame, min_plays: int = MIN_PLAYS
) -> StreamJob:
    """Build a job that maintains EPA form for offense and defense.

    A changed week affects only later weeks in the same (side, season, team) series.
    """
    form_cols = form_columns(["epa_per_play"])
    # Play counts only increase, so a week that reaches min_plays never needs to be retracted.
    epa_df = (
        side_weeks(label_plays(plays))
        .filter(f"plays >= {min_plays}")
        .selectExpr(*SIDE_TEAM_WEEK_KEYS, "epa_per_play")
    )
    weeks = workspace.keyed_table(
        "form_weeks", SIDE_TEAM_WEEK_KEYS, epa_df.schema, cluster_by=["season", "team"]
    )
    form_ddl = ", ".join(f"{name} double" for name in form_cols)
    form = workspace.keyed_table(
        "team_form",
        SIDE_TEAM_WEEK_KEYS,
        f"side string, {_TEAM_WEEK_SCHEMA}, {form_ddl}",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored(batch_df, "changed-weeks") as changed_df:
            weeks.upsert(changed_df, batch_id)
            first_changed_weeks = changed_df.groupBy(*_SERIES_KEYS).agg(
                F.expr("min(week) AS first_change")
            )
            series = null_safe_join(
                weeks.look_up(changed_df, on=_SERIES_KEYS),
                first_changed_weeks,
                _SERIES_KEYS,
            )
            updates_df = with_form(series, ["epa_per_play"], _SERIES_KEYS).filter(
                "week >= first_change OR week IS NULL"
            )
            form.upsert(updates_df, batch_id)

    return StreamJob(workspace, "team_form", epa_df, apply_batch, form.read)


def track_pass_over_expected(
    workspace: Workspace, plays: DataFrame, min_plays: int = MIN_PLAYS
) -> StreamJob:
    """Build a job that maintains the expected-pass table and each offense's weekly pass rate over expected.

    New plays change their season's expected pass rates, which affects every team-week in that season. Storing play
    counts per team-week and situation allows those to be recomputed without rereading old plays or other seasons.
    """
    situation_ddl = "down int, ydstogo_bin string, yardline_bin string"
    count_keys = (*TEAM_WEEK_KEYS, *SITUATION_KEYS[1:])
    xpass_totals = workspace.keyed_table(
        "xpass_totals",
        SITUATION_KEYS,
        f"season int, {situation_ddl}, xpass_sum double, xpass_count bigint",
    )
    expected_pass = workspace.keyed_table(
        "expected_pass",
        SITUATION_KEYS,
        f"season int, {situation_ddl}, exp_pass_prob double",
    )
    play_counts = workspace.keyed_table(
        "team_week_situations",
        count_keys,
        f"{_TEAM_WEEK_SCHEMA}, {situation_ddl}, plays bigint, pass_plays bigint",
        cluster_by=TEAM_WEEK_KEYS,
    )
    rates = workspace.keyed_table(
        "pass_over_expected",
        TEAM_WEEK_KEYS,
        f"{_TEAM_WEEK_SCHEMA}, plays bigint, pass_rate double, exp_pass_rate double, proe double, rroe double",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = batch_df.groupBy(*count_keys).agg(
            F.expr("count(*) AS plays"),
            F.expr("count_if(is_pass) AS pass_plays"),
            F.expr("sum(xpass) AS xpass_sum"),
            F.expr("count(xpass) AS xpass_count"),
        )
        with stored(totals_df, "cells") as df:
            sums = df.groupBy(*SITUATION_KEYS).agg(
                *(F.sum(name).alias(name) for name in ("xpass_sum", "xpass_count"))
            )
            workspace.write_together(
                lambda: xpass_totals.add(sums, batch_id),
                lambda: play_counts.add(df, batch_id),
            )

        updated = xpass_totals.written_in(batch_id)
        expected_pass.upsert(
            updated.selectExpr(
                "*", "try_divide(xpass_sum, xpass_count) AS exp_pass_prob"
            ),
            batch_id,
        )
        affected_df = play_counts.look_up(updated, on=["season"])
        rates.upsert(
            _compute_weekly_rates(
                with_expected_pass(affected_df, expected_pass.read()), min_plays
            ),
            batch_id,
        )

    plays_df = (
        label_plays(plays)
        .withColumnRenamed("posteam", "team")
        .selectExpr(*count_keys, "is_pass", "xpass")
    )
    return StreamJob(workspace, "pass_over_expected", plays_df, apply_batch, rates.read)


def _compute_weekly_rates(play_counts_df: DataFrame, min_plays: int) -> DataFrame:
    weekly_df = play_counts_df.groupBy(*TEAM_WEEK_KEYS).agg(
        F.expr("sum(plays) AS plays"),
        F.expr("sum(pass_plays) / sum(plays) AS pass_rate"),
        F.expr(
            "sum(plays * exp_pass_prob) / sum(plays) FILTER (WHERE exp_pass_prob IS NOT NULL) AS exp_pass_rate"
        ),
    )
    return with_rates_over_expected(weekly_df.filter(f"plays >= {min_plays}"))
