from hashmark.operators import cutoffs
from hashmark.operators.opponents import adjust_rates
from hashmark.operators.plays import label_plays
from tests.support import assert_same_rows, make_df, measured
from tests.test_weekly_ratings import make_round_robin_plays


def test_matchup_is_joined_to_opponent_once_for_all_later_weeks(
    spark, set_conf, monkeypatch
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    play_rows = make_round_robin_plays(n_weeks=17, n_teams=12)
    plays = label_plays(make_df(spark, "plays", play_rows)).selectExpr(
        "*", "epa / 2 AS exp_pass_prob"
    )
    with measured(spark) as metrics:
        rates = adjust_rates(plays).toArrow()
    assert len(rates) == 3 * 17 * 12 and metrics["shuffled"] < 20 * len(play_rows)
    monkeypatch.setattr(cutoffs, "CUTOFFS_PER_BATCH", 10)
    assert_same_rows(adjust_rates(plays), rates)
