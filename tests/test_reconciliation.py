import pytest

from hashmark.queries.plays import reconcile_play_feeds
from tests.odd_rows import make_play
from tests.support import NAN, make_arrow_table, append_file, to_sorted_rows


def test_publishes_all_mismatches_and_unmatched_plays(spark, workspace, tmp_path):
    overrides = {"game_id": "same", "xpass": NAN, "pass": 2, "rush": None}
    primary = [
        make_play(1, **overrides),
        make_play(1, **overrides),
        make_play(2),
        make_play(3),
        make_play(4, game_id="moved"),
    ]
    fallback = [
        make_play(1, game_id="same", xpass=None, rush=0, epa=9),
        make_play(2, posteam="AAA ", down=None),
        make_play(4),
    ]
    for name, rows in (
        ("plays", primary),
        ("plays_fallback", [*fallback, make_play(5, game_id="theirs")]),
    ):
        append_file(tmp_path, name, make_arrow_table("plays", rows))
    assert to_sorted_rows(
        reconcile_play_feeds(spark, str(tmp_path), workspace.root)
    ) == [
        ("moved", "primary_only", 1, 0, 0, 0, ""),
        ("odd", "different", 2, 2, 1, 1, "down,posteam"),
        ("same", "equal", 1, 1, 1, 0, ""),
        ("theirs", "fallback_only", 0, 1, 0, 0, ""),
    ]
    mismatches, unmatched = (
        to_sorted_rows(
            spark.read.parquet(
                workspace.published("reconcile").reports(f"{name}.parquet")
            )
        )
        for name in ("disagreements", "unmatched_plays")
    )
    assert mismatches == [
        ("odd", 2, "down", "1", None),
        ("odd", 2, "posteam", "AAA", "AAA "),
    ]
    assert unmatched == [
        ("moved", 4, "primary"),
        ("odd", 3, "primary"),
        ("odd", 4, "fallback"),
        ("theirs", 5, "fallback"),
    ]


@pytest.mark.parametrize(
    ("primary", "fallback", "expected"),
    [
        ([], [], []),
        ([], [make_play(1), make_play(1)], [("odd", "fallback_only", 0, 1, 0, 0, "")]),
        (
            [
                make_play(None),
                make_play(None),
                make_play(1, game_id=None, posteam=None),
            ],
            [make_play(None), make_play(1, game_id=None)],
            [
                (None, "different", 1, 1, 1, 1, "posteam"),
                ("odd", "equal", 1, 1, 1, 0, ""),
            ],
        ),
    ],
    ids=["no plays", "one feed", "null keys"],
)
def test_reconciles_empty_feeds_and_null_keys(
    spark, workspace, tmp_path, primary, fallback, expected
):
    for name, rows in (("plays", primary), ("plays_fallback", fallback)):
        append_file(tmp_path, name, make_arrow_table("plays", rows))
    assert (
        to_sorted_rows(reconcile_play_feeds(spark, str(tmp_path), workspace.root))
        == expected
    )
