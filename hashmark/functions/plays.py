"""Column expressions that label individual plays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.functions.numeric import bin_by_upper_bound

# Inclusive upper bounds, in yards, of the bins for distance to a first down and to the goal line.
DISTANCE_BINS = {"short": 3, "med": 7, "long": 10, "xl": 15}
FIELD_POSITION_BINS = {"red": 20, "front": 40, "mid": 60, "back": 80}

# Play types and 0/1 flag columns that exclude a play from modelling.
EXCLUDED_PLAY_TYPES = ("no_play", "kickoff", "extra_point", "two_point_attempt", "punt")
EXCLUSION_FLAGS = ("special_teams_play", "timeout", "penalty", "qb_spike", "qb_kneel")


def distance_bin(column: str = "ydstogo") -> Column:
    """Bin the yards to a first down from 'short' to 'xlplus', or 'unk' if missing."""
    return bin_by_upper_bound(column, DISTANCE_BINS, above="xlplus", missing="unk")


def field_position_bin(column: str = "yardline_100") -> Column:
    """Bin the yards to the goal line from 'red' to 'deep', or 'unk' if missing."""
    return bin_by_upper_bound(column, FIELD_POSITION_BINS, above="deep", missing="unk")


def is_set(flag: str) -> Column:
    """Return whether a flag column is nonzero. Null and NaN evaluate to false."""
    return F.expr(f"coalesce(nanvl(`{flag}`, 0) != 0, false)")


def exclusion_reason() -> Column:
    """Return the first exclusion rule a play matches, or 'valid'. A null season type is treated as regular season."""
    flag_cases = " ".join(f"WHEN {flag} = 1 THEN '{flag}'" for flag in EXCLUSION_FLAGS)
    return F.expr(f"""
        CASE
            WHEN season_type != 'REG' THEN 'season_type'
            WHEN play_type IN {EXCLUDED_PLAY_TYPES} THEN 'play_type'
            WHEN play_type IS NULL THEN 'missing_play_type'
            {flag_cases}
            ELSE 'valid'
        END
    """)


def is_valid_play() -> Column:
    """Return whether a play is an ordinary regular-season snap. Never null."""
    return exclusion_reason() == "valid"


def is_turnover() -> Column:
    """Return whether the play ended in an interception or a lost fumble. Never null."""
    return F.expr("coalesce(interception = 1 OR fumble_lost = 1, false)")
