"""Default parameters shared by several jobs."""

SEASONS = (2020, 2021, 2022, 2023, 2024)
SEED = 42

# Regular-season week range and the game type values that identify it in schedules.
FIRST_WEEK = 1
LAST_WEEK = 18
REGULAR_GAME_TYPES = ("REG", "Regular")

# Minimum number of plays for an offense's or defense's weekly statistics to be included.
MIN_PLAYS = 20

# Form: the rolling window size and the smoothing factor of the exponentially weighted mean.
ROLLING_WEEKS = 3
EWM_ALPHA = 0.3

# Feature selection: the minimum absolute correlation with a score, and the maximum number of features to keep.
MIN_CORRELATION = 0.35
MAX_FEATURES = 6

HOLDOUT_PERCENT = 30
CALIBRATION_BINS = 10

# Default predictions when there is no training data yet: league-average points and a small home advantage.
COLD_START = {"pred_home_points": 24.5, "pred_away_points": 22.0, "pred_home_wp": 0.53}

# The model covered in detail by reports and used as the baseline in model comparisons.
PRIMARY_MODEL = "poisson"

# Default bookmaker margin for markets that do not specify one.
MARGIN = 0.05
