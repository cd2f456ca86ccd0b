"""Train, score and explain the points and win probability models."""
