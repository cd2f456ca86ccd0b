"""Column expressions: play labels, null-safe arithmetic, probabilities and odds formats."""
