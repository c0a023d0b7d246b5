"""Exploratory analytics on a serving snapshot. Scores are never recomputed, and unscored members are always counted."""
