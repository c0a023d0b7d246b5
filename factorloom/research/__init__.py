"""Research samples derived from a scored panel: missing-score diagnostics, coverage, assessment and publishing."""
