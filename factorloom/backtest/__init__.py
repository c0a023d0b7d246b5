"""Backtests of the scores' predictive power: forward returns, quintile portfolios and walk-forward models."""
