"""Factory for signal snapshot test records."""

from factorloom.policy import AgeLimits
from factorloom.research.diagnostics import STATUSES
from factorloom.vocabulary import SCORES


def record(day, ticker, score, sector="TECH", **overrides):
    """Build an internally consistent snapshot record with all five scores set to `score`."""
    is_scored = score is not None
    return {
        "rebalance_date": day,
        "ticker": ticker,
        "cik": "1",
        "sector": sector,
        **dict.fromkeys(SCORES, score),
        "is_score_eligible": is_scored,
        "is_research_signal_eligible": is_scored,
        "signal_price": 10.0,
        **AgeLimits().by_age_column(),
        **dict.fromkeys(STATUSES, "available" if is_scored else "missing_sector"),
        **overrides,
    }
