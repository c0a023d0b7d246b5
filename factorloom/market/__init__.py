"""Market-wide metrics from daily prices and filings."""
