"""Build a monthly panel of factor scores from raw prices, filings and index membership."""
