"""Ingest downloaded prices, filings and sectors into the warehouse."""
