"""Incremental table updates from landing files. Late rows are never dropped, and replays are idempotent."""
