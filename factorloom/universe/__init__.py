"""Point-in-time index membership and ticker-to-issuer mapping."""
