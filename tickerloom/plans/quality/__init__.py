"""Data quality jobs for landed payloads and stored tables."""
