"""Pipelines (raw to trusted, trusted to refined, the full refresh) and named queries."""
