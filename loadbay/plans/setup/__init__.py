"""Housekeeping: export ingestion, new store setup and SQL helper functions."""
