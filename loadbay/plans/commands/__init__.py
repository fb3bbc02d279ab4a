"""Command feed jobs: ingestion, label printing and printer reports."""
