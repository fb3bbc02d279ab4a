"""Structured Streaming jobs that process a table's files as they arrive.

Each job processes all available data and returns its stored result. Jobs that accept `every` keep
running when given that trigger interval. Checkpoints are kept in the store, so a rerun resumes
where the previous run stopped. Late rows are never dropped, and results do not depend on arrival
order or micro-batch boundaries.
"""
