"""Data sources and sinks: the warehouse export, stored tables, text files and scratch tables."""
