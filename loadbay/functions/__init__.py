"""Scalar expression helpers. Arguments are SQL expressions, so columns are passed by name."""
