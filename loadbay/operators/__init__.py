"""Warehouse business rules as DataFrame transformations that do not modify any table."""
