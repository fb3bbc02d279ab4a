"""Warehouse shipping data on Spark: shipment history, ship notices, labels and carrier traffic."""

__version__ = "0.1.0"
