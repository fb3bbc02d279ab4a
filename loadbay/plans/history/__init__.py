"""Shipment history maintenance, reporting and invoice sweep jobs."""
