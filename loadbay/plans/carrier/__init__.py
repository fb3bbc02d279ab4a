"""Carrier service integration: requests, responses and the message log."""
