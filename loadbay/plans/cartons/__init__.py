"""Carton jobs: ship vias, labels, customs documents and audits."""
