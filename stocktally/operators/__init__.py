"""Audit operators: reusable reconciliation patterns, the six checks and their scopes."""
