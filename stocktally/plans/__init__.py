"""Whole runs of the audit: reports, nightly and backfill runs, history, snapshots and upserts."""
