"""Structured Streaming versions of the roll-up, deduplication, quarantine and validation jobs."""
