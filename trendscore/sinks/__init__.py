"""Idempotent writers: whole-day replacement, keyed updates, document upserts."""
