"""Streaming ingestion jobs and running monitors (Structured Streaming)."""
